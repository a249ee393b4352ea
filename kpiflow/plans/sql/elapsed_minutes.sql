-- Wait per trip, each time cut to whole seconds.
SELECT trip_id, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait_minutes FROM trips
