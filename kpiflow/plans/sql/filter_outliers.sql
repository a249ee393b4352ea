-- Valid trips with wait, speed and whether each lies in its kept range.
WITH m AS (SELECT trip_id, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait_minutes, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed_mph FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT trip_id, wait_minutes, speed_mph, COALESCE(wait_minutes >= 0 AND wait_minutes < 120, false) AS kept_for_wait,
       COALESCE(speed_mph > 0 AND speed_mph < 100, false) AS kept_for_speed FROM m
