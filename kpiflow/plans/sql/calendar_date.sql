-- UTC pickup date per trip.
SELECT trip_id, CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date FROM trips
