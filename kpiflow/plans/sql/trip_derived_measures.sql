-- Per-trip wait, UTC date, speed and match indicator.
SELECT trip_id, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait_minutes, CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed_mph,
       CASE WHEN shared_match_flag = 'Y' THEN 1 ELSE 0 END AS shared_match_indicator
FROM trips
