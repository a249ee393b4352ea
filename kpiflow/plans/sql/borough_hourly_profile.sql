-- Trips, mean kept wait and speed per pickup borough and UTC hour.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID),
m AS (SELECT Borough, CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed FROM enriched)
SELECT Borough, pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       AVG(wait) FILTER (WHERE wait >= 0 AND wait < 120) AS avg_wait_minutes,
       AVG(speed) FILTER (WHERE speed > 0 AND speed < 100) AS avg_speed_mph
FROM m GROUP BY Borough, pickup_hour
