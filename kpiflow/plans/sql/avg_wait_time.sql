-- Mean kept wait per pickup borough.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID), w AS (SELECT Borough, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait FROM enriched)
SELECT Borough, AVG(wait) AS avg_wait_minutes, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM w WHERE wait >= 0 AND wait < 120 GROUP BY Borough
