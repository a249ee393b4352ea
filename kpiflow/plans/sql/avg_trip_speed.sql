-- Mean kept per-trip speed per pickup borough.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID), s AS (SELECT Borough, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed FROM enriched)
SELECT Borough, AVG(speed) AS avg_speed_mph, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM s WHERE speed > 0 AND speed < 100 GROUP BY Borough
