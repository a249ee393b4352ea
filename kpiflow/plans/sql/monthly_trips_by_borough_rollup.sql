-- Trips per month and borough with month subtotals and a grand total.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID), m AS (SELECT CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS pickup_month, Borough FROM enriched)
SELECT 'detail' AS level, pickup_month, Borough, CAST(COUNT(*) AS BIGINT) AS trips FROM m GROUP BY pickup_month, Borough
UNION ALL SELECT 'month', pickup_month, NULL, CAST(COUNT(*) AS BIGINT) FROM m GROUP BY pickup_month
UNION ALL SELECT 'all', NULL, NULL, CAST(COUNT(*) AS BIGINT) FROM m
