-- Daily driver pay against fare per pickup borough.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID)
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date, Borough, SUM(driver_pay) AS total_driver_pay,
       SUM(base_passenger_fare) AS total_passenger_fare, CAST(COUNT(*) AS BIGINT) AS trip_count,
       ROUND(SUM(driver_pay) / NULLIF(SUM(base_passenger_fare), 0) * 100, 2) AS driver_share_pct
FROM enriched GROUP BY 1, 2
