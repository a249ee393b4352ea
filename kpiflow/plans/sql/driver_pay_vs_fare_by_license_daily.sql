-- Daily driver pay against fare per licensed company.
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date, hvfhs_license_num,
       SUM(driver_pay) AS total_driver_pay, SUM(base_passenger_fare) AS total_passenger_fare,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       ROUND(SUM(driver_pay) / NULLIF(SUM(base_passenger_fare), 0) * 100, 2) AS driver_share_pct
FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 GROUP BY 1, 2
