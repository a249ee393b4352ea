-- Trip KPIs per licensed company, no zone join.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
m AS (SELECT *, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed, shared_request_flag = 'Y' AS req,
             shared_request_flag = 'Y' AND shared_match_flag = 'Y' AS mat FROM valid)
SELECT hvfhs_license_num, CAST(COUNT(*) AS BIGINT) AS trips,
       AVG(wait) FILTER (WHERE wait >= 0 AND wait < 120) AS avg_wait_minutes,
       AVG(speed) FILTER (WHERE speed > 0 AND speed < 100) AS avg_speed_mph,
       ROUND(SUM(driver_pay) / NULLIF(SUM(base_passenger_fare), 0) * 100, 2) AS driver_share_pct,
       ROUND(CAST(COUNT(*) FILTER (WHERE mat) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE req), 0) * 100, 2) AS match_rate_pct
FROM m GROUP BY hvfhs_license_num
