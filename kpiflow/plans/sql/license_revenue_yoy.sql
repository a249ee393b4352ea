-- Monthly fare revenue per company against the same month a year earlier.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
m AS (SELECT hvfhs_license_num, CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS report_month, SUM(base_passenger_fare) AS revenue FROM valid GROUP BY 1, 2)
SELECT a.hvfhs_license_num, a.report_month, a.revenue, b.revenue AS prev_year_revenue,
       ROUND((a.revenue - b.revenue) / NULLIF(b.revenue, 0) * 100, 2) AS yoy_growth_pct
FROM m a JOIN m b ON a.hvfhs_license_num IS NOT DISTINCT FROM b.hvfhs_license_num
 AND b.report_month = a.report_month - INTERVAL 12 MONTH
WHERE b.revenue IS NOT NULL
