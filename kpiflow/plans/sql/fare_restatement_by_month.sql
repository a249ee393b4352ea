-- Fares and driver pay per pickup month: deliveries up to that month, and all deliveries.
-- NaN is tested as text: Parquet statistics leave NaN out, so DuckDB drops a numeric test.
WITH v AS (SELECT CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS pickup_month, batch_month,
  base_passenger_fare AS fare, CASE WHEN CAST(driver_pay AS VARCHAR) <> 'nan' THEN driver_pay END AS pay FROM trips
  WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 AND CAST(base_passenger_fare AS VARCHAR) <> 'nan'),
s AS (SELECT pickup_month, COUNT(*) FILTER (batch_month <= pickup_month) AS first_trips, COUNT(*) AS final_trips,
  COALESCE(SUM(fare) FILTER (batch_month <= pickup_month), 0) AS first_fare, COALESCE(SUM(fare), 0) AS final_fare,
  COALESCE(SUM(pay) FILTER (batch_month <= pickup_month), 0) AS first_driver_pay, COALESCE(SUM(pay), 0) AS final_driver_pay
  FROM v GROUP BY pickup_month)
SELECT *, CASE WHEN first_fare <> 0 THEN ROUND((final_fare - first_fare) / first_fare * 100, 2) END AS fare_change_pct FROM s
