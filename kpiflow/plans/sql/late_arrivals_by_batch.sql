-- Trips delivered in a later batch than their UTC pickup month.
WITH t AS (SELECT batch_month, CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS pickup_month FROM trips)
SELECT batch_month, pickup_month, CAST(COUNT(*) AS BIGINT) AS trip_rows FROM t
WHERE pickup_month < batch_month GROUP BY batch_month, pickup_month
