-- Whole-table quality summary.
WITH c AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
         CAST(COUNT(*) FILTER (WHERE (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)) AS BIGINT) AS valid_rows,
         CAST(COUNT(*) FILTER (WHERE NOT (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)) AS BIGINT) AS rejected_rows,
         CAST(COUNT(*) FILTER (WHERE (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0) IS NULL) AS BIGINT) AS unclassified_rows
  FROM trips)
SELECT *, COALESCE(CAST(rejected_rows AS DOUBLE) / NULLIF(total_rows, 0) * 100, 0) AS reject_rate_pct,
       COALESCE(CAST(rejected_rows AS DOUBLE) / NULLIF(total_rows, 0) * 100, 0) > 1 AS alert
FROM c
