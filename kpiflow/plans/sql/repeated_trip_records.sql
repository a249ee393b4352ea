-- Trip ids on two or more rows.
SELECT trip_id, CAST(COUNT(*) AS BIGINT) AS copies FROM trips GROUP BY trip_id HAVING COUNT(*) > 1
