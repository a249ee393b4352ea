-- Rows failing each check; NULL and NaN never fail.
SELECT 'trip_miles' AS "check", CAST(COUNT(*) FILTER (WHERE trip_miles <= 0) AS BIGINT) AS failing_rows FROM trips
UNION ALL SELECT 'trip_time', CAST(COUNT(*) FILTER (WHERE trip_time <= 0) AS BIGINT) FROM trips
UNION ALL SELECT 'base_passenger_fare', CAST(COUNT(*) FILTER (WHERE base_passenger_fare < 0) AS BIGINT) FROM trips
