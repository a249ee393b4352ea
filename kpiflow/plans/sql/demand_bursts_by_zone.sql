WITH v AS (SELECT DISTINCT ON (trip_id) trip_id, PULocationID, request_datetime AS asked FROM trips
           WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
     g AS (SELECT *, coalesce(asked - lag(asked) OVER w >= INTERVAL 10 MINUTE, true) AS new FROM v
           WHERE PULocationID IS NOT NULL AND asked IS NOT NULL WINDOW w AS (PARTITION BY PULocationID ORDER BY asked, trip_id)),
     r AS (SELECT *, sum(new::int) OVER (PARTITION BY PULocationID ORDER BY asked, trip_id) AS run FROM g)
SELECT PULocationID, min(asked) AS burst_start, max(asked) AS burst_end, count(*) AS requests FROM r GROUP BY PULocationID, run HAVING count(*) > 1
