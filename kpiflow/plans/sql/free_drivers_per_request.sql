WITH v AS (SELECT DISTINCT ON (trip_id) trip_id, PULocationID AS pu, DOLocationID AS dz, request_datetime AS asked, dropoff_datetime AS ended
           FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT a.trip_id, CASE WHEN any_value(a.pu) IS NOT NULL AND any_value(a.asked) IS NOT NULL THEN count(b.trip_id) END AS freed_nearby
FROM v a LEFT JOIN v b ON b.dz = a.pu AND b.ended < a.asked AND b.ended >= a.asked - INTERVAL 10 MINUTE AND b.trip_id <> a.trip_id
GROUP BY a.trip_id
