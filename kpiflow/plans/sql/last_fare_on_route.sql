WITH v AS (SELECT DISTINCT ON (trip_id) trip_id, base_passenger_fare, PULocationID AS pu, DOLocationID AS dz, pickup_datetime AS picked
           FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
     l AS (SELECT pu, dz, picked, max(trip_id) AS trip_id, arg_max(base_passenger_fare, trip_id) AS fare FROM v GROUP BY pu, dz, picked)
SELECT v.trip_id, v.base_passenger_fare, l.trip_id AS prev_trip_id, l.fare AS prev_fare
FROM v ASOF LEFT JOIN l ON v.pu = l.pu AND v.dz = l.dz AND v.picked > l.picked
