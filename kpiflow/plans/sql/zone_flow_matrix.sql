-- Origin-destination pairs of valid trips.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT PULocationID, DOLocationID, CAST(COUNT(*) AS BIGINT) AS trips, SUM(trip_miles) AS total_miles,
       SUM(base_passenger_fare) AS total_fare
FROM valid GROUP BY PULocationID, DOLocationID
