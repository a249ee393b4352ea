-- Exact distinct dispatching bases per pickup zone.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT PULocationID, CAST(COUNT(DISTINCT dispatching_base_num) AS BIGINT) AS bases, CAST(COUNT(*) AS BIGINT) AS trips
FROM valid GROUP BY PULocationID
