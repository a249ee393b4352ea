-- Valid trips per pickup zone id and UTC hour.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT PULocationID, CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips FROM valid GROUP BY 1, 2
