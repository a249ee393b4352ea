-- Valid trips between pickup and drop-off boroughs.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0)
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, CAST(COUNT(*) AS BIGINT) AS trips
FROM valid v LEFT JOIN zones pz ON v.PULocationID = pz.LocationID LEFT JOIN zones dz ON v.DOLocationID = dz.LocationID
GROUP BY 1, 2
