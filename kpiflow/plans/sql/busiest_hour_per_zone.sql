-- Peak UTC hour per pickup zone, ties to the earliest hour.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
h AS (SELECT PULocationID, CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour, COUNT(*) AS trips FROM valid
      WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, SUM(trips) OVER (PARTITION BY PULocationID) AS zone_trips,
             ROW_NUMBER() OVER (PARTITION BY PULocationID ORDER BY trips DESC, pickup_hour) AS rn FROM h)
SELECT PULocationID, pickup_hour AS peak_hour, CAST(trips AS BIGINT) AS peak_trips,
       CAST(zone_trips AS BIGINT) AS zone_trips, ROUND(CAST(trips AS DOUBLE) / zone_trips * 100, 2) AS peak_share_pct
FROM r WHERE rn = 1
