-- Valid trips per zone and month against the same month a year earlier.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
m AS (SELECT PULocationID, CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS pickup_month, COUNT(*) AS trips FROM valid
      WHERE PULocationID IS NOT NULL GROUP BY 1, 2)
SELECT a.PULocationID, a.pickup_month, CAST(a.trips AS BIGINT) AS trips, CAST(b.trips AS BIGINT) AS prev_year_trips,
       ROUND(CAST(a.trips - b.trips AS DOUBLE) / b.trips * 100, 2) AS growth_pct
FROM m a JOIN m b ON a.PULocationID = b.PULocationID AND b.pickup_month = a.pickup_month - INTERVAL 12 MONTH
