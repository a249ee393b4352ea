-- Most trips in progress per company and UTC date: starts and stops of each date summed in time order.
WITH v AS (SELECT DISTINCT trip_id, hvfhs_license_num AS company, timezone('UTC', pickup_datetime) AS a, timezone('UTC', dropoff_datetime) AS b
  FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0 AND dropoff_datetime > pickup_datetime),
d AS (SELECT company, a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM v),
e AS (SELECT company, day, greatest(a, day) AS moment, 1 AS change FROM d
  UNION ALL SELECT company, day, b, -1 FROM d WHERE b < day + INTERVAL 1 DAY),
m AS (SELECT company, day, moment, SUM(change) AS change FROM e GROUP BY ALL),
r AS (SELECT *, SUM(change) OVER (PARTITION BY company, day ORDER BY moment) AS n FROM m)
SELECT company AS hvfhs_license_num, CAST(day AS DATE) AS trip_date, CAST(n AS BIGINT) AS peak_trips, timezone('UTC', moment) AS peak_at
FROM r QUALIFY row_number() OVER (PARTITION BY company, day ORDER BY n DESC, moment) = 1
