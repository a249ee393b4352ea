-- NaN is compared as text, since the statistics of Parquet files leave it out
WITH RECURSIVE v AS (SELECT DISTINCT ON (trip_id) trip_id, PULocationID AS pu, DOLocationID AS dz, base_passenger_fare AS fare,
                            date_trunc('month', pickup_datetime)::date AS m FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0),
     r AS (SELECT pu, dz, m, count(*) AS n, avg(fare) AS fare FROM v WHERE pu IS NOT NULL AND dz IS NOT NULL AND fare::varchar <> 'nan' GROUP BY ALL),
     t AS (SELECT m, row_number() OVER (ORDER BY m) AS k, sum(n * fare) / sum(n) AS mean_fare FROM r GROUP BY m),
     c AS (SELECT b.k, count(*) AS common, sum(p.n * r.fare) AS a, sum(p.n * p.fare) AS b
           FROM t b JOIN t q ON q.k = b.k - 1 JOIN r ON r.m = b.m JOIN r p ON p.m = q.m AND p.pu = r.pu AND p.dz = r.dz GROUP BY b.k),
     i AS (SELECT k, 100.0::double AS price_index FROM t WHERE k = 1 UNION ALL
           SELECT t.k, CASE WHEN c.a > 0 AND c.b > 0 THEN i.price_index * c.a / c.b ELSE i.price_index END FROM i JOIN t ON t.k = i.k + 1 LEFT JOIN c ON c.k = t.k)
SELECT m AS pickup_month, mean_fare, coalesce(common, 0) AS common_routes, price_index FROM t JOIN i USING (k) LEFT JOIN c USING (k)
