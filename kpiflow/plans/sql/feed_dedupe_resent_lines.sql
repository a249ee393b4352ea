-- One row per distinct (fmt, line), earliest copy first.
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY fmt, line) AS copies,
                  ROW_NUMBER() OVER (PARTITION BY fmt, line ORDER BY arrived_at, line_id) AS rn FROM trip_feed)
SELECT line_id, arrived_at, fmt, line, CAST(copies AS BIGINT) AS copies FROM r WHERE rn = 1
