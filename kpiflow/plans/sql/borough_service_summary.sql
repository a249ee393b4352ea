-- Borough scorecard: trips, kept wait and speed, shared-ride matching.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID),
m AS (SELECT Borough, (epoch_us(pickup_datetime) // 1000000 - epoch_us(request_datetime) // 1000000) / 60.0 AS wait, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed, shared_request_flag = 'Y' AS req,
             shared_request_flag = 'Y' AND shared_match_flag = 'Y' AS mat FROM enriched)
SELECT Borough, CAST(COUNT(*) AS BIGINT) AS trips,
       AVG(wait) FILTER (WHERE wait >= 0 AND wait < 120) AS avg_wait_minutes,
       CAST(COUNT(*) FILTER (WHERE wait >= 0 AND wait < 120) AS BIGINT) AS wait_trips,
       AVG(speed) FILTER (WHERE speed > 0 AND speed < 100) AS avg_speed_mph,
       CAST(COUNT(*) FILTER (WHERE speed > 0 AND speed < 100) AS BIGINT) AS speed_trips,
       CAST(COUNT(*) FILTER (WHERE req) AS BIGINT) AS shared_requests,
       CAST(COUNT(*) FILTER (WHERE mat) AS BIGINT) AS shared_matches,
       ROUND(CAST(COUNT(*) FILTER (WHERE mat) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE req), 0) * 100, 2) AS match_rate_pct
FROM m GROUP BY Borough
