-- Matched share of exact 'Y' shared-ride requests per pickup borough.
WITH valid AS (SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0), enriched AS (SELECT v.*, z.LocationID, z.Borough, z.Zone, z.service_zone FROM valid v LEFT JOIN zones z ON v.PULocationID = z.LocationID)
SELECT Borough, CAST(COUNT(*) AS BIGINT) AS shared_requests,
       CAST(COUNT(*) FILTER (WHERE shared_match_flag = 'Y') AS BIGINT) AS shared_matches,
       ROUND(CAST(COUNT(*) FILTER (WHERE shared_match_flag = 'Y') AS DOUBLE) / COUNT(*) * 100, 2) AS match_rate_pct
FROM enriched WHERE shared_request_flag = 'Y' GROUP BY Borough
