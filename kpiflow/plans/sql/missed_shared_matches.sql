-- Unmatched shared-ride requests per zone, and those with another one within ten minutes, same company and zone.
WITH u AS (SELECT DISTINCT trip_id, hvfhs_license_num AS company, PULocationID, request_datetime AS at FROM trips
  WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
  AND shared_request_flag = 'Y' AND shared_match_flag IS DISTINCT FROM 'Y'),
m AS (SELECT DISTINCT u.trip_id FROM u JOIN u o ON u.company = o.company AND u.PULocationID = o.PULocationID AND u.trip_id <> o.trip_id
  AND o.at BETWEEN u.at - INTERVAL 10 MINUTE AND u.at + INTERVAL 10 MINUTE)
SELECT PULocationID, COUNT(*) AS unmatched_requests, COUNT(m.trip_id) AS missed_matches FROM u LEFT JOIN m USING (trip_id) GROUP BY PULocationID
