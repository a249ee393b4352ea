-- 1 for an exact 'Y' match flag, else 0.
SELECT trip_id, CASE WHEN shared_match_flag = 'Y' THEN 1 ELSE 0 END AS shared_match_indicator FROM trips
