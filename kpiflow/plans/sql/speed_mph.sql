-- Speed per trip; NULL for a zero time.
SELECT trip_id, CAST(trip_miles AS DOUBLE) / NULLIF(CAST(trip_time AS DOUBLE) / 3600.0, 0) AS speed_mph FROM trips
