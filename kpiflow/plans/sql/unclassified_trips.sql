-- Trips neither valid nor rejected: the conjunction of the checks is NULL.
SELECT * FROM trips WHERE (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0) IS NULL
