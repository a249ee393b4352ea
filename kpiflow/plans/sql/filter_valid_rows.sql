-- Trips passing all three validity checks, unchanged.
SELECT * FROM trips WHERE trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0
