-- Valid trips with an exact 'Y' shared-ride request.
SELECT * FROM trips WHERE (trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0) AND shared_request_flag = 'Y'
