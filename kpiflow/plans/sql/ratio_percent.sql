-- Driver pay as a percentage of the fare per trip.
SELECT trip_id, ROUND(driver_pay / NULLIF(base_passenger_fare, 0) * 100, 2) AS driver_share_pct FROM trips
