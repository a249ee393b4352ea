WITH c AS (SELECT batch_month, count(*) AS row_count,
            count(*) FILTER (trip_id IS NULL) AS trip_id,
            count(*) FILTER (hvfhs_license_num IS NULL) AS hvfhs_license_num,
            count(*) FILTER (dispatching_base_num IS NULL) AS dispatching_base_num,
            count(*) FILTER (originating_base_num IS NULL) AS originating_base_num,
            count(*) FILTER (request_datetime IS NULL) AS request_datetime,
            count(*) FILTER (on_scene_datetime IS NULL) AS on_scene_datetime,
            count(*) FILTER (pickup_datetime IS NULL) AS pickup_datetime,
            count(*) FILTER (dropoff_datetime IS NULL) AS dropoff_datetime,
            count(*) FILTER (PULocationID IS NULL) AS PULocationID,
            count(*) FILTER (DOLocationID IS NULL) AS DOLocationID,
            count(*) FILTER (trip_miles IS NULL) AS trip_miles,
            count(*) FILTER (trip_time IS NULL) AS trip_time,
            count(*) FILTER (base_passenger_fare IS NULL) AS base_passenger_fare,
            count(*) FILTER (tolls IS NULL) AS tolls,
            count(*) FILTER (bcf IS NULL) AS bcf,
            count(*) FILTER (sales_tax IS NULL) AS sales_tax,
            count(*) FILTER (congestion_surcharge IS NULL) AS congestion_surcharge,
            count(*) FILTER (airport_fee IS NULL) AS airport_fee,
            count(*) FILTER (tips IS NULL) AS tips,
            count(*) FILTER (driver_pay IS NULL) AS driver_pay,
            count(*) FILTER (shared_request_flag IS NULL) AS shared_request_flag,
            count(*) FILTER (shared_match_flag IS NULL) AS shared_match_flag,
            count(*) FILTER (access_a_ride_flag IS NULL) AS access_a_ride_flag,
            count(*) FILTER (wav_request_flag IS NULL) AS wav_request_flag,
            count(*) FILTER (wav_match_flag IS NULL) AS wav_match_flag
           FROM trips GROUP BY batch_month),
     u AS (UNPIVOT c ON * EXCLUDE (batch_month, row_count) INTO NAME column_name VALUE null_count),
     p AS (SELECT *, null_count / row_count * 100 AS null_pct FROM u)
SELECT batch_month, column_name, row_count, null_count, null_pct, lag(null_pct) OVER w AS prev_null_pct,
       coalesce(abs(null_pct - lag(null_pct) OVER w) > 5, false) AS alert
FROM p WINDOW w AS (PARTITION BY column_name ORDER BY batch_month)
