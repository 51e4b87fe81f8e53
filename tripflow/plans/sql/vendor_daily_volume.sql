-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS raw_trips,
       count(*) FILTER (WHERE coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)) AS valid_trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS store_and_fwd_trips
FROM yellow_trips GROUP BY 1, 2
