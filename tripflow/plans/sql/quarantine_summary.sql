-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       concat_ws('+', CASE WHEN NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) THEN 'time_order' END,
                 CASE WHEN NOT coalesce(trip_distance > 0, false) THEN 'positive_distance' END,
                 CASE WHEN NOT coalesce(fare_amount > 0, false) THEN 'positive_fare' END) AS failed_rules,
       count(*) AS trips
FROM yellow_trips WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)
GROUP BY ALL
