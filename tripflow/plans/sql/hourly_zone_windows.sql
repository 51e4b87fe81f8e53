-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       PULocationID, count(*) AS trips
FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2, 3
