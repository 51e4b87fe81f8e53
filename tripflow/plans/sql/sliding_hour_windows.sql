-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH starts AS (
    SELECT time_bucket(INTERVAL '15 minutes', tpep_pickup_datetime) - INTERVAL 15 MINUTE * k AS window_start
    FROM yellow_trips, range(4) AS r(k)
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS trips
FROM starts GROUP BY 1, 2
