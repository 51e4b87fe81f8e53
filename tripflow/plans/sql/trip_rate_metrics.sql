-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH d AS (
    SELECT trip_distance, fare_amount, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS duration_mins
    FROM yellow_trips
)
SELECT trip_distance, fare_amount, duration_mins,
       fare_amount / nullif(trip_distance, 0) AS ingreso_por_milla,
       trip_distance / nullif(duration_mins / 60, 0) AS velocidad_promedio_mph
FROM d
