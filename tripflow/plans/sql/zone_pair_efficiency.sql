-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT PULocationID, DOLocationID, count(*) AS trips,
       avg(fare_amount / nullif(trip_distance, 0)) AS ingreso_promedio_milla,
       avg(trip_distance / nullif(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 / 60, 0)) AS velocidad_promedio
FROM yellow_trips
WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
GROUP BY PULocationID, DOLocationID
