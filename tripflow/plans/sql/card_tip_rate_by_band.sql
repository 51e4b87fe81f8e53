-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT dayname(tpep_pickup_datetime) AS dia_semana,
       CASE WHEN hour(tpep_pickup_datetime) < 4 THEN 'Madrugada' WHEN hour(tpep_pickup_datetime) < 8 THEN 'Mañana Temprano'
            WHEN hour(tpep_pickup_datetime) < 12 THEN 'Mañana' WHEN hour(tpep_pickup_datetime) < 16 THEN 'Tarde'
            WHEN hour(tpep_pickup_datetime) < 20 THEN 'Noche' ELSE 'Noche Tardía' END AS franja_horaria,
       count(*) AS trips, sum(tip_amount) AS tip_total, sum(fare_amount) AS fare_total,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate,
       avg(tip_amount / nullif(fare_amount, 0)) AS mean_tip_share
FROM yellow_trips
WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 AND payment_type = 1
GROUP BY 1, 2
