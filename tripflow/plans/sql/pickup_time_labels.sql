-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT tpep_pickup_datetime, hour(tpep_pickup_datetime) AS hora,
       CASE WHEN hour(tpep_pickup_datetime) < 4 THEN 'Madrugada' WHEN hour(tpep_pickup_datetime) < 8 THEN 'Mañana Temprano' WHEN hour(tpep_pickup_datetime) < 12 THEN 'Mañana' WHEN hour(tpep_pickup_datetime) < 16 THEN 'Tarde' WHEN hour(tpep_pickup_datetime) < 20 THEN 'Noche' ELSE 'Noche Tardía' END AS franja_horaria,
       dayname(tpep_pickup_datetime) AS dia_semana
FROM yellow_trips
