-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH zones AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones
), valid AS (
    SELECT * FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), trusted AS (
    SELECT v.* RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone
    FROM valid v LEFT JOIN zones z ON v.PULocationID = z.zone_key
), features AS (
    SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS duration_mins, hour(pickup_datetime) AS hora,
           CASE WHEN hour(pickup_datetime) < 4 THEN 'Madrugada' WHEN hour(pickup_datetime) < 8 THEN 'Mañana Temprano' WHEN hour(pickup_datetime) < 12 THEN 'Mañana' WHEN hour(pickup_datetime) < 16 THEN 'Tarde' WHEN hour(pickup_datetime) < 20 THEN 'Noche' ELSE 'Noche Tardía' END AS franja_horaria, dayname(pickup_datetime) AS dia_semana
    FROM trusted
)
SELECT pickup_borough, count(*) AS total_viajes, count(*) / sum(count(*)) OVER () AS share, avg(fare_amount) AS tarifa_promedio
FROM features GROUP BY pickup_borough
