-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH zones AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones)
SELECT pu.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips
FROM (SELECT * FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0) t
LEFT JOIN zones pu ON t.PULocationID = pu.zone_key
LEFT JOIN zones dz ON t.DOLocationID = dz.zone_key
GROUP BY 1, 2
