-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH zones AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones)
SELECT t.* RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
       z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone
FROM yellow_trips t LEFT JOIN zones z ON t.PULocationID = z.zone_key
