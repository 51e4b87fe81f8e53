-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH keys AS (SELECT DISTINCT CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones)
SELECT PULocationID, count(*) AS trips
FROM yellow_trips
WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
  AND (PULocationID IS NULL OR PULocationID NOT IN (SELECT zone_key FROM keys WHERE zone_key IS NOT NULL))
GROUP BY PULocationID
