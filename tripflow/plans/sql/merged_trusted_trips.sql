-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones and trip_corrections.
WITH zones AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones
), latest AS (
    SELECT * EXCLUDE (correction_id) FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY correction_id DESC) = 1
), untouched AS (
    SELECT * FROM yellow_trips t WHERE NOT EXISTS (
        FROM latest c WHERE t.VendorID IS NOT DISTINCT FROM c.VendorID AND t.tpep_pickup_datetime IS NOT DISTINCT FROM c.tpep_pickup_datetime
        AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM c.tpep_dropoff_datetime AND t.PULocationID IS NOT DISTINCT FROM c.PULocationID AND t.DOLocationID IS NOT DISTINCT FROM c.DOLocationID)
), valid AS (
    SELECT * FROM (FROM untouched UNION ALL BY NAME FROM latest)
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
)
SELECT v.* RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
       z.Borough AS pickup_borough, z.Zone AS pickup_zone, z.service_zone
FROM valid v LEFT JOIN zones z ON v.PULocationID = z.zone_key
