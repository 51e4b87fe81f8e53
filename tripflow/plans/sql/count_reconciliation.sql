-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH zones AS (
    SELECT CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS zone_key FROM taxi_zones
), valid AS (
    SELECT PULocationID FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), matched AS (
    SELECT v.PULocationID, z.zone_key FROM valid v LEFT JOIN zones z ON v.PULocationID = z.zone_key
)
SELECT (SELECT count(*) FROM yellow_trips) AS read_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM valid) AS rejected_rows,
       (SELECT count(*) FROM matched) AS trusted_rows,
       (SELECT count(*) FROM matched WHERE zone_key IS NULL) AS unmatched_valid_rows,
       (SELECT count(*) FROM matched) - (SELECT count(*) FROM valid) AS extra_rows_from_repeated_keys
