-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT location_key, count(*) AS zone_rows, list_sort(list(DISTINCT LocationID)) AS raw_keys
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(LocationID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(LocationID, '^\s+|\s+$', '', 'g') AS BIGINT) END AS location_key, LocationID FROM taxi_zones)
GROUP BY location_key
HAVING count(*) > 1 OR location_key IS NULL
