-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT Borough, Zone, list_sort(list(DISTINCT LocationID)) AS location_ids, count(*) AS zone_rows
FROM taxi_zones GROUP BY Borough, Zone
HAVING count(DISTINCT LocationID) >= 2
