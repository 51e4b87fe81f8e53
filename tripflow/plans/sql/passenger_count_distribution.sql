-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM yellow_trips GROUP BY passenger_count
