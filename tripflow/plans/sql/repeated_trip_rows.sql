-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL HAVING count(*) >= 2
