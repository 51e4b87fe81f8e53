-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS store_and_fwd_trips
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND (tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2023-02-01 00:00:00')
GROUP BY 1
