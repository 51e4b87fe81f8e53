-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS duration_mins
FROM yellow_trips
