-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT VendorID, count(*) FILTER (WHERE coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)) AS valid_trips,
       count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)) AS invalid_trips,
       (count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false))) / count(*) AS invalid_share
FROM yellow_trips GROUP BY VendorID
