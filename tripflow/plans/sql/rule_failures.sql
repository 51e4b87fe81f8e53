-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT 'time_order' AS rule, count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)) AS failed_rows FROM yellow_trips
UNION ALL
SELECT 'positive_distance', count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) FROM yellow_trips
UNION ALL
SELECT 'positive_fare', count(*) FILTER (WHERE NOT coalesce(fare_amount > 0, false)) FROM yellow_trips
