-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT v.RatecodeID, r.rate_code_name, v.trips, v.mean_fare
FROM (SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS mean_fare FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 GROUP BY RatecodeID) v
LEFT JOIN rate_codes r ON v.RatecodeID = CAST(r.rate_code_id AS DOUBLE)
