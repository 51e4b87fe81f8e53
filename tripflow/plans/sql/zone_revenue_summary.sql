-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       sum(total_amount) AS total_amount_total, avg(trip_distance) AS mean_distance
FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 GROUP BY PULocationID
