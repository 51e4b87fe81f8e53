-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT v.payment_type, p.payment_name, v.trips, v.fare_total, v.tip_total, v.tip_total / nullif(v.fare_total, 0) AS tip_rate
FROM (SELECT payment_type, count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total
      FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 GROUP BY payment_type) v
LEFT JOIN payment_types p ON v.payment_type = p.payment_type
