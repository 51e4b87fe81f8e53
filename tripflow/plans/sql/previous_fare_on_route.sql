-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH valid AS (
    SELECT PULocationID, DOLocationID, tpep_pickup_datetime, fare_amount FROM yellow_trips
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), moments AS (
    SELECT PULocationID, DOLocationID, tpep_pickup_datetime, max(fare_amount) AS fare FROM valid WHERE PULocationID IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT PULocationID, DOLocationID, tpep_pickup_datetime,
           lag(tpep_pickup_datetime) OVER route AS previous_pickup, lag(fare) OVER route AS previous_fare
    FROM moments WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
)
SELECT v.*, e.previous_pickup, e.previous_fare FROM valid v LEFT JOIN earlier e USING (PULocationID, DOLocationID, tpep_pickup_datetime)
