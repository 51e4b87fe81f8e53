-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT PULocationID, rank, DOLocationID, trips FROM (
    SELECT PULocationID, DOLocationID, count(*) AS trips,
           CAST(row_number() OVER (PARTITION BY PULocationID ORDER BY count(*) DESC, DOLocationID ASC NULLS FIRST) AS INTEGER) AS rank
    FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 GROUP BY PULocationID, DOLocationID
) WHERE rank <= 3
