-- Reference result in DuckDB SQL over the view yellow_trips.
WITH valid AS (
  SELECT PULocationID, tpep_pickup_datetime AS pickup,
         lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime) AS earlier
  FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), numbered AS (
  SELECT *, count(*) FILTER (earlier IS NULL OR pickup >= earlier + INTERVAL 1 MINUTE)
              OVER (PARTITION BY PULocationID ORDER BY pickup) AS burst
  FROM valid
)
SELECT PULocationID, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY PULocationID, burst
