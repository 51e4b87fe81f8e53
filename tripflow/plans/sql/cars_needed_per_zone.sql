-- Reference result in DuckDB SQL over the view yellow_trips.
WITH trips AS (
  SELECT DISTINCT * FROM yellow_trips
  WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), moves AS (
  SELECT PULocationID AS zone_key, tpep_pickup_datetime AS moment, 1 AS pickups, 0 AS dropoffs FROM trips
  UNION ALL
  SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM trips
), moments AS (
  SELECT zone_key, CAST(moment AS DATE) AS service_date, pickups, dropoffs,
         sum(pickups - dropoffs) OVER (PARTITION BY zone_key, CAST(moment AS DATE) ORDER BY moment) AS missing
  FROM moves WHERE zone_key IS NOT NULL
)
SELECT zone_key, service_date, CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs,
       CAST(greatest(max(missing), 0) AS BIGINT) AS cars_needed
FROM moments GROUP BY zone_key, service_date
