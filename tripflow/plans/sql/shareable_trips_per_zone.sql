-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH trips AS (
    SELECT row_number() OVER () AS id, PULocationID, DOLocationID, tpep_pickup_datetime AS started FROM (
        SELECT DISTINCT * FROM yellow_trips
        WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0 AND PULocationID IS NOT NULL)
), near AS (
    SELECT *, lag(started) OVER route AS before, lead(started) OVER route AS after FROM trips
    WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY started)
), flagged AS (
    SELECT PULocationID, coalesce(started - before <= INTERVAL 5 MINUTE, false) OR coalesce(after - started <= INTERVAL 5 MINUTE, false) AS shareable FROM near
)
SELECT PULocationID, count(*) AS trips, CAST(count(*) FILTER (WHERE shareable) AS BIGINT) AS shareable_trips,
       count(*) FILTER (WHERE shareable) / count(*) AS shareable_share
FROM flagged GROUP BY PULocationID
