-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH t AS (
    SELECT VendorID, trip_distance, fare_amount,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS minutes
    FROM yellow_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
), per_vendor AS (
    SELECT VendorID, count(*) AS valid_trips,
           count(*) FILTER (WHERE minutes = 0) AS zero_duration,
           count(*) FILTER (WHERE trip_distance / nullif(minutes / 60, 0) > 100) AS too_fast,
           count(*) FILTER (WHERE minutes > 1440) AS too_long,
           count(*) FILTER (WHERE trip_distance > 500) AS too_far,
           count(*) FILTER (WHERE fare_amount / nullif(trip_distance, 0) > 100) AS extreme_fare_per_mile
    FROM t GROUP BY VendorID
)
SELECT VendorID, reason, trips, valid_trips, trips / valid_trips AS share
FROM per_vendor UNPIVOT (trips FOR reason IN (zero_duration, too_fast, too_long, too_far, extreme_fare_per_mile))
