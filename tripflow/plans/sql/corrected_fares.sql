-- Reference result in DuckDB SQL over the views yellow_trips and trip_corrections.
SELECT c.correction_id, count(t.VendorID) AS reported_trips, max(t.fare_amount) AS reported_fare,
       any_value(c.fare_amount) AS corrected_fare
FROM trip_corrections c LEFT JOIN yellow_trips t
  ON t.VendorID = c.VendorID AND t.DOLocationID = c.DOLocationID AND t.tpep_dropoff_datetime = c.tpep_dropoff_datetime
 AND t.tpep_pickup_datetime IS NOT DISTINCT FROM c.tpep_pickup_datetime
 AND t.PULocationID IS NOT DISTINCT FROM c.PULocationID
GROUP BY c.correction_id
