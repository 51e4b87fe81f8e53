-- Reference result in DuckDB SQL over the view yellow_trips.
WITH cells AS (
  SELECT VendorID, CAST(date_trunc('week', tpep_dropoff_datetime) AS DATE) AS week, column_name, value
  FROM (FROM yellow_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, RatecodeID, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee)))
), totals AS (
  SELECT VendorID, week, column_name, count(*) AS n, count(value) AS known FROM cells GROUP BY ALL
), pairs AS (
  SELECT t.*, b.n AS n_before, b.known AS known_before
  FROM totals t JOIN totals b ON b.VendorID = t.VendorID AND b.column_name = t.column_name AND b.week = t.week - 7
), steps AS (
  SELECT p.VendorID, p.week, p.column_name, c.value,
         count(*) FILTER (c.week = p.week) / any_value(p.known) - count(*) FILTER (c.week < p.week) / any_value(p.known_before) AS step
  FROM pairs p JOIN cells c ON c.VendorID = p.VendorID AND c.column_name = p.column_name AND c.week IN (p.week, p.week - 7)
  WHERE c.value IS NOT NULL AND p.known > 0 AND p.known_before > 0
  GROUP BY ALL
), sums AS (
  SELECT VendorID, week, column_name, abs(sum(step) OVER (PARTITION BY VendorID, week, column_name ORDER BY value)) AS apart
  FROM steps
), shifts AS (SELECT VendorID, week, column_name, max(apart) AS shift FROM sums GROUP BY ALL)
SELECT VendorID, week AS week_start, column_name, 1 - known / n AS null_share, 1 - known_before / n_before AS null_share_before,
       CASE WHEN shift < 1e-9 THEN 0 ELSE shift END AS shift
FROM pairs LEFT JOIN shifts USING (VendorID, week, column_name)
