-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT VendorID, count(*) AS trips,
       count(*) FILTER (WHERE total_amount IS NULL OR fare_amount IS NULL OR abs(total_amount - (fare_amount + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) > 0.011) AS mismatched
FROM yellow_trips GROUP BY VendorID
