-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
SELECT 'taxi_refresh' AS pipeline_name, 'SUCCESS' AS status, count(*) AS registros_crudos_leidos,
       count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)) AS registros_anomalos_descartados,
       count(*) FILTER (WHERE coalesce(tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0, false)) AS registros_validos_procesados,
       ['refined.kpi1_demanda_temporal', 'refined.kpi2_top_10_zonas_rentables'] AS kpis_generados
FROM yellow_trips
