-- Reference result in DuckDB SQL over the views yellow_trips, taxi_zones, rate_codes and payment_types.
WITH required(table_name, column_name, accepts, pos) AS (
    VALUES ('yellow_trips', 'tpep_pickup_datetime', 'timestamp', 1),
           ('yellow_trips', 'tpep_dropoff_datetime', 'timestamp', 2),
           ('yellow_trips', 'trip_distance', 'number', 3),
           ('yellow_trips', 'fare_amount', 'number', 4),
           ('yellow_trips', 'PULocationID', 'integer', 5),
           ('taxi_zones', 'LocationID', 'any', 6),
           ('taxi_zones', 'Borough', 'any', 7),
           ('taxi_zones', 'Zone', 'any', 8)
), found AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
                          WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
)
SELECT r.table_name, r.column_name, f.found_type,
       f.found_type IS NOT NULL AND CASE r.accepts
           WHEN 'timestamp' THEN f.found_type IN ('timestamp', 'timestamp_ntz')
           WHEN 'number' THEN f.found_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') OR f.found_type LIKE 'decimal%'
           WHEN 'integer' THEN f.found_type IN ('tinyint', 'smallint', 'int', 'bigint')
           ELSE true END AS ok
FROM required r LEFT JOIN found f ON f.table_name = r.table_name AND f.column_name = r.column_name
ORDER BY r.pos
