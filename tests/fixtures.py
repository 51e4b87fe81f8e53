"""Small hand-written trips and zones covering the edge cases of the quality rules, the
zone match, the time bands and the KPIs. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONES_CSV = """LocationID,Borough,Zone,zone_note
1,North,Harbor,a
2,North,Park,b
3,South,Park,c
04,North,Harbor,d
5,Unknown,N/A,
x,West,Nowhere,e
"""

# trip_id, pickup, dropoff, distance, fare, pickup zone, purpose
TRIPS = [
    (1, "2023-01-02 00:00:00", "2023-01-02 00:30:00", 10, 20, 1, "start of first band"),
    (2, "2023-01-02 03:59:59", "2023-01-02 04:09:59", 1, 10, 4, "end of first band; padded key"),
    (3, "2023-01-02 04:00:00", "2023-01-02 04:15:00", 3, 15, 2, "band edge"),
    (4, "2023-01-02 08:00:00", "2023-01-02 08:30:00", 4, 16, 3, "band edge; zone name in another borough"),
    (5, "2023-01-02 12:00:00", "2023-01-02 12:06:00", 2, 14, 99, "band edge; unmatched key"),
    (6, "2023-01-02 16:00:00", "2023-01-02 16:12:00", 2, 18, None, "band edge; NULL key"),
    (7, "2023-01-02 20:00:00", "2023-01-02 21:00:00", 20, 60, 5, "band edge"),
    (8, "2023-01-06 23:50:00", "2023-01-07 00:20:00", 5, 25, 5, "crosses midnight"),
    (9, "2023-01-08 10:00:00.1", "2023-01-08 10:00:00.9", 1, 5, 2, "valid with zero duration"),
    (10, "2023-01-02 09:00:00", "2023-01-02 09:00:00", 1, 5, 1, "equal times"),
    (11, "2023-01-02 09:10:00", "2023-01-02 09:00:00", 1, 5, 1, "reversed times"),
    (12, "2023-01-02 09:00:00", "2023-01-02 09:10:00", 0, 5, 1, "zero distance"),
    (13, "2023-01-02 09:00:00", "2023-01-02 09:10:00", -1, 5, 1, "negative distance"),
    (14, "2023-01-02 09:00:00", "2023-01-02 09:10:00", 1, 0, 1, "zero fare"),
    (15, "2023-01-02 09:00:00", "2023-01-02 09:10:00", 1, -5, 1, "negative fare"),
    (16, None, "2023-01-02 09:10:00", 1, 5, 1, "NULL pickup"),
    (17, "2023-01-02 09:00:00", None, 1, 5, 1, "NULL dropoff"),
    (18, "2023-01-02 09:00:00", "2023-01-02 09:10:00", None, 5, 1, "NULL distance"),
    (19, "2023-01-02 09:00:00", "2023-01-02 09:10:00", 1, None, 1, "NULL fare"),
    (20, "2023-01-02 09:10:00", "2023-01-02 09:00:00", 0, 0, 1, "fails all rules; counts once"),
]

TRIP_SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, "
    "fare_amount double, PULocationID bigint, purpose string"
)


def trips(spark: SparkSession, rows=None) -> DataFrame:
    rows = TRIPS if rows is None else rows
    rows = [(r[0], r[1], r[2], None if r[3] is None else float(r[3]), None if r[4] is None else float(r[4]), *r[5:]) for r in rows]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    return df.withColumns(
        {
            "tpep_pickup_datetime": F.col("tpep_pickup_datetime").cast("timestamp_ntz"),
            "tpep_dropoff_datetime": F.col("tpep_dropoff_datetime").cast("timestamp_ntz"),
        }
    )


def zones_csv(folder: str) -> str:
    path = f"{folder}/taxi_zones.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(ZONES_CSV)
    return path


def zones(spark: SparkSession, folder: str) -> DataFrame:
    from tripflow.sources.files import scan_csv

    return scan_csv(spark, zones_csv(folder))
