"""Scans of landed files.

Trips come as Parquet and keep the schema embedded in the file. The zone lookup comes as a
CSV with a header and is read without type inference, so every column, the key included,
is a string, exactly as written (leading zeros, blanks, case and accents kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a trip record as the meter vendors deliver it.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

# Late and corrected trips also carry a rising id.
CORRECTION_SCHEMA = T.StructType([T.StructField("correction_id", T.LongType()), *TRIP_SCHEMA])

# Columns of the zone lookup, all text as a CSV read without inference gives them.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema embedded in the files; nothing is cast or filtered."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header: names from the header, every value a string.

    An empty field reads as NULL; quoted fields may hold commas, and a doubled quote inside
    a quoted field is one quote. Leading and trailing blanks stay.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def scan_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a ``.csv`` file or from Parquet written from one."""
    if path.rstrip("/").lower().endswith(".csv"):
        return scan_csv(spark, path)
    return scan_parquet(spark, path)


def scan_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a small code-to-name lookup (rate codes, payment types)."""
    return scan_zones(spark, path)


def scan_trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Stream trip Parquet as it lands in ``folder``, with the declared schema.

    ``file_glob`` names files, or folders whose part files are all read. Files are picked up once each; progress lives in the streaming query's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")
