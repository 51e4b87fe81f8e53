"""A trusted history of trip files delivered over time, in which a file can be delivered again.

The history is one table partitioned by source file and pickup month. Loading a file replaces the
partitions of that file and no others; a reader of one month sees only that month's folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.trusted import trusted_trips
from tripflow.sources.files import TRIP_SCHEMA
from tripflow.sources.tables import Layout, create_layers, scan_table, table_exists

HISTORY = "trip_history"
PARTITIONS = ("source_file", "pickup_month")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
INSERT_SETTINGS = {
    OVERWRITE_MODE: "static",  # else months that a new file lacks would stay
    # A task writes up to this many months side by side, so it need not sort its trips by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}


def match_columns(trips: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """``trips`` with the columns of ``schema``, matched by name whatever its case.

    Types follow the schema. A column the file lacks is NULL, and columns that only the file has
    come last, so no values are dropped.
    """
    found = {c.lower(): c for c in trips.columns}
    known = [
        (F.col(f"`{found.pop(f.name.lower())}`") if f.name.lower() in found else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema
    ]
    return trips.select(*known, *[F.col(f"`{c}`") for c in found.values()])


def load_delivery(
    spark: SparkSession,
    layout: Layout,
    trips: DataFrame,
    zones: DataFrame,
    source_file: str,
    rules: dict[str, Column] | None = None,
) -> None:
    """Put a trip file's trusted trips into ``trusted.trip_history`` in place of its earlier delivery.

    ``source_file`` names the delivery. All its earlier rows go, also those of months that the new
    file no longer has; other files keep theirs. Columns new to the history are added to it. A
    load that stopped midway is repeated; until then only this file's rows may be missing.
    """
    create_layers(spark, layout)
    rows = trusted_trips(match_columns(trips), zones, rules)
    month = F.date_format("pickup_datetime", "yyyy-MM")
    name = layout.qualified("trusted", HISTORY)
    if not table_exists(spark, layout, "trusted", HISTORY):
        empty = rows.where("false").select("*", F.lit("").alias("source_file"), month.alias("pickup_month"))
        writer, location = empty.write.format(layout.table_format).partitionBy(*PARTITIONS), layout.location("trusted", HISTORY)
        (writer.option("path", location) if location else writer).saveAsTable(name)
    known = {c.lower() for c in spark.table(name).columns}
    added = [f for f in rows.schema if f.name.lower() not in known]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    present = {c.lower(): c for c in rows.columns}
    stored = [f for f in spark.table(name).schema if f.name not in PARTITIONS]
    ordered = rows.select(
        *[F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None).cast(f.dataType).alias(f.name) for f in stored],
        month.alias("pickup_month"),
    )
    quoted = source_file.replace("\\", "\\\\").replace("'", "\\'")
    before = {setting: spark.conf.get(setting) for setting in INSERT_SETTINGS}
    try:
        for setting, value in INSERT_SETTINGS.items():
            spark.conf.set(setting, value)
        spark.sql(f"INSERT OVERWRITE {name} PARTITION (source_file = '{quoted}', pickup_month) SELECT * FROM {{rows}}", rows=ordered)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def history_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    """trusted_rows and airport_fees for each source_file and pickup_month of the history."""
    history = scan_table(spark, layout, "trusted", HISTORY)
    return history.groupBy(*PARTITIONS).agg(F.count("*").alias("trusted_rows"), F.sum("airport_fee").alias("airport_fees"))
