"""Check that landed files carry the columns the jobs need, with usable types.

Only the files' schemas are read (the Parquet footer, the CSV header), so the check is
cheap whatever the data size and runs before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Required columns per table, with the types accepted for each (None: any type).
REQUIRED_COLUMNS = {
    "yellow_trips": (
        ("tpep_pickup_datetime", TIMESTAMPS),
        ("tpep_dropoff_datetime", TIMESTAMPS),
        ("trip_distance", NUMBERS),
        ("fare_amount", NUMBERS),
        ("PULocationID", INTEGERS),
    ),
    "taxi_zones": (("LocationID", None), ("Borough", None), ("Zone", None)),
}

CHECK_SCHEMA = "table_name string, column_name string, found_type string, ok boolean"


def schema_findings(schemas: dict[str, T.StructType]) -> list[tuple[str, str, str | None, bool]]:
    """(table, column, type found or None, ok) for every required column."""
    out = []
    for table, required in REQUIRED_COLUMNS.items():
        fields = {f.name: f.dataType for f in schemas[table].fields}
        for column, accepted in required:
            found = fields.get(column)
            ok = found is not None and (accepted is None or isinstance(found, accepted))
            out.append((table, column, None if found is None else found.simpleString(), ok))
    return out


def input_schema_check(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per required column: where it was found, with which type, and whether it is usable."""
    return spark.createDataFrame(schema_findings({"yellow_trips": trips.schema, "taxi_zones": zones.schema}), CHECK_SCHEMA)


class InputSchemaError(ValueError):
    """A landed file lacks a required column or has it with an unusable type."""


def require_input_columns(trips: DataFrame, zones: DataFrame) -> None:
    """Raise :class:`InputSchemaError` naming every required column that is not usable."""
    bad = [f for f in schema_findings({"yellow_trips": trips.schema, "taxi_zones": zones.schema}) if not f[3]]
    if bad:
        described = ", ".join(f"{t}.{c} ({found or 'missing'})" for t, c, found, _ in bad)
        raise InputSchemaError(f"landed files are not usable: {described}")
