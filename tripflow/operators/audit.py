"""Row counts, run summaries and stage audits.

Counts of several DataFrames are taken in one job by tagging zero-column projections of
each and aggregating their union, so each input is scanned once, reading no columns, and
no cartesian product of single-row results is ever planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.keys import zone_key
from tripflow.operators.quality import rejected_from_report, validity

SUMMARY_METRICS = ("1_registros_crudos_leidos", "2_registros_anomalos_descartados", "3_registros_validos_procesados")

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("execution_timestamp", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("metrics", T.StructType([T.StructField(m, T.LongType()) for m in SUMMARY_METRICS])),
        T.StructField("kpis_generados", T.ArrayType(T.StringType())),
    ]
)

STAGE_AUDIT_COLUMNS = ("stage", "tiempo_segundos", "registros_leidos", "registros_escritos", "descartados")


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows, repeats and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_each(frames: dict[str, DataFrame]) -> DataFrame:
    """One row with a bigint column per name: the row count of each DataFrame."""
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("_src") == name).alias(name) for name in frames])


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row DataFrames into one row (names must differ)."""
    merged = single_rows[0]
    for df in single_rows[1:]:
        merged = merged.unionByName(df, allowMissingColumns=True)
    cols = [c for df in single_rows for c in df.columns]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def run_counts(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One scan: rows read, invalid rows, and valid rows as read minus rejected."""
    counted = trips.agg(
        F.count(F.lit(1)).alias("registros_crudos_leidos"),
        F.count_if(~validity(rules)).alias("registros_anomalos_descartados"),
    )
    return counted.withColumn(
        "registros_validos_procesados", F.col("registros_crudos_leidos") - F.col("registros_anomalos_descartados")
    )


def run_summary(
    trips: DataFrame, run_name: str, kpi_tables: list[str], rules: dict[str, Column] | None = None
) -> DataFrame:
    """Run name, status, read / rejected / valid counts and KPI table names; writes nothing."""
    return run_counts(trips, rules).select(
        F.lit(run_name).alias("pipeline_name"),
        F.lit("SUCCESS").alias("status"),
        "registros_crudos_leidos",
        "registros_anomalos_descartados",
        "registros_validos_procesados",
        F.array(*[F.lit(t) for t in kpi_tables]).alias("kpis_generados"),
    )


def execution_report(raw_trips: DataFrame, stored_report: DataFrame, run_name: str, kpi_tables: list[str]) -> DataFrame:
    """The run report from the stored raw table and stored quality report.

    Rejected rows are the report's ``false`` count (0 when absent); valid rows are read
    minus rejected. ``execution_timestamp`` is the time the report is computed.
    """
    counts = side_by_side(row_count(raw_trips, "_read"), rejected_from_report(stored_report).withColumnRenamed("descartados", "_rej"))
    metrics = F.struct(
        F.col("_read").alias(SUMMARY_METRICS[0]),
        F.col("_rej").alias(SUMMARY_METRICS[1]),
        (F.col("_read") - F.col("_rej")).alias(SUMMARY_METRICS[2]),
    )
    return counts.select(
        F.lit(run_name).alias("pipeline_name"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("execution_timestamp"),
        F.lit("SUCCESS").alias("status"),
        metrics.alias("metrics"),
        F.array(*[F.lit(t) for t in kpi_tables]).alias("kpis_generados"),
    )


def flatten_summary(report: DataFrame) -> DataFrame:
    """The run report without its clock value and with the metrics as plain columns."""
    return report.select(
        "pipeline_name",
        "status",
        F.col(f"metrics.`{SUMMARY_METRICS[0]}`").alias("registros_crudos_leidos"),
        F.col(f"metrics.`{SUMMARY_METRICS[1]}`").alias("registros_anomalos_descartados"),
        F.col(f"metrics.`{SUMMARY_METRICS[2]}`").alias("registros_validos_procesados"),
        "kpis_generados",
    )


def stage_audit(
    stage: str,
    read: DataFrame,
    written: DataFrame,
    discarded: DataFrame | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """One audit row: rows read, rows written, rows discarded (from ``discarded``'s
    ``descartados``, 0 without it) and elapsed seconds when the caller measured them."""
    counts = count_each({"registros_leidos": read, "registros_escritos": written})
    if discarded is not None:
        counts = side_by_side(counts, discarded.select(F.col("descartados").cast("bigint")))
    else:
        counts = counts.withColumn("descartados", F.lit(0).cast("bigint"))
    return counts.select(
        F.lit(stage).alias("stage"),
        F.lit(seconds).cast("double").alias("tiempo_segundos"),
        "registros_leidos",
        "registros_escritos",
        "descartados",
    )


def count_reconciliation(trips: DataFrame, zones: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Raw, valid, rejected and trusted counts, and where extra trusted rows come from.

    Trips are first counted per pickup key (partial aggregation, one scan); the zone
    lookup is reduced to the number of rows per integer key; their join is therefore
    between two small tables. A key with m zone rows turns each of its valid trips into
    m trusted rows; a key with none (or NULL) keeps one row and counts as unmatched.
    """
    per_key = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("_read"), F.count_if(validity(rules)).alias("_valid")
    )
    multiplicity = (
        zones.select(zone_key("LocationID").alias("_key")).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_m"))
    )
    joined = per_key.join(multiplicity, per_key["PULocationID"] == multiplicity["_key"], "left")
    totals = joined.agg(
        F.coalesce(F.sum("_read"), F.lit(0)).cast("bigint").alias("read_rows"),
        F.coalesce(F.sum("_valid"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce(F.sum(F.col("_valid") * F.coalesce(F.col("_m"), F.lit(1))), F.lit(0)).cast("bigint").alias("trusted_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_valid"))), F.lit(0)).cast("bigint").alias("unmatched_valid_rows"),
    )
    return totals.select(
        "read_rows",
        "valid_rows",
        (F.col("read_rows") - F.col("valid_rows")).alias("rejected_rows"),
        "trusted_rows",
        "unmatched_valid_rows",
        (F.col("trusted_rows") - F.col("valid_rows")).alias("extra_rows_from_repeated_keys"),
    )
