"""The table-to-table jobs: raw ingestion, trusted processing, refined KPIs, run report.

``refresh_all`` runs them in order as one Spark application. After each stage succeeds it
writes a small marker naming the marker of the stage it consumed; a stage counts as done
only when its marker exists and points at the current marker of the stage before it. A
restart (``resume=True``) therefore reruns the first stage that is not done and every stage
after it, and every table it writes is replaced whole - never appended - so a table left
half written by a stopped run is overwritten, and no table mixes two runs.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.audit import RUN_REPORT_SCHEMA, count_each, execution_report, row_count, side_by_side, stage_audit
from tripflow.operators.merge import merge_corrections
from tripflow.operators.kpis import sort_demand, temporal_demand, top_zones, zone_efficiency
from tripflow.operators.enrich import enrich_pickup_zone, fits_broadcast, standardize_columns
from tripflow.operators.quality import FLAG, flag_valid, quality_report, quarantine_rows, rejected_from_report
from tripflow.operators.schema_check import InputSchemaError, require_input_columns
from tripflow.sources.files import scan_parquet, scan_zones
from tripflow.sources.tables import (
    Layout,
    create_layers,
    is_managed,
    overwrite_table,
    read_json,
    replace_table,
    scan_table,
    write_json,
)

log = logging.getLogger("tripflow")

# Table names inside the layers.
RAW_TRIPS = "yellow_trips"
RAW_ZONES = "taxi_zones"
QUALITY_REPORT = "data_quality_report"
TRUSTED_TRIPS = "yellow_trips_enriched"
QUARANTINE = "yellow_trips_quarantine"
DEMAND_KPI = "kpi1_demanda_temporal"
ZONE_KPI = "kpi2_top_10_zonas_rentables"
REPORT_FOLDER = "execution_report"

# Layer and name of every table that a refresh rebuilds.
REFRESHED_TABLES = (
    ("raw", RAW_TRIPS),
    ("raw", RAW_ZONES),
    ("trusted", TRUSTED_TRIPS),
    ("refined", QUALITY_REPORT),
    ("refined", DEMAND_KPI),
    ("refined", ZONE_KPI),
)

QUALITY_REPORT_SCHEMA = "is_valid boolean, count bigint"

STAGES = ("RAW_INGESTION", "TRUSTED_PROCESSING", "REFINED_KPIS", "EXECUTION_REPORT")

REFRESH_COLUMNS = (
    "raw_trip_rows",
    "raw_zone_rows",
    "rejected_rows",
    "valid_rows",
    "trusted_rows",
    "demand_rows",
    "top_zone_rows",
)


# Run name reported when the caller gives none.
RUN_NAME = "taxi_refresh"


def kpi_table_names(layout: Layout | None = None) -> list[str]:
    """Qualified names of the demand table, then the zone table (default layer names
    when no layout is given)."""
    layout = layout or Layout()
    return [layout.qualified("refined", DEMAND_KPI), layout.qualified("refined", ZONE_KPI)]


def report_path(layout: Layout) -> str:
    return f"{layout.landing_folder}/{REPORT_FOLDER}"


def with_retries(action: Callable[[], object], attempts: int = 3, wait_seconds: float = 60.0, sleep=time.sleep):
    """Run ``action``; on failure retry up to ``attempts - 1`` times, ``wait_seconds`` apart.

    Unusable input schemas are not retried: waiting does not fix a file.
    """
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except InputSchemaError:
            raise
        except Exception:
            if attempt == attempts:
                raise
            log.warning("attempt %d of %d failed; retrying in %.0f s", attempt, attempts, wait_seconds, exc_info=True)
            sleep(wait_seconds)
    return None


def _settle(spark: SparkSession, audit: DataFrame) -> DataFrame:
    """Compute a one-row audit once, log it, and return it as a local DataFrame."""
    row = audit.first()
    log.info("stage %s: read %s, written %s, discarded %s", row["stage"], row["registros_leidos"], row["registros_escritos"], row["descartados"])
    return spark.createDataFrame([row], audit.schema)


def ingest_raw(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    layout: Layout,
    attempts: int = 3,
    wait_seconds: float = 60.0,
) -> DataFrame:
    """Create the layers and land the trip file and zone lookup unchanged as raw tables.

    Nothing is filtered, cast, trimmed or deduplicated. The files' schemas are checked
    first, and a missing or unusable column stops the stage before anything is written.
    Both tables are replaced whole on every attempt, so a retry never appends. Rows read
    are counted by an observation on the write itself, not by another scan. Returns the
    stage audit row.
    """
    started = time.monotonic()

    def load() -> int:
        trips, zones = scan_parquet(spark, trips_path), scan_zones(spark, zones_path)
        require_input_columns(trips, zones)
        create_layers(spark, layout)
        read = Observation("raw_trip_rows")
        overwrite_table(trips.observe(read, F.count(F.lit(1)).alias("rows")), layout, "raw", RAW_TRIPS)
        overwrite_table(zones, layout, "raw", RAW_ZONES)
        return read.get["rows"]

    read_rows = with_retries(load, attempts, wait_seconds)
    written = row_count(scan_table(spark, layout, "raw", RAW_TRIPS), "registros_escritos")
    audit = written.select(
        F.lit("RAW_INGESTION").alias("stage"),
        F.lit(time.monotonic() - started).cast("double").alias("tiempo_segundos"),
        F.lit(read_rows).cast("bigint").alias("registros_leidos"),
        "registros_escritos",
        F.lit(0).cast("bigint").alias("descartados"),
    )
    return _settle(spark, audit)


def store_quality_report(
    spark: SparkSession, trips: DataFrame, layout: Layout, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Replace ``refined.data_quality_report`` with the trips' validity counts; read it back."""
    create_layers(spark, layout)
    overwrite_table(quality_report(trips, rules), layout, "refined", QUALITY_REPORT)
    return scan_table(spark, layout, "refined", QUALITY_REPORT)


def build_trusted(spark: SparkSession, layout: Layout, rules: dict[str, Column] | None = None) -> DataFrame:
    """Store the trusted trips and the quality report from the raw tables, in one scan.

    Every raw row is flagged once; an observation on the flagged rows counts valid and
    invalid rows while the valid ones are enriched and written, so the quality report
    needs no second pass over the raw trips. Spark applies metrics of a write once per
    successful task, so retried tasks do not count twice. That holds only while the lookup is
    broadcast: a larger one puts a shuffle behind the counted rows, whose tasks may rerun and
    count again, so the rows are then counted by a query of their own. The report is stored from those
    counts, with a row only for a flag value that occurs. Invalid rows are counted, not
    stored. Returns the stage audit row; discarded rows come from the stored report.
    """
    started = time.monotonic()
    raw = scan_table(spark, layout, "raw", RAW_TRIPS)
    zones = scan_table(spark, layout, "raw", RAW_ZONES)
    tallies = [F.count_if(F.col(FLAG)).alias("valid"), F.count_if(~F.col(FLAG)).alias("invalid")]
    flagged = flag_valid(raw, rules)
    counts = None
    if fits_broadcast(zones):
        observed = Observation("trip_validity")
        flagged = flagged.observe(observed, *tallies)
    else:
        counts = flagged.agg(*tallies).first()
    valid = flagged.where(F.col(FLAG)).drop(FLAG)
    overwrite_table(standardize_columns(enrich_pickup_zone(valid, zones)), layout, "trusted", TRUSTED_TRIPS)
    counts = counts or observed.get
    rows = [(flag, counts[key]) for flag, key in ((False, "invalid"), (True, "valid")) if counts[key] > 0]
    create_layers(spark, layout)
    overwrite_table(spark.createDataFrame(rows, QUALITY_REPORT_SCHEMA), layout, "refined", QUALITY_REPORT)
    report = scan_table(spark, layout, "refined", QUALITY_REPORT)
    written = scan_table(spark, layout, "trusted", TRUSTED_TRIPS)
    audit = stage_audit("TRUSTED_PROCESSING", raw, written, rejected_from_report(report), time.monotonic() - started)
    return _settle(spark, audit)


def build_refined(spark: SparkSession, layout: Layout, k: int = 10) -> DataFrame:
    """Store the demand KPI and the top-``k`` zone KPI; return the demand table in KPI order."""
    trusted = scan_table(spark, layout, "trusted", TRUSTED_TRIPS)
    overwrite_table(temporal_demand(trusted), layout, "refined", DEMAND_KPI)
    overwrite_table(top_zones(zone_efficiency(trusted), k), layout, "refined", ZONE_KPI)
    return sort_demand(scan_table(spark, layout, "refined", DEMAND_KPI))


def publish_execution_report(spark: SparkSession, layout: Layout, run_name: str) -> DataFrame:
    """Build the run report from the stored raw table and quality report, save it as JSON
    in the landing folder (replacing the last one) and return it read back.

    A missing quality report is an error, never "0 rejected".
    """
    raw = scan_table(spark, layout, "raw", RAW_TRIPS)
    stored = scan_table(spark, layout, "refined", QUALITY_REPORT)
    path = report_path(layout)
    write_json(execution_report(raw, stored, run_name, kpi_table_names(layout)), path)
    return read_json(spark, path, RUN_REPORT_SCHEMA)


def store_quarantine(spark: SparkSession, trips: DataFrame, layout: Layout, rules: dict[str, Column] | None = None) -> DataFrame:
    """Replace the quarantine table with the invalid trips and the rules they fail."""
    create_layers(spark, layout)
    overwrite_table(quarantine_rows(trips, rules), layout, "trusted", QUARANTINE)
    return scan_table(spark, layout, "trusted", QUARANTINE)


def merge_trusted(
    spark: SparkSession, layout: Layout, corrections: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Merge late and corrected trips into the stored trusted table; return the new table.

    The old table stays readable until the merged rows are complete. KPI tables are not touched;
    :func:`build_refined` computes them anew.
    """
    trusted = scan_table(spark, layout, "trusted", TRUSTED_TRIPS)
    zones = scan_table(spark, layout, "raw", RAW_ZONES)
    replace_table(merge_corrections(trusted, corrections, zones, rules), layout, "trusted", TRUSTED_TRIPS)
    return scan_table(spark, layout, "trusted", TRUSTED_TRIPS)


def stored_tables(spark: SparkSession, layout: Layout) -> DataFrame:
    """(table_name, managed, row_count) of the six tables of a refresh, read back by name."""

    def inventory(layer: str, table: str) -> DataFrame:
        managed = F.lit(is_managed(spark, layout, layer, table))
        rows = row_count(scan_table(spark, layout, layer, table), "row_count")
        return rows.select(F.lit(f"{layer}.{table}").alias("table_name"), managed.alias("managed"), "row_count")

    return reduce(DataFrame.union, [inventory(*place) for place in REFRESHED_TABLES])


def refresh_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row read back from the stored tables: the counts a full refresh must reconcile."""
    counts = count_each(
        {
            "raw_trip_rows": scan_table(spark, layout, "raw", RAW_TRIPS),
            "raw_zone_rows": scan_table(spark, layout, "raw", RAW_ZONES),
            "trusted_rows": scan_table(spark, layout, "trusted", TRUSTED_TRIPS),
            "demand_rows": scan_table(spark, layout, "refined", DEMAND_KPI),
            "top_zone_rows": scan_table(spark, layout, "refined", ZONE_KPI),
        }
    )
    report = scan_table(spark, layout, "refined", QUALITY_REPORT).agg(
        F.coalesce(F.sum(F.when(~F.col("is_valid"), F.col("count"))), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce(F.sum(F.when(F.col("is_valid"), F.col("count"))), F.lit(0)).cast("bigint").alias("valid_rows"),
    )
    return side_by_side(counts, report).select(*REFRESH_COLUMNS)


# --- stage markers ------------------------------------------------------------------------


def _marker_path(layout: Layout, stage: str) -> str:
    return f"{layout.marker_folder}/{stage.lower()}"


def read_marker(spark: SparkSession, layout: Layout, stage: str) -> dict | None:
    """The marker a finished stage left, or None."""
    try:
        row = spark.read.schema("stage string, marker string, upstream string").json(_marker_path(layout, stage)).first()
    except AnalysisException:
        return None
    return row.asDict() if row else None


def _write_marker(spark: SparkSession, layout: Layout, stage: str, upstream: str) -> str:
    marker = uuid.uuid4().hex
    spark.createDataFrame([(stage, marker, upstream)], "stage string, marker string, upstream string").coalesce(1).write.mode(
        "overwrite"
    ).json(_marker_path(layout, stage))
    return marker


def landed_source(spark: SparkSession, *paths: str) -> str:
    """Names the landed inputs by path, size and time of change, so that a new delivery is seen."""
    files = spark.read.format("binaryFile").load(list(paths))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count("*").alias("files"), F.sum(state).alias("state")).first()
    return f"{'|'.join(paths)}|{row['files']}|{row['state']}"


def completed_stages(spark: SparkSession, layout: Layout, source: str) -> list[str]:
    """Stages whose markers form an unbroken chain from ``source`` (the landed inputs)."""
    done, upstream = [], source
    for stage in STAGES:
        m = read_marker(spark, layout, stage)
        if m is None or m["upstream"] != upstream:
            break
        done.append(stage)
        upstream = m["marker"]
    return done


def refresh_all(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    layout: Layout,
    run_name: str = RUN_NAME,
    resume: bool = False,
    k: int = 10,
    attempts: int = 3,
    wait_seconds: float = 60.0,
    until: str | None = None,
) -> DataFrame | None:
    """Rebuild all six tables and the run report from the landed files, stage by stage.

    Each stage starts only after the previous one succeeded; an error stops the run. With
    ``resume`` the stages already done for these inputs are skipped. ``until`` names the
    last stage to run (all by default). Returns :func:`refresh_summary` read back from the
    tables once the last stage has run, else None.
    """
    source = landed_source(spark, trips_path, zones_path)
    done = completed_stages(spark, layout, source) if resume else []
    actions = {
        "RAW_INGESTION": lambda: ingest_raw(spark, trips_path, zones_path, layout, attempts, wait_seconds),
        "TRUSTED_PROCESSING": lambda: build_trusted(spark, layout),
        "REFINED_KPIS": lambda: build_refined(spark, layout, k),
        "EXECUTION_REPORT": lambda: publish_execution_report(spark, layout, run_name),
    }
    upstream = source
    for stage in STAGES:
        if stage in done:
            upstream = read_marker(spark, layout, stage)["marker"]
            log.info("stage %s already done; skipped", stage)
            if stage == until:
                return None
            continue
        # A marker without a predecessor: until the stage is done, neither it nor a later one counts.
        _write_marker(spark, layout, stage, "started")
        actions[stage]()
        upstream = _write_marker(spark, layout, stage, upstream)
        if stage == until:
            return None
    return refresh_summary(spark, layout)
