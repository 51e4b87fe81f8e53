"""Reports that store tables, each ``(spark, folder)`` over a landing folder.

Each call writes under a new layout rooted in the session's shared scratch folder
(``spark.checkpoint.dir``), then returns what it reads back from the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import audit, quality, sketches
from tripflow.operators.quality import rejected_from_report as _rejected
from tripflow.plans import jobs
from tripflow.sources.landing import Landing
from tripflow.sources.storage import fresh_folder
from tripflow.sources.tables import Layout, create_layers, overwrite_table, read_json, scan_table, write_json


def fresh_layout(spark: SparkSession, purpose: str = "layers") -> Layout:
    """A layout with a new folder and layer schemas of its own, so that no live table is replaced."""
    root = fresh_folder(spark, purpose)
    run = root.rsplit("-", 1)[-1]
    return Layout(root=root, raw=f"raw_{run}", trusted=f"trusted_{run}", refined=f"refined_{run}")


def _ingested(spark: SparkSession, folder: str) -> tuple[Layout, DataFrame]:
    landing = Landing(folder)
    layout = fresh_layout(spark)
    audit_row = jobs.ingest_raw(spark, landing.trips_path, landing.zones_path(spark), layout)
    return layout, audit_row


def trusted_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files, store the quality report and trusted trips; return the trusted table."""
    layout, _ = _ingested(spark, folder)
    jobs.build_trusted(spark, layout)
    return scan_table(spark, layout, "trusted", jobs.TRUSTED_TRIPS)


def refined_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Land, validate and enrich, then store both KPI tables; return the demand table."""
    layout, _ = _ingested(spark, folder)
    jobs.build_trusted(spark, layout)
    return jobs.build_refined(spark, layout)


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, written and discarded by the raw and trusted stages."""
    layout, raw_audit = _ingested(spark, folder)
    return raw_audit.unionByName(jobs.build_trusted(spark, layout))


def execution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Land and validate, then publish the JSON run report; return it read back."""
    layout, _ = _ingested(spark, folder)
    jobs.build_trusted(spark, layout)
    return jobs.publish_execution_report(spark, layout, jobs.RUN_NAME)


def rejected_from_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trips' quality report, then read the rejected count back from it."""
    layout = fresh_layout(spark)
    stored = jobs.store_quality_report(spark, Landing(folder).trips(spark), layout)
    return _rejected(stored)


def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store invalid trips with the rules they fail in the quarantine table; read it back."""
    return jobs.store_quarantine(spark, Landing(folder).trips(spark), fresh_layout(spark))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips per vendor, pickup date and combination of failed rules."""
    return quality.quarantine_summary(quarantine_invalid_trips(spark, folder))


def trusted_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trusted trips, merge the folder's late and corrected trips into them; return the table."""
    layout, _ = _ingested(spark, folder)
    jobs.build_trusted(spark, layout)
    return jobs.merge_trusted(spark, layout, Landing(folder).corrections(spark))


def catalog_only_refresh(spark: SparkSession, folder: str, catalog: str = "spark_catalog") -> DataFrame:
    """Refresh all tables under a catalog that manages them; list them with their rows."""
    report_folder = fresh_folder(spark, "landing")
    run = report_folder.rsplit("-", 1)[-1]
    layout = Layout(catalog=catalog, landing=report_folder, raw=f"raw_{run}", trusted=f"trusted_{run}", refined=f"refined_{run}")
    landing = Landing(folder)
    jobs.refresh_all(spark, landing.trips_path, landing.zones_path(spark), layout)
    return jobs.stored_tables(spark, layout)


def od_pairs_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch of zone pairs per day, then answer every span of days of January 2023 from them."""
    layout = fresh_layout(spark)
    create_layers(spark, layout)
    overwrite_table(sketches.daily_pair_sketches(Landing(folder).trips(spark)), layout, "refined", "daily_zone_pairs")
    daily = scan_table(spark, layout, "refined", "daily_zone_pairs")
    return sketches.distinct_pairs_by_span(daily, dt.date(2023, 1, 1), dt.date(2023, 1, 31))


def table_round_trip(spark: SparkSession, folder: str, table: str = "yellow_trips") -> DataFrame:
    """Store the trips in the raw layer and read them back by name from a new session."""
    layout = fresh_layout(spark)
    create_layers(spark, layout)
    overwrite_table(Landing(folder).trips(spark), layout, "raw", table)
    return scan_table(spark.newSession(), layout, "raw", table)


def overwrite_table_twice(spark: SparkSession, folder: str, table: str = "yellow_trips") -> DataFrame:
    """Store all trips, then overwrite the same table from a new session with vendor 1 only."""
    layout = fresh_layout(spark)
    create_layers(spark, layout)
    overwrite_table(Landing(folder).trips(spark), layout, "raw", table)
    second = spark.newSession()
    overwrite_table(Landing(folder).trips(second).where(F.col("VendorID") == 1), layout, "raw", table)
    return scan_table(spark, layout, "raw", table)


def write_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run summary twice to one JSON folder and read the folder back."""
    layout = fresh_layout(spark)
    summary = audit.run_summary(Landing(folder).trips(spark), jobs.RUN_NAME, jobs.kpi_table_names())
    path = jobs.report_path(layout)
    write_json(summary, path)
    write_json(summary, path)
    return read_json(spark, path, summary.schema)
