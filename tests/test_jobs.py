"""The layer jobs on the smallest tables: ingestion, trusted processing, KPIs, run report,
full refresh, restart after a stop, and table and JSON round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.operators import audit
from tripflow.plans import jobs, stored
from tripflow.sources.files import scan_csv
from tripflow.sources.tables import Layout, create_layers, overwrite_table, read_json, scan_table, write_json


@pytest.fixture()
def landed(spark, data_root, scratch):
    """The sf0.001 trips path and the zone rows written as a CSV file."""
    folder = f"{data_root}/sf0.001"
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    csv = f"{scratch}/landing/taxi_zones.csv"
    (
        zones.coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv)
    )
    return f"{folder}/yellow_trips.parquet", csv, zones


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_csv_round_trip_keeps_text(spark, landed):
    _, csv, zones = landed
    back = scan_csv(spark, csv)
    assert back.dtypes == [(c, "string") for c in zones.columns]
    assert _rows(back) == _rows(zones)


def test_raw_ingestion_lands_files_unchanged(spark, landed, scratch):
    trips_path, csv, zones = landed
    layout = Layout(root=f"{scratch}/layers")
    row = jobs.ingest_raw(spark, trips_path, csv, layout).first()
    assert row.stage == "RAW_INGESTION"
    assert row.registros_leidos == row.registros_escritos == spark.read.parquet(trips_path).count()
    assert row.descartados == 0
    raw = scan_table(spark, layout, "raw", jobs.RAW_TRIPS)
    assert raw.schema == spark.read.parquet(trips_path).schema
    assert _rows(scan_table(spark, layout, "raw", jobs.RAW_ZONES)) == _rows(zones)
    again = jobs.ingest_raw(spark, trips_path, csv, layout).first()
    assert again.registros_escritos == row.registros_escritos


def test_full_refresh_reconciles_and_is_repeatable(spark, landed, scratch):
    trips_path, csv, _ = landed
    layout = Layout(root=f"{scratch}/layers")
    first = jobs.refresh_all(spark, trips_path, csv, layout).first()
    assert first.raw_trip_rows == first.rejected_rows + first.valid_rows
    assert first.trusted_rows >= first.valid_rows
    assert first.top_zone_rows == 10
    tables = {
        t: _rows(scan_table(spark, layout, layer, t))
        for layer, t in [("trusted", jobs.TRUSTED_TRIPS), ("refined", jobs.DEMAND_KPI), ("refined", jobs.ZONE_KPI)]
    }
    second = jobs.refresh_all(spark, trips_path, csv, layout).first()
    assert second == first
    for layer, t in [("trusted", jobs.TRUSTED_TRIPS), ("refined", jobs.DEMAND_KPI), ("refined", jobs.ZONE_KPI)]:
        assert _rows(scan_table(spark, layout, layer, t)) == tables[t]
    report = read_json(spark, jobs.report_path(layout)).collect()
    assert len(report) == 1
    assert report[0].metrics["2_registros_anomalos_descartados"] == first.rejected_rows
    assert report[0].kpis_generados == jobs.kpi_table_names(layout)


@pytest.mark.parametrize("stopped_after", ["RAW_INGESTION", "TRUSTED_PROCESSING", "REFINED_KPIS"])
def test_resume_after_stop_equals_clean_run(spark, landed, scratch, stopped_after):
    trips_path, csv, _ = landed
    clean = jobs.refresh_all(spark, trips_path, csv, Layout(root=f"{scratch}/clean")).first()
    layout = Layout(root=f"{scratch}/stopped")
    jobs.refresh_all(spark, trips_path, csv, layout, until=stopped_after)
    assert jobs.completed_stages(spark, layout, jobs.landed_source(spark, trips_path, csv))[-1] == stopped_after
    # the next stage stopped inside its first write, leaving a few stray rows behind
    stray = spark.range(3).select(F.lit("stray").alias("dia_semana"))
    interrupted = {
        "RAW_INGESTION": layout.location("trusted", jobs.TRUSTED_TRIPS),
        "TRUSTED_PROCESSING": layout.location("refined", jobs.DEMAND_KPI),
        "REFINED_KPIS": jobs.report_path(layout),
    }[stopped_after]
    if stopped_after == "REFINED_KPIS":
        stray.write.mode("overwrite").json(interrupted)
    else:
        stray.write.mode("overwrite").parquet(interrupted)
    resumed = jobs.refresh_all(spark, trips_path, csv, layout, resume=True).first()
    assert resumed == clean
    assert jobs.completed_stages(spark, layout, jobs.landed_source(spark, trips_path, csv)) == list(jobs.STAGES)


def test_rerunning_a_stage_invalidates_later_ones(spark, landed, scratch):
    trips_path, csv, _ = landed
    layout = Layout(root=f"{scratch}/layers")
    jobs.refresh_all(spark, trips_path, csv, layout)
    source = jobs.landed_source(spark, trips_path, csv)
    jobs.refresh_all(spark, trips_path, csv, layout, until="RAW_INGESTION")
    assert jobs.completed_stages(spark, layout, source) == ["RAW_INGESTION"]


def test_overwrite_twice_keeps_only_second_contents(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet")
    layout = Layout(root=f"{scratch}/layers", raw="raw_overwrite_case")
    create_layers(spark, layout)
    overwrite_table(trips, layout, "raw", "t")
    overwrite_table(trips.where("VendorID = 1"), layout, "raw", "t")
    back = scan_table(spark.newSession(), layout, "raw", "t")
    assert _rows(back) == _rows(trips.where("VendorID = 1"))


def test_json_report_replaces_previous(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet")
    path = f"{scratch}/report"
    write_json(audit.run_summary(trips.limit(10), "first", ["a"]), path)
    summary = audit.run_summary(trips, "second", ["a", "b"])
    write_json(summary, path)
    back = read_json(spark, path, summary.schema).collect()
    assert [r.pipeline_name for r in back] == ["second"]
    assert back[0].kpis_generados == ["a", "b"]


def test_retries_wait_between_attempts():
    waits, calls = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("source not reachable yet")
        return "done"

    assert jobs.with_retries(flaky, attempts=3, wait_seconds=60, sleep=waits.append) == "done"
    assert waits == [60, 60]
    with pytest.raises(OSError):
        jobs.with_retries(lambda: (_ for _ in ()).throw(OSError("down")), attempts=3, wait_seconds=60, sleep=waits.append)


def test_stored_reports_read_back(spark, data_root):
    folder = f"{data_root}/sf0.001"
    audit_rows = {r.stage: r for r in stored.stage_audit(spark, folder).collect()}
    raw, trusted = audit_rows["RAW_INGESTION"], audit_rows["TRUSTED_PROCESSING"]
    assert raw.registros_leidos == raw.registros_escritos == trusted.registros_leidos
    flags = spark.read.parquet(f"{folder}/yellow_trips.parquet")
    from tripflow.operators.quality import discarded_count

    assert trusted.descartados == discarded_count(flags).first()[0]
    report = stored.execution_report(spark, folder).first()
    assert report.status == "SUCCESS"
    assert report.metrics["1_registros_crudos_leidos"] == raw.registros_leidos


@pytest.mark.parametrize("stage", ["RAW_INGESTION", "TRUSTED_PROCESSING"])
def test_resume_distrusts_a_stage_that_was_running_again(spark, landed, scratch, monkeypatch, stage):
    trips_path, csv, _ = landed
    layout = Layout(root=f"{scratch}/again", raw="raw_again", trusted="trusted_again", refined="refined_again")
    clean = jobs.refresh_all(spark, trips_path, csv, layout).first()
    table = {"RAW_INGESTION": ("raw", jobs.RAW_TRIPS), "TRUSTED_PROCESSING": ("trusted", jobs.TRUSTED_TRIPS)}[stage]

    def stop(*args, **kwargs):
        few = spark.createDataFrame(scan_table(spark, layout, *table).limit(5).collect(), scan_table(spark, layout, *table).schema)
        overwrite_table(few, layout, *table)
        raise RuntimeError("stopped inside the write")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, {"RAW_INGESTION": "ingest_raw", "TRUSTED_PROCESSING": "build_trusted"}[stage], stop)
        with pytest.raises(RuntimeError):
            jobs.refresh_all(spark, trips_path, csv, layout)
    assert jobs.refresh_all(spark, trips_path, csv, layout, resume=True).first() == clean
    assert jobs.refresh_all(spark, trips_path, csv, layout, resume=True, until=stage) is None


def test_stored_reports_leave_live_tables_alone(spark, landed, data_root, scratch):
    trips_path, csv, _ = landed
    layout = Layout(root=f"{scratch}/live")
    before = jobs.refresh_all(spark, trips_path, csv, layout).first()
    for report in (stored.overwrite_table_twice, stored.trusted_processing, stored.refined_kpis):
        report(spark, f"{data_root}/sf0.001").count()
    assert jobs.refresh_summary(spark, layout).first() == before


def test_large_lookups_leave_the_quality_counts_alone(spark, landed, scratch, monkeypatch):
    trips_path, csv, _ = landed
    layout = Layout(root=f"{scratch}/large", raw="raw_large", trusted="trusted_large", refined="refined_large")
    jobs.ingest_raw(spark, trips_path, csv, layout)
    observed = jobs.build_trusted(spark, layout).first()
    monkeypatch.setattr(jobs, "fits_broadcast", lambda lookup: False)
    counted = jobs.build_trusted(spark, layout).first()
    assert counted.asDict() | {"tiempo_segundos": 0} == observed.asDict() | {"tiempo_segundos": 0}


def test_refresh_with_tables_managed_by_the_catalog(spark, landed, scratch):
    trips_path, csv, _ = landed
    clean = jobs.refresh_all(spark, trips_path, csv, Layout(root=f"{scratch}/rooted")).first()
    names = {layer: f"{layer}_managed" for layer in ("raw", "trusted", "refined")}
    layout = Layout(catalog="spark_catalog", landing=f"{scratch}/reports", **names)
    assert jobs.refresh_all(spark, trips_path, csv, layout, until="TRUSTED_PROCESSING") is None
    assert jobs.refresh_all(spark, trips_path, csv, layout, resume=True).first() == clean
    assert spark.catalog.getTable(f"spark_catalog.raw_managed.{jobs.RAW_TRIPS}").tableType == "MANAGED"
    assert read_json(spark, f"{scratch}/reports/{jobs.REPORT_FOLDER}").count() == 1
    with pytest.raises(ValueError, match="landing folder"):
        jobs.refresh_all(spark, trips_path, csv, Layout())
