"""Plan checks: filters reach the scan, columns are pruned, the lookup is broadcast only
when small, top-k stays a top-k, and no report evaluates Python per row."""

from __future__ import annotations

import inspect

import pytest
from tests.plan_text import plan_text
from tripflow.operators.enrich import bounded_broadcast, enrich_pickup_zone
from tripflow.plans import reports


@pytest.fixture()
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_valid_filter_reaches_parquet_scan(spark, folder):
    plan = plan_text(reports.keep_valid_trips(spark, folder))
    for pushed in (
        "IsNotNull(tpep_pickup_datetime)",
        "IsNotNull(tpep_dropoff_datetime)",
        "GreaterThan(trip_distance,0.0)",
        "GreaterThan(fare_amount,0.0)",
    ):
        assert pushed in plan


def test_quality_report_reads_only_checked_columns(spark, folder):
    plan = plan_text(reports.quality_report(spark, folder))
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,"
        "trip_distance:double,fare_amount:double>" in plan
    )


def test_zone_lookup_is_broadcast(spark, folder):
    plan = plan_text(reports.trusted(spark, folder))
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan


def test_large_lookup_is_not_broadcast(spark, folder):
    trips = reports.scan_trips_parquet(spark, folder)
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    assert "ResolvedHint" not in bounded_broadcast(zones, max_rows=10)._jdf.queryExecution().analyzed().toString()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(enrich_pickup_zone(trips, zones, max_broadcast_rows=10))
        assert "SortMergeJoin LeftOuter" in plan
        plan = plan_text(enrich_pickup_zone(trips, zones))
        assert "BroadcastHashJoin LeftOuter" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_zones_is_a_top_k(spark, folder):
    plan = plan_text(reports.top_zones(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = plan_text(reports.temporal_demand(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_reconciliation_scans_trips_once(spark, folder):
    plan = plan_text(reports.count_reconciliation(spark, folder))
    assert plan.count("yellow_trips.parquet") == 1


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _report_functions():
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ == reports.__name__ and not name.startswith("_"):
            yield name, fn


@pytest.mark.parametrize("name,fn", list(_report_functions()))
def test_reports_stay_in_the_jvm(spark, folder, name, fn):
    plan = plan_text(fn(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
