"""Corrections, redelivered files, refunds, routes and forecasts on made-up trips, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.operators import forecast, routes, sketches
from tripflow.operators.merge import merge_corrections
from tripflow.operators.refunds import reconcile_refunds
from tripflow.operators.trusted import trusted_trips
from tripflow.plans import comparison, history, jobs
from tripflow.plans.stored import fresh_layout
from tripflow.sources.files import TRIP_SCHEMA
from tripflow.sources.tables import Layout, create_layers, overwrite_table, replace_table, scan_table

START = dt.datetime(2023, 1, 2, 9)


def made_up_trips(count: int, seed: int = 1) -> list[dict]:
    """Trips with few distinct times, zones and fares, so that keys repeat; some invalid, some with NULLs."""
    pick = random.Random(seed).choice
    trips = []
    for _ in range(count):
        pickup = pick([None, *(START + dt.timedelta(microseconds=150_000_000 * k + pick([0, 1])) for k in range(12))])
        dropoff = (pickup or START) + dt.timedelta(minutes=pick([0, 7, 7, 7]))
        trips.append(
            {
                "VendorID": pick([1, 2]),
                "tpep_pickup_datetime": pickup,
                "tpep_dropoff_datetime": dropoff,
                "PULocationID": pick([None, 1, 2]),
                "DOLocationID": pick([3, 4]),
                "trip_distance": pick([0.0, 1.5, 1.5, 2.0]),
                "fare_amount": pick([-8.0, 8.0, 8.0, 9.5, float("nan"), None]),
                "airport_fee": pick([None, 1.25]),
            }
        )
    return trips


def valid(trip: dict) -> bool:
    pickup, fare = trip["tpep_pickup_datetime"], trip["fare_amount"]
    return pickup is not None and pickup < trip["tpep_dropoff_datetime"] and trip["trip_distance"] > 0 and fare is not None and not fare <= 0


@pytest.fixture()
def table(spark):
    def build(trips: list[dict], numbered: bool = False):
        rows = [tuple(x.get(c) for c in TRIP_SCHEMA.names) for x in trips]
        df = spark.createDataFrame(rows, TRIP_SCHEMA)
        if not numbered:
            return df
        columns = "correction_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)
        return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], columns)

    return build


@pytest.fixture()
def zones(spark):
    rows = [("1", "North", "Harbor", "Core"), ("01", "North", "Harbor 2", None), ("3", "South", "Park", None)]
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")


def test_merging_again_or_in_pieces_changes_nothing(spark, table, zones):
    trusted = trusted_trips(table(made_up_trips(150)), zones)
    corrections = table(made_up_trips(60, seed=2), numbered=True)
    once = merge_corrections(trusted, corrections, zones).collect()
    assert Counter(map(repr, once)) != Counter(map(repr, trusted.collect()))
    pieces = trusted
    for low in (0, 20, 40):
        pieces = merge_corrections(pieces, corrections.where(F.col("correction_id").between(low, low + 19)), zones)
    shuffled = merge_corrections(trusted, corrections.orderBy(F.rand(3)), zones)
    again = merge_corrections(shuffled, corrections, zones)
    for other in (pieces, shuffled, again):
        assert_same_rows(other.collect(), once)


def test_merge_replaces_the_stored_table_it_reads(spark, table, zones, scratch):
    managed = Layout(landing=scratch, raw="raw_merge", trusted="trusted_merge", refined="refined_merge")
    results = []
    for layout in (fresh_layout(spark), managed):
        create_layers(spark, layout)
        overwrite_table(table(made_up_trips(150)), layout, "raw", jobs.RAW_TRIPS)
        overwrite_table(zones, layout, "raw", jobs.RAW_ZONES)
        jobs.build_trusted(spark, layout)
        for _ in range(2):
            results.append(jobs.merge_trusted(spark, layout, table(made_up_trips(60, seed=2), numbered=True)).collect())
        jobs.build_refined(spark, layout)
    for other in results[1:]:
        assert_same_rows(other, results[0])


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    for layout in (fresh_layout(spark), Layout(landing=scratch, raw="raw_fail", trusted="trusted_fail", refined="refined_fail")):
        create_layers(spark, layout)
        overwrite_table(spark.range(5), layout, "raw", "numbers")
        broken = scan_table(spark, layout, "raw", "numbers").select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("bigint").alias("id"))
        with pytest.raises(Exception, match="stop"):
            replace_table(broken, layout, "raw", "numbers")
        assert scan_table(spark, layout, "raw", "numbers").count() == 5
        replace_table(scan_table(spark, layout, "raw", "numbers").where("id > 2"), layout, "raw", "numbers")
        assert scan_table(spark, layout, "raw", "numbers").count() == 2


def test_managed_table_is_replaced_after_a_write_that_stopped(spark, scratch):
    layout = Layout(landing=scratch, raw="raw_stop", trusted="trusted_stop", refined="refined_stop")
    create_layers(spark, layout)
    stopping = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("bigint").alias("id"))
    for stored in (0, 3):
        with pytest.raises(Exception, match="stop"):
            overwrite_table(stopping, layout, "raw", "numbers")
        # Made-up remains of a task that never finished.
        place = spark.sql("DESCRIBE EXTENDED raw_stop.numbers").where("col_name = 'Location'").first()["data_type"]
        spark.range(7).write.mode("append").parquet(f"{place}/_temporary/left")
        overwrite_table(spark.range(stored + 1), layout, "raw", "numbers")
        assert scan_table(spark, layout, "raw", "numbers").count() == stored + 1
    overwrite_table(spark.range(2).selectExpr("id", "'x' AS added"), layout, "raw", "numbers")
    assert scan_table(spark, layout, "raw", "numbers").columns == ["id", "added"]


def test_history_replaces_only_the_redelivered_file(spark, table, zones):
    first, second = table(made_up_trips(80, seed=3)), table(made_up_trips(80, seed=4))
    moved = second.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime") - F.expr("INTERVAL 1 MONTH"))
    respelled = second.withColumnRenamed("airport_fee", "Airport_fee").withColumn("VendorID", F.col("VendorID").cast("int"))
    layout, other = fresh_layout(spark), fresh_layout(spark)
    spark.conf.set(history.OVERWRITE_MODE, "dynamic")
    try:
        for name, delivery in (("o'ne", first), ("two", moved.unionByName(second)), ("two", respelled.withColumn("surcharge", F.lit(2)))):
            history.load_delivery(spark, layout, delivery, zones, name)
        assert spark.conf.get(history.OVERWRITE_MODE) == "dynamic"
    finally:
        spark.conf.unset(history.OVERWRITE_MODE)
    for name, delivery in (("two", second), ("o'ne", first), ("o'ne", first)):
        history.load_delivery(spark, other, delivery, zones, name)
    found = history.history_summary(spark, layout).collect()
    assert {(x.source_file, x.pickup_month) for x in found} == {("o'ne", "2023-01"), ("two", "2023-01")}
    assert_same_rows(found, history.history_summary(spark, other).collect())
    stored = scan_table(spark, layout, "trusted", history.HISTORY)
    assert {tuple(x) for x in stored.select("source_file", "surcharge").distinct().collect()} == {("o'ne", None), ("two", 2)}
    for name, delivery in (("o'ne", first), ("two", second)):
        own = stored.where(F.col("source_file") == name).drop("surcharge", *history.PARTITIONS)
        assert_same_rows(own.collect(), trusted_trips(delivery, zones).select(own.columns).collect())


def test_history_load_does_not_sort_the_trips(spark, table, zones, monkeypatch):
    plans, run = [], type(spark).sql

    def explained(self, text, *args, **named):
        if text.startswith("INSERT"):
            plans.append(run(self, f"EXPLAIN {text}", *args, **named).first()[0])
        return run(self, text, *args, **named)

    monkeypatch.setattr(type(spark), "sql", explained)
    # Made-up trips over more months than a task writes side by side.
    trips = table(made_up_trips(200, seed=6)).withColumn("months", F.explode(F.sequence(F.lit(0), F.lit(29))))
    pickup, dropoff = (F.expr(f"{c} + make_ym_interval(0, months)") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    trips = trips.withColumns({"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}).drop("months")
    layout = fresh_layout(spark)
    history.load_delivery(spark, layout, trips, zones, "one")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    stored = scan_table(spark, layout, "trusted", history.HISTORY)
    assert stored.select("pickup_month").distinct().count() == 30
    assert_same_rows(stored.drop(*history.PARTITIONS).collect(), trusted_trips(trips, zones).collect())


def test_refunds_cancel_as_many_trips_as_possible(table):
    trips = made_up_trips(400, seed=5)
    keys = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
    open_trips, counts = {}, {v: Counter() for v in (1, 2)}
    for x in trips:
        if valid(x):
            open_trips.setdefault((*map(x.get, keys), str(x["fare_amount"])), []).append(x)
            counts[x["VendorID"]]["valid"] += 1
    for x in trips:
        if x["fare_amount"] is not None and x["fare_amount"] < 0:
            counts[x["VendorID"]]["refunds"] += 1
            alike = open_trips.get((*map(x.get, keys), str(-x["fare_amount"])))
            if alike:
                alike.pop()
                counts[x["VendorID"]]["cancelled"] += 1
    left = [x for alike in open_trips.values() for x in alike]
    expected = [
        (
            *(v, c["valid"], c["refunds"], c["cancelled"], c["refunds"] - c["cancelled"], c["valid"] - c["cancelled"]),
            float(sum(x["fare_amount"] for x in left if x["VendorID"] == v)),
        )
        for v, c in counts.items()
    ]
    assert all(c["cancelled"] for c in counts.values())
    assert_same_rows(reconcile_refunds(table(trips)).collect(), expected)
    finite = [x for x in trips if x["fare_amount"] == x["fare_amount"]]
    assert all(x.net_fare > 0 for x in reconcile_refunds(table(finite)).collect())
    assert_same_rows(reconcile_refunds(table([{"VendorID": 6}])).collect(), [(6, 0, 0, 0, 0, 0, 0.0)])


def test_shared_rides_and_previous_fares_equal_all_pairs(table):
    trips = made_up_trips(120, seed=6)
    kept = [x for x in trips if valid(x)]
    distinct = list({repr(x): x for x in kept if x["PULocationID"]}.values())
    reach = dt.timedelta(minutes=5)

    def on_route(a: dict, b: dict) -> bool:
        return (a["PULocationID"], a["DOLocationID"]) == (b["PULocationID"], b["DOLocationID"])

    def apart(a: dict, b: dict) -> dt.timedelta:
        return a["tpep_pickup_datetime"] - b["tpep_pickup_datetime"]

    total = Counter(x["PULocationID"] for x in distinct)
    shared = Counter(x["PULocationID"] for x in distinct if any(x is not y and on_route(x, y) and abs(apart(x, y)) <= reach for y in distinct))
    found = routes.shared_ride_potential(table(trips)).collect()
    assert_same_rows(found, [(k, n, shared[k], shared[k] / n) for k, n in total.items()])

    expected = []
    for x in kept:
        earlier = [y for y in kept if x["PULocationID"] and on_route(x, y) and apart(y, x) < dt.timedelta(0)]
        last = max((y["tpep_pickup_datetime"] for y in earlier), default=None)
        fares = [y["fare_amount"] for y in earlier if y["tpep_pickup_datetime"] == last]
        fare = None if not fares else next((f for f in fares if f != f), max(fares))
        expected.append((x["PULocationID"], x["DOLocationID"], x["tpep_pickup_datetime"], x["fare_amount"], last, fare))
    assert_same_rows(routes.previous_fares(table(trips)).collect(), expected)


@pytest.mark.parametrize("gap, shareable", [(300_000_000, 2), (300_000_001, 0)])
def test_shared_rides_count_exactly_five_minutes(table, gap, shareable):
    usual = {"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.0, "fare_amount": 5.0}
    times = [START + dt.timedelta(microseconds=7), START + dt.timedelta(microseconds=7 + gap)]
    trips = [{**usual, "tpep_pickup_datetime": t, "tpep_dropoff_datetime": t + dt.timedelta(hours=1)} for t in times]
    assert routes.shared_ride_potential(table(trips + trips)).first()[1:3] == (2, shareable)


def test_forecast_beats_the_week_before_and_knows_only_the_past(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/yellow_trips.parquet")
    first, start = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 25)
    rows = forecast.forecast_demand(trips, first, start).toPandas()
    assert len(rows) == 168 * rows["PULocationID"].nunique() and (rows["predicted_trips"] >= 0).all()
    errors = [((rows[c] - rows["trips"]) ** 2).mean() ** 0.5 for c in ("predicted_trips", "trips_week_before")]
    assert errors[0] <= 0.85 * errors[1]
    past = forecast.forecast_demand(trips.where(F.col("tpep_pickup_datetime") < F.lit(start)), first, start).toPandas()
    both = rows.merge(past, on=["PULocationID", "hour_start"])
    assert len(both) == len(rows) and (both["predicted_trips_x"] - both["predicted_trips_y"]).abs().max() < 1e-12
    assert past["trips"].sum() == 0
    counted = trips.where("tpep_pickup_datetime < tpep_dropoff_datetime and trip_distance > 0 and fare_amount > 0")
    week = counted.where(F.col("tpep_pickup_datetime").between(F.lit(start), F.lit(dt.datetime(2023, 1, 31, 23, 59, 59))))
    known = week.join(spark.createDataFrame(rows[["PULocationID"]].drop_duplicates()), "PULocationID")
    assert abs(rows["trips"].sum() - known.count()) <= 1  # a trip in the last second may carry a fraction


def test_pair_estimates_stay_within_five_percent(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.1/yellow_trips.parquet")
    found = sketches.distinct_pairs_by_span(sketches.daily_pair_sketches(trips), dt.date(2023, 1, 1), dt.date(2023, 1, 31))
    found = {(x.first_day, x.last_day): x for x in found.collect()}
    assert len(found) == 496
    counted = trips.where("tpep_pickup_datetime < tpep_dropoff_datetime and trip_distance > 0 and fare_amount > 0")
    for first, last in ((1, 1), (1, 31), (10, 12), (31, 31), (5, 25)):
        days = [dt.date(2023, 1, first), dt.date(2023, 1, last)]
        span = counted.where(F.to_date("tpep_pickup_datetime").between(*map(F.lit, days)))
        exact = span.select("PULocationID", "DOLocationID").distinct().count()
        assert found[tuple(days)].trips == span.count()
        assert abs(found[tuple(days)].distinct_pairs - exact) <= max(0.05 * exact, 1)
    nothing = sketches.distinct_pairs_by_span(sketches.daily_pair_sketches(trips.where("false")), dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    assert [x[2:] for x in nothing.collect()] == [(0, 0)] * 6


def test_comparison_of_two_runs(spark):
    columns = "metric string, group_1 string, group_2 string, value double"
    nan, inf = float("nan"), float("inf")
    before = [("a", None, None, 1.0), ("a", "x", None, None), ("b", "x", "y", nan), ("b", "x", "z", 5.0), ("c", None, None, inf), ("d", None, None, nan)]
    after = [("a", None, None, 1.0 + 1e-12), ("b", "x", "y", nan), ("b", "x", "z", 5.1), ("c", None, None, 3.0), ("d", None, None, 3.0), ("e", "new", None, 0.0)]
    found = comparison.compare_metrics(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    changed = {tuple(x[:3]): x.changed for x in found.collect()}
    assert changed == {
        ("a", None, None): False,
        ("a", "x", None): False,
        ("b", "x", "y"): False,
        ("b", "x", "z"): True,
        ("c", None, None): True,
        ("d", None, None): True,
        ("e", "new", None): True,
    }


def test_two_refreshes_of_equal_input_do_not_differ(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rooted = fresh_layout(spark)
    managed = Layout(catalog="spark_catalog", landing=scratch, raw="raw_same", trusted="trusted_same", refined="refined_same")
    for layout in (rooted, managed, managed):
        jobs.refresh_all(spark, f"{folder}/yellow_trips.parquet", f"{folder}/taxi_zones.parquet", layout)
    assert comparison.compare_refreshes(spark, rooted, managed).where("changed").count() == 0
    stored = jobs.stored_tables(spark, managed).collect()
    assert len(stored) == 6 and all(x.managed for x in stored)
    assert not any(x.managed for x in jobs.stored_tables(spark, rooted).collect())
