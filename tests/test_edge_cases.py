"""Quality rules, zone match, bands and KPIs on hand-written trips with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tripflow.functions import duration_minutes, time_band, zone_key
from tripflow.operators import audit, kpis, quality
from tripflow.operators.trusted import trusted_trips


@pytest.fixture()
def zones(spark, scratch):
    return fixtures.zones(spark, scratch)


def test_quality_report_counts_each_row_once(spark):
    report = {r["is_valid"]: r["count"] for r in quality.quality_report(fixtures.trips(spark)).collect()}
    assert report == {False: 11, True: 9}
    assert quality.discarded_count(fixtures.trips(spark)).first()["descartados"] == 11


def test_validity_flag_is_never_null(spark):
    flagged = quality.flag_valid(fixtures.trips(spark))
    assert flagged.where(F.col("is_valid").isNull()).count() == 0
    assert sorted(r.trip_id for r in flagged.where("is_valid").collect()) == list(range(1, 10))


def test_rule_violations_count_every_failed_rule(spark):
    counts = {r["rule"]: r["failed_rows"] for r in quality.rule_violation_counts(fixtures.trips(spark)).collect()}
    # time: 10, 11, 16, 17, 20; distance: 12, 13, 18, 20; fare: 14, 15, 19, 20
    assert counts == {"time_order": 5, "positive_distance": 4, "positive_fare": 4}


def test_quarantine_lists_failed_rules_in_order(spark):
    rows = {r.trip_id: r.failed_rules for r in quality.quarantine_rows(fixtures.trips(spark)).collect()}
    assert len(rows) == 11
    assert rows[20] == ["time_order", "positive_distance", "positive_fare"]
    assert rows[16] == ["time_order"]
    assert rows[19] == ["positive_fare"]


def test_demand_in_kpi_order(spark, zones):
    got = [tuple(r) for r in kpis.temporal_demand(trusted_trips(fixtures.trips(spark), zones)).collect()]
    assert got == [
        ("Friday", "Noche Tardía", 1, 30.0, 25.0),
        ("Monday", "Madrugada", 2, 20.0, 15.0),
        ("Monday", "Mañana", 1, 30.0, 16.0),
        ("Monday", "Mañana Temprano", 1, 15.0, 15.0),
        ("Monday", "Noche", 1, 12.0, 18.0),
        ("Monday", "Noche Tardía", 1, 60.0, 60.0),
        ("Monday", "Tarde", 1, 6.0, 14.0),
        ("Sunday", "Mañana", 1, 0.0, 5.0),
    ]


def test_top_zones_means_of_ratios_and_tie_break(spark, zones):
    eff = kpis.zone_efficiency(trusted_trips(fixtures.trips(spark), zones))
    got = [tuple(r) for r in kpis.top_zones(eff, k=4).collect()]
    assert got == [
        (None, None, 8.0, 15.0),
        ("North", "Harbor", 6.0, 13.0),
        ("North", "Park", 5.0, 12.0),
        ("South", "Park", 4.0, 8.0),
    ]
    assert [tuple(r) for r in kpis.top_zones(eff, k=10).collect()][-1] == ("Unknown", "N/A", 4.0, 15.0)


def test_trusted_keeps_unmatched_and_passes_columns(spark, zones):
    t = trusted_trips(fixtures.trips(spark), zones)
    assert t.columns == [
        "trip_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount",
        "PULocationID", "purpose", "pickup_borough", "pickup_zone", "zone_note",
    ]
    rows = {r.trip_id: r for r in t.collect()}
    assert len(rows) == 9
    assert rows[2].pickup_zone == "Harbor"
    assert rows[5].pickup_borough is None and rows[6].pickup_borough is None


def test_subset_of_valid_trips_reports_one_row(spark):
    t = fixtures.trips(spark, fixtures.TRIPS[:9])
    assert [tuple(r) for r in quality.quality_report(t).collect()] == [(True, 9)]
    assert quality.discarded_count(t).first()[0] == 0


def test_all_invalid_trips_leave_kpis_empty(spark, zones):
    t = fixtures.trips(spark, fixtures.TRIPS[9:])
    assert [tuple(r) for r in quality.quality_report(t).collect()] == [(False, 11)]
    trusted = trusted_trips(t, zones)
    assert trusted.count() == 0
    assert kpis.temporal_demand(trusted).count() == 0


def test_no_trips(spark):
    t = fixtures.trips(spark, [])
    assert quality.quality_report(t).count() == 0
    row = audit.run_counts(t).first()
    assert tuple(row) == (0, 0, 0)


def test_repeated_zone_key_multiplies_trusted_rows(spark, scratch):
    csv = fixtures.ZONES_CSV + "3,South,Park,c\n"
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(csv)
    from tripflow.sources.files import scan_csv

    t = fixtures.trips(spark)
    assert trusted_trips(t, scan_csv(spark, path)).count() == 10
    assert audit.run_counts(t).first()["registros_validos_procesados"] == 9
    rec = audit.count_reconciliation(t, scan_csv(spark, path)).first()
    assert (rec.valid_rows, rec.trusted_rows, rec.extra_rows_from_repeated_keys) == (9, 10, 1)


def test_nan_fare_is_valid_and_ranks_first(spark, zones):
    rows = [(r[0], r[1], r[2], r[3], float("nan") if r[0] == 4 else r[4], *r[5:]) for r in fixtures.TRIPS]
    t = fixtures.trips(spark, rows)
    assert quality.keep_valid(t).count() == 9
    top = kpis.top_zones(kpis.zone_efficiency(trusted_trips(t, zones))).first()
    assert (top.pickup_borough, top.pickup_zone) == ("South", "Park")
    assert math.isnan(top.ingreso_promedio_milla)


def test_null_hour_falls_in_last_band(spark):
    t = fixtures.trips(spark).where("trip_id = 16")
    assert t.select(time_band(F.hour("tpep_pickup_datetime"))).first()[0] == "Noche Tardía"


def test_wall_clock_duration_ignores_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2023-03-12 01:50:00' AS a, timestamp_ntz'2023-03-12 03:10:00' AS b")
        assert df.select(duration_minutes("a", "b")).first()[0] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duration_truncates_each_time_to_the_second(spark):
    df = spark.sql("SELECT timestamp_ntz'2023-01-01 10:00:00.9' AS a, timestamp_ntz'2023-01-01 10:00:01.1' AS b")
    assert df.select(duration_minutes("a", "b")).first()[0] == pytest.approx(1 / 60)


def test_zone_key_reads_base_ten_integers_only(spark):
    texts = ["007", " 12 ", "NV", "1.5", "+7", "", "99999999999999999999", "3"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = [r[0] for r in df.select(zone_key("k")).collect()]
    assert got == [7, 12, None, None, 7, None, None, 3]


def test_rejected_from_missing_report_is_an_error(spark, scratch):
    from tripflow.plans.jobs import publish_execution_report
    from tripflow.sources.tables import Layout

    with pytest.raises(Exception):
        publish_execution_report(spark, Layout(root=scratch, raw="raw_absent", refined="refined_absent"), "run")


def test_rejected_from_report_without_false_row_is_zero(spark):
    report = spark.createDataFrame([(True, 9)], "is_valid boolean, count bigint")
    assert quality.rejected_from_report(report).first()[0] == 0
    empty = spark.createDataFrame([], "is_valid boolean, count bigint")
    assert quality.rejected_from_report(empty).first()[0] == 0


def test_schema_check_names_every_unusable_column(spark):
    from tripflow.operators.schema_check import InputSchemaError, input_schema_check, require_input_columns

    # made-up files with wrong types and missing columns
    trips = spark.createDataFrame(
        [("2023-01-01", "2023-01-01", "1.0", 2.0, 3)],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance string, fare_amount double, pulocationid int",
    )
    zones = spark.createDataFrame([("1", "a")], "LocationID string, Borough string")
    rows = {(r.table_name, r.column_name): (r.found_type, r.ok) for r in input_schema_check(spark, trips, zones).collect()}
    assert rows[("yellow_trips", "tpep_pickup_datetime")] == ("string", False)
    assert rows[("yellow_trips", "fare_amount")] == ("double", True)
    assert rows[("yellow_trips", "PULocationID")] == (None, False)
    assert rows[("taxi_zones", "Zone")] == (None, False)
    with pytest.raises(InputSchemaError) as err:
        require_input_columns(trips, zones)
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID", "Zone"):
        assert name in str(err.value)


def test_validity_matches_brute_force_on_random_rows(spark):
    import datetime as dt
    import random

    rnd = random.Random(3)
    base = dt.datetime(2023, 1, 15, 12, 0, 0)

    def ts():
        return None if rnd.random() < 0.1 else base + dt.timedelta(microseconds=rnd.randint(-3, 3) * 400_000)

    def num():
        return rnd.choice([None, float("nan"), 0.0, -0.0, -1.5, 0.01, 2.0])

    rows = [(i, ts(), ts(), num(), num()) for i in range(400)]  # made-up trips
    df = spark.createDataFrame(
        rows, "id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"
    )

    def valid(p, d, dist, fare):
        if p is None or d is None or dist is None or fare is None:
            return False
        # NaN passes a "> 0" test in Spark, where NaN orders above every number
        return p < d and (dist != dist or dist > 0) and (fare != fare or fare > 0)

    got = {r.id: r.is_valid for r in quality.flag_valid(df).collect()}
    assert got == {r[0]: valid(*r[1:]) for r in rows}
    assert quality.keep_valid(df).count() == sum(got.values())
