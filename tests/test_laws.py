"""Properties every result must satisfy, and error bounds of the approximate reports,
checked against exact answers computed here."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.functions.rates import fare_per_mile
from tripflow.operators import dedup, kpis, quality, sketches
from tripflow.plans import reports


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_valid_plus_rejected_is_read(spark, folder):
    s = reports.run_summary(spark, folder).first()
    assert s.registros_crudos_leidos == s.registros_anomalos_descartados + s.registros_validos_procesados
    report = {r["is_valid"]: r["count"] for r in reports.quality_report(spark, folder).collect()}
    assert sum(report.values()) == s.registros_crudos_leidos
    assert report.get(False, 0) == s.registros_anomalos_descartados
    assert quality.quarantine_rows(reports.scan_trips_parquet(spark, folder)).count() == s.registros_anomalos_descartados


def test_demand_sums_to_trusted_rows(spark, folder):
    trusted_rows = reports.trusted(spark, folder).count()
    demand = reports.temporal_demand(spark, folder).collect()
    assert sum(r.total_viajes for r in demand) == trusted_rows
    assert trusted_rows >= reports.keep_valid_trips(spark, folder).count()
    running = reports.daily_running_total(spark, folder).orderBy("pickup_date").collect()
    assert running[-1].running_total == trusted_rows
    assert sum(r.trips for r in reports.duration_histogram(spark, folder).collect()) == trusted_rows


def test_pivot_and_rollup_agree_with_cells(spark, folder):
    cells = {(r.dia_semana, r.franja_horaria): r.total_viajes for r in reports.temporal_demand(spark, folder).collect()}
    for row in reports.demand_pivot(spark, folder).collect():
        for label in kpis.BAND_LABELS:
            assert row[kpis.band_column_name(label)] == cells.get((row.dia_semana, label), 0)
    rollup = reports.demand_rollup(spark, folder).collect()
    per_day = Counter()
    for r in rollup:
        if r.level == "cell":
            assert r.total_viajes == cells[(r.dia_semana, r.franja_horaria)]
            per_day[r.dia_semana] += r.total_viajes
    days = {r.dia_semana: r.total_viajes for r in rollup if r.level == "weekday"}
    assert days == dict(per_day)
    assert [r.total_viajes for r in rollup if r.level == "total"] == [sum(days.values())]


def test_shares_sum_to_one(spark, folder):
    assert math.isclose(sum(r.share for r in reports.passenger_count_distribution(spark, folder).collect()), 1.0)
    assert math.isclose(sum(r.share for r in reports.borough_demand_share(spark, folder).collect()), 1.0)


def test_deduplication_laws(spark, folder):
    trips = reports.scan_trips_parquet(spark, folder)
    once = dedup.deduplicate_trips(trips)
    assert dedup.deduplicate_trips(once).count() == once.count()
    groups = dedup.duplicate_trip_groups(trips).collect()
    assert sum(g.copies - 1 for g in groups) == trips.count() - once.count()


def test_approx_top_zones_within_bounds(spark, folder):
    trips = reports.scan_trips_parquet(spark, folder)
    n = trips.count()
    exact = {r.PULocationID: r["count"] for r in trips.where("PULocationID IS NOT NULL").groupBy("PULocationID").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.PULocationID: r.est_trips for r in sketches.approx_top_pickup_zones(trips).collect()}
    assert len(got) == 10
    slack = 0.001 * n
    for key, count in exact.items():
        if count > tenth + slack:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= tenth - slack
        assert abs(est - exact[key]) <= slack


def test_approx_distinct_pairs_within_five_percent(spark, folder):
    trips = reports.scan_trips_parquet(spark, folder)
    valid = quality.keep_valid(trips).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    exact = {
        r.pickup_date: (r.trips, r.pairs)
        for r in valid.groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct(F.struct("PULocationID", "DOLocationID")).alias("pairs"))
        .collect()
    }
    for r in sketches.approx_distinct_od_pairs(trips).collect():
        trips_exact, pairs_exact = exact[r.pickup_date]
        assert r.trips == trips_exact
        assert abs(r.distinct_pairs - pairs_exact) <= 0.05 * pairs_exact


def test_approx_fare_quantiles_rank_error(spark, folder):
    trips = reports.scan_trips_parquet(spark, folder)
    values = {}
    for r in quality.keep_valid(trips).select("PULocationID", fare_per_mile().alias("v")).collect():
        values.setdefault(r.PULocationID, []).append(r.v)
    for r in sketches.approx_zone_fare_quantiles(trips).collect():
        vs = sorted(values[r.PULocationID])
        assert r.trips == len(vs)
        tol = max(1, 0.01 * len(vs))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == got]
            assert ranks, "returned value is not one of the group's values"
            assert min(abs(k - p * len(vs)) for k in ranks) <= tol + 1


def test_exact_percentiles_match_interpolation(spark, folder):
    t = reports.trusted(spark, folder)
    got = {r.franja_horaria: r for r in kpis.median_duration_per_band(t).collect()}
    rows = kpis.demand_features(t).select("franja_horaria", "duration_mins").collect()
    by_band = {}
    for r in rows:
        by_band.setdefault(r.franja_horaria, []).append(r.duration_mins)

    def interp(vs, p):
        pos = p * (len(vs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return vs[lo] + (vs[hi] - vs[lo]) * (pos - lo)

    for band, vs in by_band.items():
        vs.sort()
        assert got[band].trips == len(vs)
        assert got[band].median_mins == pytest.approx(interp(vs, 0.5))
        assert got[band].p90_mins == pytest.approx(interp(vs, 0.9))
