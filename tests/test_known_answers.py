"""Feed profiles, zone joins and sliding windows on a few made-up trips with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tripflow.operators import enrich, kpis, profiles
from tripflow.sources.files import TRIP_SCHEMA

DAY = dt.datetime(2023, 1, 2)  # a Monday
USUAL = {
    "VendorID": 1,
    "tpep_pickup_datetime": DAY.replace(hour=9),
    "tpep_dropoff_datetime": DAY.replace(hour=9, minute=30),
    "trip_distance": 5.0,
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 20.0,
    "tip_amount": 4.0,
    "total_amount": 24.0,
    "store_and_fwd_flag": "N",
}
INVALID = {"trip_distance": 0.0}


@pytest.fixture()
def trips(spark):
    """Builds trips that differ from the usual one in the given columns."""

    def build(*changes):
        rows = [{**USUAL, **change} for change in changes]
        return spark.createDataFrame([tuple(row.get(c) for c in TRIP_SCHEMA.names) for row in rows], TRIP_SCHEMA)

    return build


@pytest.fixture()
def zones(spark):
    """Zone 2 is listed twice, once as 02, and one key is no number."""
    rows = [("1", "North", "Harbor"), ("2", "South", "Park"), ("02", "South", "Park"), ("x", "West", "Nowhere")]
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(*found):
    return sorted(found, key=repr)


def test_vendor_daily_volume(trips):
    night = {"tpep_pickup_datetime": DAY.replace(hour=23, minute=59), "tpep_dropoff_datetime": DAY + dt.timedelta(days=1)}
    table = trips({}, {}, INVALID, {**night, "store_and_fwd_flag": "Y"}, {"tpep_pickup_datetime": None}, {"VendorID": 2, "store_and_fwd_flag": None})
    assert rows(profiles.vendor_daily_volume(table)) == expected(
        (1, DAY.date(), 4, 3, 1), (1, None, 1, 0, 0), (2, DAY.date(), 1, 1, 0)
    )


def test_amount_consistency(trips):
    refund = {"fare_amount": -20.0, "tip_amount": None, "total_amount": -20.0}
    table = trips({}, refund, {"total_amount": 24.01}, {"total_amount": 24.02}, {"total_amount": None}, {"fare_amount": None, "total_amount": 4.0})
    assert rows(profiles.amount_consistency_check(table)) == [(1, 6, 3)]


def test_payment_types(spark, trips):
    names = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type long, payment_name string")
    table = trips({}, {"fare_amount": 60.0}, INVALID, {"payment_type": 7, "tip_amount": 0.0}, {"payment_type": None, "tip_amount": None})
    assert rows(profiles.payment_type_summary(table, names)) == expected(
        (1, "card", 2, 80.0, 8.0, 0.1), (7, None, 1, 20.0, 0.0, 0.0), (None, None, 1, 20.0, None, None)
    )


def test_top_destinations_rank_without_gaps(trips):
    reached = [5, 5, 4, 3, 9, 9, 9]
    table = trips(*[{"DOLocationID": k} for k in reached], {"PULocationID": None, "DOLocationID": 8}, {"DOLocationID": 3, **INVALID})
    assert rows(profiles.top_destinations_per_zone(table)) == expected((1, 1, 9, 3), (1, 2, 5, 2), (1, 3, 3, 1), (None, 1, 8, 1))


def test_zone_key_conflicts(zones):
    assert rows(profiles.zone_key_conflicts(zones)) == expected((2, 2, ["02", "2"]), (None, 1, ["x"]))


def test_both_zones_multiply_by_matching_rows(trips, zones):
    table = trips({}, {"PULocationID": 2}, {"PULocationID": 77, "DOLocationID": None}, INVALID)
    both = enrich.enrich_both_zones(table.where("trip_distance > 0"), zones)
    names = both.select("PULocationID", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    assert rows(names) == expected(
        *[(1, "North", "Harbor", "South", "Park")] * 2, *[(2, "South", "Park", "South", "Park")] * 4, (77, None, None, None, None)
    )
    assert rows(profiles.borough_flow_matrix(table, zones)) == expected(("North", "South", 2), ("South", "South", 4), (None, None, 1))


def test_top_zones_per_borough(spark):
    found = [("N", "a", 3.0), ("N", "b", 5.0), ("N", None, 3.0), ("N", "c", 1.0), ("S", "d", 2.0), ("S", "e", float("nan")), (None, None, 4.0)]
    table = spark.createDataFrame(found, "pickup_borough string, pickup_zone string, ingreso_promedio_milla double")
    ranked = kpis.top_zones_per_borough(table).drop("ingreso_promedio_milla")
    assert rows(ranked) == expected(("N", 1, "b"), ("N", 2, None), ("N", 3, "a"), ("S", 1, "e"), ("S", 2, "d"), (None, 1, None))


def test_implausible_trips_count_under_every_reason(trips):
    long_trip = {"trip_distance": 600.0, "tpep_dropoff_datetime": DAY + dt.timedelta(days=3), "fare_amount": 1000.0}
    fast = {"trip_distance": 80.0}  # in half an hour
    found = {r.reason: (r.trips, r.valid_trips, r.share) for r in profiles.implausible_valid_trips(trips({}, long_trip, fast, {"fare_amount": 501.0}, INVALID)).collect()}
    assert found == {
        "zero_duration": (0, 4, 0.0),
        "too_fast": (1, 4, 0.25),
        "too_long": (1, 4, 0.25),
        "too_far": (1, 4, 0.25),
        "extreme_fare_per_mile": (1, 4, 0.25),
    }


def test_tip_rates_use_card_payments(trips):
    table = trips({}, {"fare_amount": 60.0, "tip_amount": 24.0}, {"payment_type": 2, "tip_amount": 0.0}, INVALID)
    (row,) = rows(profiles.tip_rate_by_band(table))
    assert row == ("Monday", "Mañana", 2, 28.0, 80.0, 0.35, pytest.approx(0.3))


def test_zone_pairs_average_the_trips_own_ratios(trips):
    table = trips({}, {"trip_distance": 10.0}, {"DOLocationID": None}, INVALID)
    assert rows(profiles.zone_pair_efficiency(table)) == expected((1, 2, 2, 3.0, 15.0), (1, None, 1, 4.0, 10.0))
