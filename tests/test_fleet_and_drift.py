"""Cars needed per zone and weekly feed drift on rows with known answers, made up for the tests."""

from __future__ import annotations

import datetime as dt

from tripflow.operators.drift import feed_drift
from tripflow.operators.fleet import cars_needed_per_zone

COLUMNS = "VendorID long, a string, b string, PULocationID long, DOLocationID long, trip_distance double, fare_amount double"


def _trips(spark, rows):
    times = ["cast(a as timestamp_ntz) tpep_pickup_datetime", "cast(b as timestamp_ntz) tpep_dropoff_datetime"]
    return spark.createDataFrame(rows, COLUMNS).selectExpr(*times, "* except (a, b)")


def test_cars_needed_counts_dropoffs_first_at_equal_times(spark):
    rows = [
        (1, "2023-01-02 08:00", "2023-01-02 09:00", 1, 2, 1.0, 5.0),
        (1, "2023-01-02 08:00", "2023-01-02 09:00", 1, 2, 1.0, 5.0),  # a repeat counts once
        (1, "2023-01-02 08:10", "2023-01-02 09:10", 1, 1, 1.0, 5.0),
        (1, "2023-01-02 09:00", "2023-01-03 00:00", 2, None, 1.0, 5.0),
        (1, "2023-01-02 09:10", "2023-01-03 00:10", 1, 1, 1.0, 5.0),
        (1, "2023-01-02 07:00", "2023-01-02 07:30", None, 2, 1.0, 5.0),
        (1, "2023-01-02 07:00", "2023-01-02 07:30", 1, 2, 0.0, 5.0),  # not valid
    ]
    found = {(x[0], x[1].day): tuple(x)[2:] for x in cars_needed_per_zone(_trips(spark, rows)).collect()}
    assert found == {(1, 2): (3, 1, 2), (2, 2): (1, 2, 0), (1, 3): (0, 1, 0)}


def test_drift_of_two_weeks(spark):
    first = [(1, "2023-01-02", f"2023-01-0{d}", 1, 1, x, None) for d, x in ((2, 1.0), (3, 2.0), (8, float("nan")), (8, None))]
    second = [(1, "2023-01-02", "2023-01-09", 1, 1, x, 5.0) for x in (1.0, 1.0, 1.0, 2.0)]
    other = [(2, "2023-01-02", "2023-01-16", 1, 1, 1.0, 5.0)]  # no week before it
    expected = {"trip_distance": (0.0, 0.25, 0.75 - 1 / 3), "fare_amount": (0.0, 1.0, None)}
    for rows in (first + second + other, 2 * (second + first + other)):
        found = feed_drift(_trips(spark, rows)).collect()
        assert {(x[0], x[1]) for x in found} == {(1, dt.date(2023, 1, 9))} and len(found) == 2
        for x in found:
            nulls, before, shift = expected[x["column_name"]]
            assert (x["null_share"], x["null_share_before"]) == (nulls, before)
            assert x["shift"] is None if shift is None else abs(x["shift"] - shift) < 1e-12


def test_no_trips_give_no_rows(spark):
    assert cars_needed_per_zone(_trips(spark, [])).collect() == []
    assert feed_drift(_trips(spark, [])).collect() == []
