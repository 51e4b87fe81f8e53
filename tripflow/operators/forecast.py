"""Hourly demand per pickup zone, forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.quality import keep_valid

HOURS_PER_WEEK = 168
PRIOR_WEEKS = 4.0


def _hours_since(start: dt.datetime, hour: Column) -> Column:
    return F.floor((F.unix_timestamp(hour) - F.unix_timestamp(F.lit(start).cast("timestamp_ntz"))) / 3600)


def forecast_demand(
    trips: DataFrame,
    history_start: dt.datetime,
    forecast_start: dt.datetime,
    prior_weeks: float = PRIOR_WEEKS,
    rules: dict[str, Column] | None = None,
) -> DataFrame:
    """Hourly trips of the week from ``forecast_start``, with a forecast made before it.

    One row for each PULocationID with a valid trip from ``history_start`` on and each hour of that
    week: trips, trips_week_before and predicted_trips. Both starts are whole hours.

    The forecast is the zone's mean for that hour of the week. As a zone has few trips in one
    hour, the mean also counts ``prior_weeks`` weeks in which the zone's trips were spread over the
    hours like those of all zones. Only trips before ``forecast_start`` are used.
    Trips are counted by zone and hour first; everything else works on these counts.
    """
    length = int((forecast_start - history_start).total_seconds()) // 3600
    hour = _hours_since(history_start, F.col("tpep_pickup_datetime"))
    counts = (
        keep_valid(trips, rules)
        .where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", hour.alias("hour"))
        .agg(F.count("*").alias("trips"))
        .where((F.col("hour") >= 0) & (F.col("hour") < length + HOURS_PER_WEEK))
    )
    # Hours of the week are counted from the start of the forecast; history covers some more often.
    slot = F.pmod(F.col("hour") - length, F.lit(HOURS_PER_WEEK))
    seen = F.col("hour") < length
    slots = counts.withColumn("slot", slot).groupBy("PULocationID", "slot").agg(
        F.coalesce(F.sum(F.when(seen, F.col("trips"))), F.lit(0)).alias("past"),
        F.coalesce(F.sum(F.when(F.col("hour") == F.col("slot") + length - HOURS_PER_WEEK, F.col("trips"))), F.lit(0)).alias("trips_week_before"),
        F.coalesce(F.sum(F.when(~seen, F.col("trips"))), F.lit(0)).alias("trips"),
    )
    zones = slots.groupBy("PULocationID").agg(F.sum("past").alias("zone_past")).where("zone_past > 0")
    every_slot = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot")
    shape = slots.groupBy("slot").agg(F.sum("past").alias("slot_past"))
    total = slots.agg(F.sum("past")).first()[0] or 0
    weeks = F.floor((F.lit(length - 1) - F.pmod(F.col("slot") + length, F.lit(HOURS_PER_WEEK))) / HOURS_PER_WEEK) + 1
    usual = F.col("zone_past") * F.coalesce("slot_past", F.lit(0)) / (F.lit(float(max(total, 1))) * weeks)
    return (
        zones.select("PULocationID", "zone_past", every_slot)
        .join(slots, ["PULocationID", "slot"], "left")
        .join(F.broadcast(shape), "slot", "left")  # one row for each hour of the week
        .select(
            "PULocationID",
            (F.lit(forecast_start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot"))).alias("hour_start"),
            F.coalesce("trips", F.lit(0)).alias("trips"),
            F.coalesce("trips_week_before", F.lit(0)).alias("trips_week_before"),
            ((F.coalesce("past", F.lit(0)) + prior_weeks * usual) / (weeks + prior_weeks)).alias("predicted_trips"),
        )
    )
