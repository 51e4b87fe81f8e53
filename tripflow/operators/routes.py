"""Trips seen beside other trips on the same route (pickup and dropoff zone).

A route may hold a third of all trips, so none is sorted as a whole: its trips are first summed up
or cut by time, and only these stretches of time are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import wall_clock_instant
from tripflow.operators.dedup import deduplicate_trips
from tripflow.operators.quality import keep_valid

PICKUP = "tpep_pickup_datetime"
ROUTE = ("PULocationID", "DOLocationID")
SHARE_MINUTES = 5


def shared_ride_potential(trips: DataFrame, minutes: int = SHARE_MINUTES, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per pickup zone key: trips, shareable_trips and shareable_share.

    A valid trip is shareable when another one on its route starts at most ``minutes`` earlier or
    later. Exact repeats are one trip, and trips without a pickup zone key are left out.

    Time is cut into stretches of that length. Trips in one stretch are within reach of each
    other. A trip alone in its stretch can only reach the last trip of the stretch before or the
    first of the next, so a count and two times for each stretch are enough.
    """
    reach = minutes * 60_000_000
    started = (
        deduplicate_trips(keep_valid(trips, rules).where(F.col("PULocationID").isNotNull()))
        .select(*ROUTE, F.unix_micros(wall_clock_instant(PICKUP)).alias("at"))
        .withColumn("stretch", F.floor(F.col("at") / reach))
    )
    stretches = started.groupBy(*ROUTE, "stretch").agg(
        F.count("*").alias("trips"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    by_time = Window.partitionBy(*ROUTE).orderBy("stretch")
    reaches = (F.col("first") - F.lag("last").over(by_time) <= reach) | (F.lead("first").over(by_time) - F.col("last") <= reach)
    shared = F.when((F.col("trips") > 1) | reaches, F.col("trips")).otherwise(0)
    return (
        stretches.withColumn("shared", shared)
        .groupBy("PULocationID")
        .agg(F.sum("trips").alias("trips"), F.sum("shared").alias("shareable_trips"))
        .withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))
    )


def previous_fares(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Each valid trip with the fare of the latest strictly earlier trip on its route.

    Columns: PULocationID, DOLocationID, tpep_pickup_datetime, fare_amount, previous_pickup and
    previous_fare. Of several trips picked up at that moment the highest fare counts, NaN above
    all numbers. Both are NULL for the first trips of a route and without a pickup zone key.

    The earlier moment is looked up among the moments of the same hour. Only an hour's first moment
    needs the last one of an earlier hour, and hours are few.
    """
    hour = F.date_trunc("hour", PICKUP).cast("timestamp_ntz")
    valid = keep_valid(trips, rules).select(*ROUTE, PICKUP, "fare_amount").withColumn("hour", hour)
    known = valid.where(F.col("PULocationID").isNotNull())
    moments = known.groupBy(*ROUTE, "hour", PICKUP).agg(F.max("fare_amount").alias("fare"))
    latest = F.struct(F.col(PICKUP).alias("pickup"), "fare")
    hours = moments.groupBy(*ROUTE, "hour").agg(F.max(latest).alias("last"))
    carried = hours.select(*ROUTE, "hour", F.lag("last").over(Window.partitionBy(*ROUTE).orderBy("hour")).alias("carried"))
    within = Window.partitionBy(*ROUTE, "hour").orderBy(PICKUP)
    previous = (
        moments.withColumn("before", F.lag(latest).over(within))
        .join(carried, [*ROUTE, "hour"])
        .select(*ROUTE, PICKUP, F.coalesce("before", "carried").alias("previous"))
    )
    return valid.join(previous, [*ROUTE, PICKUP], "left").select(
        *ROUTE,
        PICKUP,
        "fare_amount",
        F.col("previous.pickup").alias("previous_pickup"),
        F.col("previous.fare").alias("previous_fare"),
    )
