"""How many cars each zone needs when a day begins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.dedup import deduplicate_trips
from tripflow.operators.quality import keep_valid
from tripflow.operators.quantiles import running_totals


def cars_needed_per_zone(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """(zone_key, service_date, pickups, dropoffs, cars_needed) of every zone and day with a valid trip.

    A pickup takes a car from its zone and a dropoff brings one, each on its own date. cars_needed
    is the largest number by which pickups run ahead of dropoffs at any moment of the day. At
    equal times dropoffs come first. Exact repeats count as one trip, and a move without a zone counts nowhere.

    Moves at one moment are added up before running totals are taken, and those are spread over
    all tasks, so a busy zone needs no task of its own.
    """
    moves = F.array(
        F.struct(F.col("PULocationID").alias("zone_key"), F.col("tpep_pickup_datetime").alias("moment"), F.lit(1).alias("taken")),
        F.struct(F.col("DOLocationID").alias("zone_key"), F.col("tpep_dropoff_datetime").alias("moment"), F.lit(0).alias("taken")),
    )
    moments = (
        deduplicate_trips(keep_valid(trips, rules))
        .select(F.explode(moves).alias("move"))
        .where("move.zone_key is not null")
        .groupBy("move.zone_key", F.to_date("move.moment").alias("service_date"), "move.moment")
        .agg(F.sum("move.taken").alias("pickups"), F.sum(1 - F.col("move.taken")).alias("dropoffs"))
        .withColumn("missing", F.col("pickups") - F.col("dropoffs"))
    )
    return (
        running_totals(moments, ["zone_key", "service_date"], "moment", "missing")
        .groupBy("zone_key", "service_date")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.greatest(F.max("_end"), F.lit(0).cast("long")).alias("cars_needed"),
        )
    )
