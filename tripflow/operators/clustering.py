"""Clusters of pickup zones by the shape of their demand over the six time bands.

Each zone key with enough valid trips gets a profile: its share of trips in each band.
Lloyd's k-means then runs on Spark: the profiles table is checkpointed once, each round
assigns every profile to its nearest center with column expressions (the k centers are
literals, so no join is planned) and recomputes the centers with one aggregation, and only
the k centers travel to the driver between rounds.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import BAND_LABELS, hour_of_day, time_band
from tripflow.operators.kpis import band_column_name
from tripflow.operators.quality import keep_valid
from tripflow.sources.storage import reliable_checkpoint

log = logging.getLogger("tripflow")

SHARE_COLUMNS = tuple(f"share_{band_column_name(b)}" for b in BAND_LABELS)


def band_profiles(trips: DataFrame, min_trips: int = 100, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per non-NULL pickup key with at least ``min_trips`` valid trips: trips and band shares."""
    valid = keep_valid(trips, rules).where(F.col("PULocationID").isNotNull())
    banded = valid.select("PULocationID", time_band(hour_of_day("tpep_pickup_datetime")).alias("_band"))
    wide = banded.groupBy("PULocationID").pivot("_band", list(BAND_LABELS)).agg(F.count(F.lit(1)))
    counts = [F.coalesce(F.col(f"`{b}`"), F.lit(0)) for b in BAND_LABELS]
    total = sum(counts[1:], counts[0])
    profiled = wide.select("PULocationID", total.alias("trips"), *[(c / total).alias(s) for c, s in zip(counts, SHARE_COLUMNS)])
    return profiled.where(F.col("trips") >= min_trips)


def nearest_center(centers: list[list[float]], features=SHARE_COLUMNS) -> Column:
    """Index of the nearest center by Euclidean distance; ties go to the lower index."""
    distances = [
        sum(((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(features, center)), F.lit(0.0)) for center in centers
    ]
    arr = F.array(*distances)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def kmeans_assign(profiles: DataFrame, k: int = 4, features=SHARE_COLUMNS) -> DataFrame:
    """Lloyd's k-means from the ``k`` busiest profiles; one row per key with its ``cluster``.

    Initial centers are the profiles of the keys with most trips (ties: smaller key), as
    clusters 0 to k-1. Rounds stop when no assignment changes. A cluster left without
    members keeps its center. With fewer than ``k`` profiles each is its own cluster.
    """
    profiles = reliable_checkpoint(profiles.select("PULocationID", "trips", *features))
    seeds = profiles.orderBy(F.col("trips").desc(), F.col("PULocationID").asc()).limit(k).collect()
    centers = [[float(r[f]) for f in features] for r in seeds]
    if len(centers) < k:
        order = Window.orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
        return profiles.select("PULocationID", (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    assignment = nearest_center(centers, features)
    for round_no in itertools.count(1):
        means = (
            profiles.withColumn("_cluster", assignment)
            .groupBy("_cluster")
            .agg(*[F.avg(f).alias(f) for f in features])
            .collect()
        )
        moved = [list(c) for c in centers]
        for r in means:
            moved[r["_cluster"]] = [float(r[f]) for f in features]
        next_assignment = nearest_center(moved, features)
        changed = profiles.agg(F.count_if(assignment != next_assignment).alias("n")).first()["n"]
        centers, assignment = moved, next_assignment
        if changed == 0:
            log.info("k-means settled after %d rounds", round_no)
            break
    return profiles.select("PULocationID", assignment.alias("cluster"))


def zone_demand_clusters(trips: DataFrame, k: int = 4, min_trips: int = 100) -> DataFrame:
    """Pickup zone keys grouped into ``k`` clusters by their band-share profiles."""
    return kmeans_assign(band_profiles(trips, min_trips), k)
