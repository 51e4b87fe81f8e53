"""Clustering against a brute-force Lloyd's k-means, and the models' hold-out requirements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import clustering, models
from tripflow.plans import learning


def lloyd(points: np.ndarray, order: list[int], k: int) -> list[int]:
    """Plain k-means: seeds are the points at ``order[:k]``; ties go to the lower cluster."""
    centers = points[order[:k]].copy()
    assign = None
    while True:
        d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            return new.tolist()
        assign = new
        for c in range(k):
            members = points[assign == c]
            if len(members):
                centers[c] = members.mean(axis=0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_brute_force(spark, data_root, scale):
    trips = spark.read.parquet(f"{data_root}/{scale}/yellow_trips.parquet")
    profiles = clustering.band_profiles(trips).collect()
    profiles.sort(key=lambda r: (-r.trips, r.PULocationID))
    points = np.array([[r[c] for c in clustering.SHARE_COLUMNS] for r in profiles])
    expected = dict(zip([r.PULocationID for r in profiles], lloyd(points, list(range(len(profiles))), 4)))
    got = {r.PULocationID: r.cluster for r in clustering.zone_demand_clusters(trips).collect()}
    assert got == expected
    assert all(r.trips >= 100 for r in profiles)


def test_band_profiles_are_shares(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/yellow_trips.parquet")
    for r in clustering.band_profiles(trips).collect():
        assert sum(r[c] for c in clustering.SHARE_COLUMNS) == pytest.approx(1.0)


def test_fewer_profiles_than_clusters(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet").where(F.col("PULocationID").isin(161, 237))
    got = clustering.zone_demand_clusters(trips, k=4, min_trips=1).collect()
    assert sorted(r.cluster for r in got) == list(range(len(got)))


@pytest.mark.parametrize(
    "name,limit",
    [("trip_duration_model", 0.75), ("fare_amount_model", 0.3)],
)
def test_models_beat_the_median_baseline(spark, data_root, name, limit):
    row = getattr(learning, name)(spark, f"{data_root}/sf0.01").first()
    assert row.test_rows > 0
    assert row.model_mae <= limit * row.baseline_mae


@pytest.mark.parametrize("spec,limit", [(models.DURATION_MODEL, 0.75), (models.FARE_MODEL, 0.3)])
def test_models_trained_on_many_partitions_beat_the_baseline(spark, data_root, monkeypatch, spec, limit):
    dealt, deal = [], models.in_small_partitions
    monkeypatch.setattr(models, "in_small_partitions", lambda rows: dealt.append(deal(rows, limit=4_000)) or dealt[-1])
    row = models.train_and_evaluate(spark.read.parquet(f"{data_root}/sf0.01/yellow_trips.parquet"), spec).first()
    assert dealt[0].rdd.getNumPartitions() > 4
    assert row.model_mae <= limit * row.baseline_mae


def test_anomaly_scores_flag_a_made_up_outlier(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/yellow_trips.parquet")
    # a made-up trip: two miles in ten minutes billed as if it were a long airport run
    odd = trips.where("PULocationID = 161 AND trip_distance BETWEEN 1.9 AND 2.1 AND fare_amount > 0").limit(1)
    odd = odd.withColumn("fare_amount", F.lit(400.0)).withColumn("VendorID", F.lit(99).cast("bigint"))
    scored = models.fare_anomaly_scores(trips.unionByName(odd))
    assert scored.count() == trips.unionByName(odd).where(
        "tpep_pickup_datetime < tpep_dropoff_datetime AND trip_distance > 0 AND fare_amount > 0"
    ).count()
    flagged = scored.where("VendorID = 99").first()
    assert flagged.is_suspect
    median_score = scored.agg(F.percentile_approx("anomaly_score", 0.5)).first()[0]
    assert flagged.anomaly_score > 10 * median_score


def test_training_reads_small_partitions(spark, monkeypatch):
    rows = spark.range(0, 20_000, 1, 1).select((F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("y"))
    small = models.in_small_partitions(rows, limit=1_000)
    sizes = small.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(sizes) == 20 and max(x["count"] for x in sizes) < 1_500
    assert small.exceptAll(rows).count() == 0 and small.count() == 20_000
    assert models.in_small_partitions(rows, limit=20_000) is rows
    trained = []
    monkeypatch.setattr(models, "in_small_partitions", lambda rows: trained.append(rows) or rows)
    models.fit(rows, models.ModelSpec("y", ("x",), trees=1, max_depth=1))
    assert len(trained) == 1
