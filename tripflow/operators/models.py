"""Learned trip models with Spark ML: duration, base fare, and fare anomaly scores.

Features are built with column expressions and assembled into vectors; Spark ML trains random
forests across the cluster. All trees of a forest grow together, one level in each pass over the trips. Errors are summarised with exact medians
computed by :mod:`tripflow.operators.quantiles`, never by collecting predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import duration_minutes, hour_of_day
from tripflow.operators.audit import side_by_side
from tripflow.operators.enrich import bounded_broadcast
from tripflow.operators.quality import keep_valid
from tripflow.operators.quantiles import exact_median, exact_percentiles
from tripflow.sources.storage import reliable_checkpoint

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

# Train on pickups before TEST_START; test on pickups from TEST_START to TEST_END inclusive.
TEST_START = "2023-01-25"
TEST_END = "2023-01-31"

# Training keeps its rows in memory and reads them again by partition in every pass.
PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class ModelSpec:
    label: str
    features: tuple[str, ...]
    trees: int = 10
    max_depth: int = 10


DURATION_MODEL = ModelSpec("duration_mins", ("trip_distance", "hora", "weekday", "pickup_key", "dropoff_key"))
FARE_MODEL = ModelSpec("fare_amount", ("trip_distance", "duration_mins", "rate_code"))
EXPECTED_FARE_MODEL = ModelSpec("fare_amount", ("trip_distance", "duration_mins", "rate_code", "pickup_key", "dropoff_key"))


def model_features(trips: DataFrame) -> DataFrame:
    """Valid trips with the numeric features the models use; a NULL rate code or zone key
    is -1, a value of its own."""
    return keep_valid(trips).withColumns(
        {
            "duration_mins": duration_minutes(PICKUP, DROPOFF),
            "hora": hour_of_day(PICKUP),
            "weekday": F.dayofweek(PICKUP),
            "rate_code": F.coalesce(F.col("RatecodeID"), F.lit(-1.0)),
            "pickup_key": F.coalesce(F.col("PULocationID"), F.lit(-1)),
            "dropoff_key": F.coalesce(F.col("DOLocationID"), F.lit(-1)),
            "pickup_date": F.to_date(PICKUP),
        }
    )


def split_by_week(features: DataFrame, test_start: str = TEST_START, test_end: str = TEST_END) -> tuple[DataFrame, DataFrame]:
    start, end = F.lit(test_start).cast("date"), F.lit(test_end).cast("date")
    train = features.where(F.col("pickup_date") < start)
    test = features.where((F.col("pickup_date") >= start) & (F.col("pickup_date") <= end))
    return train, test


def _without_nan(rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """NaN features read as -1, a value no valid trip has, so trees can split on them."""
    return rows.withColumns({c: F.nanvl(F.col(c).cast("double"), F.lit(-1.0)) for c in spec.features})


def predict(model: PipelineModel, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``prediction``; the rows' own columns stay as they are."""
    given = {f"_given_{c}": F.col(c) for c in spec.features}
    scored = model.transform(_without_nan(rows.withColumns(given), spec))
    return scored.withColumns({c: F.col(f"_given_{c}") for c in spec.features}).drop(*given)


def in_small_partitions(rows: DataFrame, limit: int = PARTITION_ROWS) -> DataFrame:
    """``rows``, dealt out to partitions of about ``limit`` rows when any partition holds more."""
    sizes = rows.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if not total or largest <= limit:
        return rows
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    return numbered.repartition(-(-total // limit), "_row").drop("_row")


def fit(train: DataFrame, spec: ModelSpec, seed: int = 7) -> PipelineModel:
    """A random forest on ``spec.features``; a NaN feature counts as a value of its
    own. Only rows whose label is NaN are left out, since nothing can be learned from them.

    Training takes about ``max_depth`` passes over the rows, whatever the number of trees. However
    large the files are, one task reads about ``PARTITION_ROWS`` rows in a pass.
    """
    usable = _without_nan(train.where(~F.isnan(spec.label)), spec).select(*spec.features, spec.label)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(spec.features), outputCol="_features", handleInvalid="keep"),
            RandomForestRegressor(
                featuresCol="_features",
                labelCol=spec.label,
                predictionCol="prediction",
                numTrees=spec.trees,
                maxDepth=spec.max_depth,
                maxBins=64,
                featureSubsetStrategy="all",
                seed=seed,
            ),
        ]
    )
    return pipeline.fit(in_small_partitions(usable))


def holdout_errors(model: PipelineModel, train: DataFrame, test: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row: test rows, median absolute error of the training median, and of the model."""
    train_median = exact_median(train.where(~F.isnan(spec.label)), spec.label, "m").first()["m"]
    baseline = test.select(F.lit(0).alias("_g"), F.abs(F.col(spec.label) - F.lit(train_median)).alias("_err"))
    modelled = predict(model, test, spec).select(F.lit(0).alias("_g"), F.abs(F.col(spec.label) - F.col("prediction")).alias("_err"))
    base = exact_percentiles(baseline, ["_g"], "_err", {"baseline_mae": 0.5}, "test_rows")
    fitted = exact_percentiles(modelled, ["_g"], "_err", {"model_mae": 0.5}, "_scored")
    return side_by_side(base.select("test_rows", "baseline_mae"), fitted.select("model_mae"))


def train_and_evaluate(trips: DataFrame, spec: ModelSpec, model_path: str | None = None) -> DataFrame:
    """Fit on the weeks before the test week, store the model, report hold-out errors."""
    train, test = split_by_week(model_features(trips))
    model = fit(train, spec)
    if model_path:
        model.write().overwrite().save(model_path)
    return holdout_errors(model, train, test, spec)


def fare_anomaly_scores(trips: DataFrame, model: PipelineModel | None = None, threshold: float = 6.0) -> DataFrame:
    """Score every valid trip by how far its fare is from the fare its trip predicts.

    The expected fare comes from a model of distance, duration, rate code and both zones.
    A trip's score is its absolute residual over the median absolute residual of its pickup
    zone (a robust spread, estimated per zone with ``percentile_approx``); trips scoring
    above ``threshold`` are flagged as suspect meter readings.

    The model runs once over the trips, and the columns needed are stored. They are then reduced to one
    spread per zone (broadcast after a size check), against which every trip is scored.
    """
    features = model_features(trips)
    if model is None:
        model = fit(features, EXPECTED_FARE_MODEL)
    kept = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "duration_mins", "fare_amount")
    scored = reliable_checkpoint(
        predict(model, features, EXPECTED_FARE_MODEL).select(
            *kept, "prediction", (F.col("fare_amount") - F.col("prediction")).alias("_residual")
        )
    )
    spread = reliable_checkpoint(
        scored.groupBy("PULocationID").agg(F.percentile_approx(F.abs("_residual"), 0.5, 10_000).alias("_zone_mad"))
    )
    spread = bounded_broadcast(spread)
    joined = scored.join(spread, scored["PULocationID"].eqNullSafe(spread["PULocationID"]), "left").drop(spread["PULocationID"])
    scale = F.greatest(F.col("_zone_mad"), F.lit(0.01))
    score = F.abs(F.col("_residual")) / scale
    return joined.select(
        *kept,
        F.col("prediction").alias("expected_fare"),
        F.col("_residual").alias("fare_residual"),
        score.alias("anomaly_score"),
        (score > threshold).alias("is_suspect"),
    )
