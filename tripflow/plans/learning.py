"""Learned reports over a landing folder, each ``(spark, folder)``.

Models are trained with Spark ML on the valid trips and stored under a new folder of the
session's scratch root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import clustering, forecast, models
from tripflow.sources.landing import Landing
from tripflow.sources.storage import fresh_folder


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict trip minutes from distance, pickup hour, weekday and zones; hold-out errors."""
    path = fresh_folder(spark, "model-duration")
    return models.train_and_evaluate(Landing(folder).trips(spark), models.DURATION_MODEL, path)


def fare_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the base fare from distance, duration and rate code; hold-out errors."""
    path = fresh_folder(spark, "model-fare")
    return models.train_and_evaluate(Landing(folder).trips(spark), models.FARE_MODEL, path)


def fare_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip with its expected fare, robust anomaly score and suspect flag."""
    return models.fare_anomaly_scores(Landing(folder).trips(spark))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zone keys in four clusters by their time-band demand profile."""
    return clustering.zone_demand_clusters(Landing(folder).trips(spark))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips per pickup zone key in the last week of January 2023, forecast from the days before."""
    return forecast.forecast_demand(Landing(folder).trips(spark), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 25))
