"""Demand and zone KPIs over the trusted trips.

Group keys are derived with built-in expressions (weekday name, hour band, date) so the
whole projection stays in generated code; every aggregate is planned as partial plus final
hash aggregation, so a hot pickup zone or weekday is combined on the map side before the
shuffle. Sorts and top-k run on the aggregated rows only.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import BAND_LABELS, duration_minutes, hour_of_day, pickup_date, time_band, weekday_name
from tripflow.functions.rates import fare_per_mile, speed_mph
from tripflow.operators.quantiles import exact_percentiles, running_totals

START, END = "pickup_datetime", "dropoff_datetime"


def _trips() -> Column:
    return F.count(F.lit(1))


def demand_features(trusted: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Trusted trips with ``duration_mins``, ``hora``, ``franja_horaria`` and ``dia_semana``."""
    return trusted.withColumns({"duration_mins": duration_minutes(start, end), "hora": hour_of_day(start)}).withColumns(
        {"franja_horaria": time_band("hora"), "dia_semana": weekday_name(start)}
    )


def sort_demand(demand: DataFrame) -> DataFrame:
    """Weekday name ascending (Friday first), trips descending, then band ascending.

    The demand table has at most 7 x 6 rows, so it is moved to one partition and sorted
    there: no range-sampling job, and a stored KPI table of one file.
    """
    order = [F.col("dia_semana").asc(), F.col("total_viajes").desc(), F.col("franja_horaria").asc()]
    return demand.repartition(1).sortWithinPartitions(*order)


def temporal_demand(trusted: DataFrame) -> DataFrame:
    """Trips, mean duration and mean fare per weekday and time band, in KPI order."""
    demand = (
        demand_features(trusted)
        .groupBy("dia_semana", "franja_horaria")
        .agg(
            _trips().alias("total_viajes"),
            F.avg("duration_mins").alias("duracion_promedio_mins"),
            F.avg("fare_amount").alias("tarifa_promedio"),
        )
    )
    return sort_demand(demand)


def zone_efficiency(trusted: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Per pickup borough and zone name: mean fare per mile and mean speed.

    Means of per-trip ratios; a zero-second trip has no speed and is skipped by that mean.
    Zones are grouped by name, NULL equal to NULL, so unmatched trips form one group.
    """
    rated = trusted.select(
        "pickup_borough",
        "pickup_zone",
        fare_per_mile("fare_amount", "trip_distance").alias("ingreso_por_milla"),
        speed_mph("trip_distance", duration_minutes(start, end)).alias("velocidad_promedio_mph"),
    )
    return rated.groupBy("pickup_borough", "pickup_zone").agg(
        F.avg("ingreso_por_milla").alias("ingreso_promedio_milla"),
        F.avg("velocidad_promedio_mph").alias("velocidad_promedio"),
    )


def top_zones(efficiency: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` zone groups by mean fare per mile (NaN first), ties by names.

    Sort and limit stay adjacent so Spark plans a top-k, not a full sort.
    """
    return efficiency.orderBy(
        F.col("ingreso_promedio_milla").desc(),
        F.col("pickup_borough").asc_nulls_first(),
        F.col("pickup_zone").asc_nulls_first(),
    ).limit(k)


def top_zones_per_borough(efficiency: DataFrame, k: int = 3) -> DataFrame:
    """Within each borough, the ``k`` zones with the highest mean fare per mile."""
    w = Window.partitionBy("pickup_borough").orderBy(
        F.col("ingreso_promedio_milla").desc(), F.col("pickup_zone").asc_nulls_first()
    )
    return (
        efficiency.withColumn("rank_in_borough", F.row_number().over(w))
        .where(F.col("rank_in_borough") <= k)
        .select("pickup_borough", "rank_in_borough", "pickup_zone", "ingreso_promedio_milla")
    )


def band_column_name(label: str) -> str:
    """Column name for a band label: accents removed, lower case, blanks to underscores."""
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", label) if not unicodedata.combining(ch))
    return "_".join(plain.lower().split())


def demand_pivot(trusted: DataFrame) -> DataFrame:
    """Trips per weekday, one column per time band; 0 where a cell has no trips."""
    f = demand_features(trusted)
    wide = f.groupBy("dia_semana").pivot("franja_horaria", list(BAND_LABELS)).agg(_trips())
    return wide.select(
        "dia_semana",
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(band_column_name(label)) for label in BAND_LABELS],
    )


def demand_rollup(trusted: DataFrame) -> DataFrame:
    """Trips and mean fare per weekday and band, per weekday, and in total (``level``)."""
    g = (
        demand_features(trusted)
        .rollup("dia_semana", "franja_horaria")
        .agg(_trips().alias("total_viajes"), F.avg("fare_amount").alias("tarifa_promedio"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "weekday").otherwise("total")
    return g.select(level.alias("level"), "dia_semana", "franja_horaria", "total_viajes", "tarifa_promedio")


def busiest_band_per_weekday(trusted: DataFrame) -> DataFrame:
    """For each weekday, the band with most trips (ties: band label ascending) and its share."""
    counts = demand_features(trusted).groupBy("dia_semana", "franja_horaria").agg(_trips().alias("total_viajes"))
    per_day = Window.partitionBy("dia_semana")
    ranked = counts.withColumns(
        {
            "_rn": F.row_number().over(per_day.orderBy(F.col("total_viajes").desc(), F.col("franja_horaria").asc())),
            "_day_total": F.sum("total_viajes").over(per_day),
        }
    )
    return ranked.where(F.col("_rn") == 1).select(
        "dia_semana", "franja_horaria", "total_viajes", (F.col("total_viajes") / F.col("_day_total")).alias("share")
    )


def median_duration_per_band(trusted: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per band, interpolated linearly."""
    f = demand_features(trusted).select("franja_horaria", "duration_mins")
    return exact_percentiles(f, ["franja_horaria"], "duration_mins", {"median_mins": 0.5, "p90_mins": 0.9}, "trips")


def duration_histogram(trusted: DataFrame, width_mins: int = 5) -> DataFrame:
    """Trips per ``width_mins``-minute duration bucket, no upper cap; empty buckets absent."""
    bucket = (F.floor(duration_minutes(START, END) / width_mins) * width_mins).cast("bigint")
    return trusted.select(bucket.alias("bucket_start_mins")).groupBy("bucket_start_mins").agg(_trips().alias("trips"))


def hourly_demand(trusted: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup date and hour, a demand time series."""
    return (
        trusted.select(pickup_date(START).alias("pickup_date"), hour_of_day(START).alias("hora"), "fare_amount")
        .groupBy("pickup_date", "hora")
        .agg(_trips().alias("total_viajes"), F.avg("fare_amount").alias("tarifa_promedio"))
    )


def daily_running_total(trusted: DataFrame) -> DataFrame:
    """Trips per pickup date and the running total since the earliest date.

    The per-date counts are summed with distributed prefix sums, not a single-task window.
    """
    daily = trusted.select(pickup_date(START).alias("pickup_date")).groupBy("pickup_date").agg(_trips().alias("total_viajes"))
    return running_totals(daily, [], "pickup_date", "total_viajes").select(
        "pickup_date", "total_viajes", F.col("_end").cast("bigint").alias("running_total")
    )


def borough_demand_share(trusted: DataFrame) -> DataFrame:
    """Each pickup borough's trips, share of all trusted trips, and mean fare."""
    per = trusted.groupBy("pickup_borough").agg(_trips().alias("total_viajes"), F.avg("fare_amount").alias("tarifa_promedio"))
    share = F.col("total_viajes") / F.sum("total_viajes").over(Window.partitionBy())
    return per.select("pickup_borough", "total_viajes", share.alias("share"), "tarifa_promedio")


def zone_band_demand(trusted: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup borough, zone name and time band."""
    return (
        demand_features(trusted)
        .groupBy("pickup_borough", "pickup_zone", "franja_horaria")
        .agg(_trips().alias("total_viajes"), F.avg("fare_amount").alias("tarifa_promedio"))
    )
