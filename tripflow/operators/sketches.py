"""One-pass approximate answers with bounded memory per group.

* heavy pickup zones: a frequent-items sketch (``approx_top_k``);
* distinct origin-destination pairs per day: HyperLogLog++ (``approx_count_distinct``);
* distinct pairs over any span of days: stored daily sketches (DataSketches HLL), merged on reading;
* fare-per-mile quantiles per zone: Greenwald-Khanna summaries (``percentile_approx``).

Sketches are built per task and merged in the shuffle, so a hot key never needs its rows
in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import pickup_date
from tripflow.functions.rates import fare_per_mile
from tripflow.operators.quality import keep_valid

# Items tracked by the frequent-items sketch; counts are exact while the number of
# distinct keys stays below it, and off by at most about 3.5 / max_items of all rows above.
TOP_K_TRACKED = 10_000
# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01
# Log2 of the buckets of a stored sketch: a relative standard error of 0.7%, and 16 KB at most.
PAIR_SKETCH_LOG_SIZE = 14
# Accuracy of percentile_approx: rank error at most 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_top_pickup_zones(trips: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` heaviest pickup zone keys and their estimated trip counts, in one pass."""
    sketch = trips.where(F.col("PULocationID").isNotNull()).agg(
        F.expr(f"approx_top_k(PULocationID, {int(k)}, {int(tracked)})").alias("_top")
    )
    return sketch.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").cast("bigint").alias("PULocationID"), F.col("_t.count").cast("bigint").alias("est_trips")
    )


def approx_distinct_od_pairs(trips: DataFrame, rsd: float = DISTINCT_RSD, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per pickup date of valid trips: exact trips and estimated distinct zone pairs."""
    pair = F.struct(F.col("PULocationID"), F.col("DOLocationID"))
    return (
        keep_valid(trips, rules)
        .withColumn("pickup_date", pickup_date("tpep_pickup_datetime"))
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("distinct_pairs"))
    )


def daily_pair_sketches(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per pickup date of valid trips: exact trips and a mergeable sketch of their zone pairs.

    A NULL pickup zone key is a value of its own.
    """
    pair = F.concat(F.coalesce(F.col("PULocationID").cast("string"), F.lit("")), F.lit("-"), F.coalesce(F.col("DOLocationID").cast("string"), F.lit("")))
    return (
        keep_valid(trips, rules)
        .groupBy(pickup_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.hll_sketch_agg(pair, F.lit(PAIR_SKETCH_LOG_SIZE)).alias("pairs"))
    )


def distinct_pairs_by_span(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(first_day, last_day, trips, distinct_pairs) of every span of days from ``first`` to ``last``.

    Reads only the rows of :func:`daily_pair_sketches`. Spans without trips have zeros.
    """
    def days(start, end) -> Column:
        return F.explode(F.sequence(start, end))

    start, end = F.lit(first), F.lit(last)
    spans = daily.sparkSession.range(1).select(days(start, end).alias("first_day")).select("first_day", days(F.col("first_day"), end).alias("last_day"))
    parts = (
        daily.where(F.col("pickup_date").between(start, end))
        .select("*", days(start, F.col("pickup_date")).alias("first_day"))
        .select("*", days(F.col("pickup_date"), end).alias("last_day"))
    )
    merged = parts.groupBy("first_day", "last_day").agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("distinct_pairs")
    )
    return spans.join(merged, ["first_day", "last_day"], "left").fillna(0, ["trips", "distinct_pairs"])


def approx_zone_fare_quantiles(
    trips: DataFrame, accuracy: int = QUANTILE_ACCURACY, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Per pickup zone key of valid trips: trips and approximate p50 / p90 fare per mile."""
    rated = keep_valid(trips, rules).select("PULocationID", fare_per_mile().alias("_fpm"))
    q = F.percentile_approx("_fpm", [0.5, 0.9], accuracy)
    per = rated.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return per.select("PULocationID", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
