"""Exact percentiles that scale: count each distinct value, then rank by prefix sums.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory.
Here the work stays spread over the cluster however big one group is:

1. each (group, value) pair is counted, with map-side partial aggregation, so heavy
   groups and repeated values shrink before the shuffle;
2. the counted pairs are range-partitioned by (group, value), so one group's values may
   span many partitions, and a running sum is taken inside each partition;
3. the per-partition totals - one row per (partition, group), so about as many rows as
   partitions plus groups - give each partition's offset within its group; adding it
   turns local running sums into global ranks. Adaptive execution measures that small
   table when it is built and broadcasts it; nothing is recomputed to size it;
4. the two ranks around position p * (n - 1) are picked with conditional aggregates
   (partial aggregation again) and interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.storage import reliable_checkpoint

def running_totals(
    counted: DataFrame,
    group_cols: list[str],
    order_col: str,
    count_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Running totals of ``count_col`` in ``order_col`` order within each group, distributed.

    ``counted`` holds one row per (group, order value). Adds ``_end`` (the total up to and
    including the row) and ``_n`` (the group's total). Rows are range-partitioned by
    (group, order value), summed within each partition, and shifted by the totals of the
    partitions before them, so no group - and no ungrouped series - needs one task.
    """
    n = partitions or int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because both uses below must see the same rows in the same partition.
    ranged = reliable_checkpoint(
        counted.repartitionByRange(n, *group_cols, order_col).withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local_end", F.sum(count_col).over(local))
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum(count_col).alias("_pt"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_k{i}" for i, c in enumerate(["_part", *group_cols])}
    offsets = totals.select(
        *[F.col(c).alias(alias) for c, alias in renamed.items()],
        F.coalesce(F.sum("_pt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_pt").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    cond = None
    for c, alias in renamed.items():
        match = F.col(c).eqNullSafe(F.col(alias))
        cond = match if cond is None else cond & match
    joined = ranged.join(offsets, cond)
    return joined.select(
        *counted.columns, (F.col("_offset") + F.col("_local_end")).alias("_end"), "_n"
    )


def _ranked(df: DataFrame, group_cols: list[str], value_col: str, partitions: int | None) -> DataFrame:
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    return running_totals(counted, group_cols, value_col, "_c", partitions).withColumn("_start", F.col("_end") - F.col("_c"))


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percentiles: dict[str, float],
    count_col: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """One row per group: ``count_col`` (non-NULL values) and each named percentile.

    Percentile p is interpolated linearly between the values at ranks floor and ceil of
    p * (n - 1), ranks counted from 0 in ascending order, repeats counted.
    """
    ranked = _ranked(df, group_cols, value_col, partitions)
    aggs = [F.max("_n").alias(count_col)]
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        aggs += [
            F.max(F.when(at_lo, F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when(at_hi, F.col(value_col))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    out = ranked.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col(count_col).cast("bigint")]
    for name in percentiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo_v + (hi_v - lo_v) * frac).cast("double").alias(name))
    return out.select(*cols)


def exact_median(df: DataFrame, value_col: str, name: str = "median") -> DataFrame:
    """One row: the exact median of a column over the whole DataFrame."""
    keyed = df.select(F.lit(0).alias("_all"), F.col(value_col))
    return exact_percentiles(keyed, ["_all"], value_col, {name: 0.5}).drop("_all")
