"""Shifts of measured trip columns from one week to the next, per vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.enrich import bounded_broadcast
from tripflow.operators.quantiles import running_totals

KEYS = ["VendorID", "week_start", "column_name"]
LEAST_SHIFT = 1e-9


def feed_drift(trips: DataFrame) -> DataFrame:
    """How far each double column of ``trips`` shifted against the week before, per vendor.

    Weeks run from Monday to Sunday of the dropoff date. null_share and null_share_before are
    shares of all rows. shift is the largest difference between the two weeks' shares of known
    values up to any value (0: alike, 1: apart), and NULL if a week has no known value. NaN
    counts as the largest value. Rows without a vendor or dropoff belong to no feed week.

    Rows are first reduced to counts per value. The shares are compared as whole numbers, so the
    order in which Spark adds them up doesn't matter.
    """
    columns = [name for name, kind in trips.dtypes if kind == "double"]
    counts = (
        trips.where("VendorID is not null and tpep_dropoff_datetime is not null")
        .withColumn("week_start", F.date_sub(F.next_day(F.to_date("tpep_dropoff_datetime"), "Mon"), 7))
        .unpivot(["VendorID", "week_start"], columns, "column_name", "value")
        .groupBy(*KEYS, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weeks = Window.partitionBy("VendorID", "column_name").orderBy("week_start")
    pairs = (
        counts.groupBy(*KEYS)
        .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("known"))
        .withColumns({f"{c}_before": F.lag(c).over(weeks) for c in ("week_start", "n", "known")})
        .where("week_start_before = date_sub(week_start, 7)")
    )
    compared = F.array(
        F.struct("week_start", F.lit(True).alias("own")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(False).alias("own")),
    )
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "known", "known_before")}
    steps = (
        counts.where("value is not null")
        .select("VendorID", "column_name", "value", "n", F.explode(compared).alias("at"))
        .select("VendorID", "at.week_start", "column_name", "value", "n", "at.own")
        .join(bounded_broadcast(pairs.select(*KEYS, "known", "known_before")), KEYS)
        .withColumns(whole)
        .withColumn("step", F.when(F.col("own"), F.col("n") * F.col("known_before")).otherwise(-F.col("n") * F.col("known")))
        .groupBy(*KEYS, "value")
        .agg(F.sum("step").alias("step"))
    )
    apart = running_totals(steps, KEYS, "value", "step").groupBy(*KEYS).agg(F.max(F.abs("_end")).cast("double").alias("apart"))
    shift = F.col("apart") / F.col("known").cast("double") / F.col("known_before").cast("double")
    return pairs.join(apart, KEYS, "left").select(
        *KEYS,
        (1 - F.col("known") / F.col("n")).alias("null_share"),
        (1 - F.col("known_before") / F.col("n_before")).alias("null_share_before"),
        F.when((F.col("known") > 0) & (F.col("known_before") > 0), F.when(shift < LEAST_SHIFT, 0.0).otherwise(shift)).alias("shift"),
    )
