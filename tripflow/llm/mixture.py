"""Mixing sources to target weights by fitting each source's word budget exactly.

Documents are counted by length. A source's budget is met by whole repeats of all its documents
plus a choice of single ones: the same share of every length first, then a bounded knapsack over
the lengths that are left closes the gap. Which documents stand for a length is decided by a
seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources.storage import reliable_checkpoint

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_REPEATS = 2
KNAPSACK_WORDS = 50_000
SLICES = 4096


def word_count(text: str = "text"):
    """Number of words: runs of characters other than blanks and controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    An even share of every length goes first. What remains is filled from the longest down to
    ``KNAPSACK_WORDS``, and the rest by dynamic programming over all reachable sums.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * budget // max(total, 1) for n in counts], np.int64)  # Python's integers don't overflow
    rest = int(budget - lengths @ taken)
    for k in np.argsort(-lengths, kind="stable"):
        if lengths[k] and rest > KNAPSACK_WORDS:
            more = min(int(counts[k] - taken[k]), (rest - KNAPSACK_WORDS) // int(lengths[k]))
            taken[k] += more
            rest -= more * int(lengths[k])
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    item = np.full(rest + 1, -1, np.int64)
    copies = np.zeros(rest + 1, np.int64)
    for k in np.flatnonzero((lengths > 0) & (lengths <= rest) & (taken < counts)):
        left, power = int(min(counts[k] - taken[k], rest // lengths[k])), 1
        while left and not reached[rest]:
            step = min(power, left)
            words = step * int(lengths[k])
            left, power = left - step, power * 2
            if words <= rest:
                new = np.flatnonzero(reached[: rest + 1 - words] & ~reached[words:]) + words
                reached[new], item[new], copies[new] = True, k, step
        if reached[rest]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        taken[item[at]] += copies[at]
        at -= int(copies[at] * lengths[item[at]])
    return taken


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    total, target = int(lengths @ counts), round(float(rows["target"].iloc[0]))
    repeats = target // total if total else 0
    chosen = fill_budget(lengths, counts, target - repeats * total)
    return rows[["source_no", "size"]].assign(repeats=repeats, chosen=chosen)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share ``total`` times
    all words. No target exceeds ``most`` times its source's words; what is cut off is shared
    again by weight among the others. One row per source is sorted, never the documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (
        sources.withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(total)))
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    sources = sources.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    sources = sources.withColumn("open", F.first(open_level, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("cap", F.coalesce(F.col("open") * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total: float = TOTAL,
    most: int = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, source, draw, size, source_size, target, copies) for every row of ``documents``.

    copies is how often the mix takes the document, at most ``most`` times. The same rows give
    the same mix. draw is the seeded hash of doc_id and text that orders documents of one length;
    rows alike in both are taken alike. A null source is a source of its own, a null text has
    size 0, and an empty table gives an empty mix. Other columns are ignored.

    A length may hold a third of all documents, so the cut among its draws is found on counts
    of ``SLICES`` slices, and only the slice with the cut is sorted.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = reliable_checkpoint(documents.select("doc_id", "source", word_count().alias("size"), draw.alias("draw")))
    targets = reliable_checkpoint(source_targets(sizes, weights, total, most))
    numbered = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    numbered = numbered.withColumn("slice", F.shiftright("draw", 52))
    slices = numbered.groupBy("source_no", "size", "slice").agg(F.count("*").alias("n"), F.first("target").alias("target"))
    slices = reliable_checkpoint(slices)
    plan = (
        slices.groupBy("source_no", "size")
        .agg(F.sum("n").alias("n"), F.first("target").alias("target"))
        .groupBy("source_no")
        .applyInPandas(_fit, "source_no int, size long, repeats long, chosen long")
    )
    earlier = Window.partitionBy("source_no", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = slices.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(plan, ["source_no", "size"])
    plan = plan.select("source_no", "size", "slice", "repeats", (F.col("chosen") - F.col("before")).alias("left"), "n")
    key = ["source_no", "size", "slice"]
    ranked = numbered.join(plan, key)
    whole = ranked.where("left <= 0 or left >= n").withColumn("rank", F.lit(1))
    cut = ranked.where("left > 0 and left < n").withColumn("rank", F.rank().over(Window.partitionBy(*key).orderBy("draw")))
    copies = F.col("repeats") + (F.col("rank") <= F.col("left")).cast("long")
    return whole.union(cut).select("doc_id", "source", "draw", "size", "source_size", "target", copies.alias("copies"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix of all documents takes from each of them."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
