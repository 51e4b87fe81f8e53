"""Connected components of a link table, as joins and aggregations that Spark distributes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.storage import reliable_checkpoint


BLOCK = 1 << 19  # links that a task joins at once


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) for a block of links."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    first, second, label = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        one, other = label[first], label[second]
        apart = one != other
        if not apart.any():
            break
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]
    below = label != np.arange(len(nodes))
    return nodes[below], nodes[label[below]]


def _joined_blocks(block: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= block:
                yield _stars_of(held)
                held, size = [], 0
        if held:
            yield _stars_of(held)

    return join


def _stars_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    a, b = (np.concatenate([x.column(k).to_numpy() for x in batches]) for k in ("a", "b"))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(a, b)], ["a", "b"])


def connected_components(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Tasks first join blocks of up to ``block`` links each, which leaves every block a star around
    each of its smallest nodes. Links that fill a single block are then done. Otherwise every round
    links each node's larger neighbours to its smallest one, then its smaller
    neighbours likewise. The links of a component turn into a star around its smallest node in
    about log(size) rounds. Each round is checkpointed to shared storage, so neither lineage
    nor a lost executor adds to the work. Empty input gives an empty table.
    """
    links = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    blocks = max(math.ceil(links.count() / block), 1)
    links = reliable_checkpoint(links.coalesce(blocks).mapInArrow(_joined_blocks(block + 1), "a long, b long"))
    if blocks > 1:
        links = _joined_rounds(links.distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def _joined_rounds(links: DataFrame) -> DataFrame:
    """Links (node, smallest node of its component), joined by rounds over the whole table."""
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least).where("a <> b")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.a", "l.b")
            .where("a <> b")
            .distinct()
        )
        links = reliable_checkpoint(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
