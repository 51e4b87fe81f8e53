"""Near-duplicate embeddings through an index of pivot permutations.

A few vectors serve as pivots. Every vector is described by its nearest pivots and listed under
each pair of them, so two vectors meet in a list when they share at least two near pivots.
Members of a list are verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.vectors import matrix, usable_vectors
from tripflow.sources.storage import reliable_checkpoint

COSINE = 0.95
NEAREST = (9, 16)
PIVOTS = (48, 2048)
LIST_ROWS = 1024


def _linked(first: np.ndarray, second: np.ndarray, own: int, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs with a cosine of at least ``least`` whose first two shared pivots are list ``own``."""
    a, b = np.nonzero(first["unit"] @ second["unit"].T >= least)
    if same:
        a, b = a[a < b], b[a < b]
    low, high = divmod(own, PIVOTS[1])
    theirs, mine = second["pivots"][b], np.ones(len(a), bool)
    for pivot in first["pivots"][a].T:
        earlier = (pivot < high) & (pivot != low)
        mine &= ~(earlier & (theirs == pivot[:, None]).any(axis=1))
    return a[mine], b[mine]


def near_pivots(pivots: int) -> int:
    """How many of its nearest pivots describe a vector.

    Among more pivots, two similar vectors agree on fewer of their nearest ones, so the number grows with
    the square root of ``pivots``.
    """
    return min(max(math.ceil(math.sqrt(pivots)), NEAREST[0]), NEAREST[1], pivots)


def embedding_groups(vectors: DataFrame, cosine: float = COSINE, pivots: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Two vectors are linked when their cosine in double precision is at least ``cosine``; a
    shorter vector counts as ending in zeros. n_links counts the linked rows, component_id is the
    smallest vec_id reachable and kept marks that row. Null vectors, zero vectors and vectors
    with a null or non-finite component link with nothing. Other columns are ignored.

    The pivots are a bounded random sample, but every vector is indexed. Unless ``pivots`` gives it, their number follows the
    square root of the table, which keeps lists short as the table grows. Equal vectors
    are one node. A longer list is cut into blocks that are compared two by two in separate tasks.
    """
    rows = usable_vectors(vectors).where("exists(embedding, x -> x <> 0)")
    nodes = reliable_checkpoint(
        rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    count, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 0
    n_pivots = min(max(pivots or int(math.sqrt(count) / 4), PIVOTS[0]), PIVOTS[1])
    sample = nodes.orderBy(F.xxhash64("node")).limit(n_pivots).select("embedding").toArrow()
    pivots = matrix(sample["embedding"], width)
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    nearest = near_pivots(len(pivots))
    one, other = np.triu_indices(nearest, 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column("embedding"), width)
            scale = np.abs(unit).max(axis=1, keepdims=True)
            unit = unit / scale
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            near = np.sort(np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
            lists = near[:, one].astype(np.int64) * PIVOTS[1] + near[:, other]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    batch.column("copies"),
                    pa.array([x.tobytes() for x in unit], pa.binary()),
                    pa.array([x.tobytes() for x in near.astype(np.int16)], pa.binary()),
                    pa.array(lists.tolist(), pa.list_(pa.int64())),
                ],
                ["node", "copies", "unit", "pivots", "lists"],
            )

    def read(table: pa.Table) -> dict[str, np.ndarray]:
        return {
            "node": table["node"].to_numpy(),
            "copies": table["copies"].to_numpy(),
            "unit": np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(-1, width),
            "pivots": np.frombuffer(b"".join(table["pivots"].to_pylist()), np.int16).reshape(-1, nearest),
        }

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        own, low, high = (x.as_py() for x in key)
        first = read(table.filter(pa.compute.equal(table["block"], low)))
        second = first if low == high else read(table.filter(pa.compute.equal(table["block"], high)))
        a, b = _linked(first, second, own, cosine, low == high)
        x, y = first["node"][a], second["node"][b]
        ends = np.concatenate([x, y])
        links = np.concatenate([second["copies"][b], first["copies"][a]])
        found, at = np.unique(ends, return_inverse=True)
        label, i, j = np.arange(len(found)), at[: len(a)], at[len(a) :]
        while True:
            least = label.copy()
            np.minimum.at(least, i, label[j])
            np.minimum.at(least, j, label[i])
            if (least == label).all():
                break
            label = least
        sums = np.bincount(at, links, minlength=len(found)).astype(np.int64)
        return pa.table([found, found[label], sums], ["a", "b", "links"])

    described = reliable_checkpoint(
        nodes.mapInArrow(
            describe, "node long, copies long, unit binary, pivots binary, lists array<long>"
        )
    )
    listed = described.select("*", F.explode("lists").alias("list")).drop("lists")
    sizes = described.select(F.explode("lists").alias("list")).groupBy("list").count().where("count > 1")
    blocks = F.ceil(F.col("count") / LIST_ROWS)
    cells = (
        listed.join(sizes, "list")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "list",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *["block", "node", "copies", "unit", "pivots"],
        )
    )
    links = reliable_checkpoint(
        cells.groupBy("list", "low", "high").applyInArrow(verify, "a long, b long, links long")
    )
    groups = connected_components(links).select(F.col("node").alias("a"), "component")
    totals = links.groupBy("a").agg(F.sum("links").alias("links")).join(groups, "a", "left")
    nodes = (
        nodes.join(totals, nodes["node"] == totals["a"], "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    linked = rows.join(nodes, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = vectors.join(rows.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return linked.union(alone).withColumn("kept", kept)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings with a cosine of 0.95 or more."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
