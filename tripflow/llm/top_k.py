"""Exact top-k search by inner product over sorted component lists, without random access.

Candidates are cut into blocks. A block keeps one sorted list per component. For a query, all
lists are read from their best end in step; what has been read gives every candidate a lower
and an upper bound. Reading stops once few candidates can still reach the k-th lower bound,
and only their scores are resolved.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.vectors import matrix, usable_vectors
from tripflow.sources.storage import reliable_checkpoint

CANDIDATES = 8192  # rows in a block of candidates
QUERIES = 4096  # rows in a block of queries
TOGETHER = 256  # queries that read the lists in step


class SortedLists:
    """The components of a block of integer vectors, one sorted list for each dimension.

    A query reads a list from its high end where the query's own component is positive, else
    from its low end. Queries that read in step share their depth, so all their bounds come
    from two matrix products.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.lists = np.sort(rows, axis=0)

    def bounds(self, queries: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores (query, row) after ``read`` steps in every list.

        A component not reached yet lies between the last value read and the list's far end.
        """
        rows, lowest, highest = self.rows, self.lists[0], self.lists[-1]
        last_high, last_low = self.lists[-read], self.lists[read - 1]
        least = [np.where(rows >= last_high, rows, lowest), np.where(rows <= last_low, rows, highest)]
        most = [np.maximum(rows, last_high), np.minimum(rows, last_low)]
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float)
        return weights @ np.hstack(least).astype(float).T, weights @ np.hstack(most).astype(float).T

    def able(self, queries: np.ndarray, barred: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, every row that may be among its k best, ties included.

        ``barred`` (query, row) marks rows that don't compete. Reading goes on until at most an
        eighth of the rows can still qualify, or the lists end.
        """
        count = len(self.rows)
        found, waiting, read = [np.zeros(0, np.int64)] * len(queries), np.arange(len(queries)), count // 8
        rounding = 1e-12 * np.abs(queries).sum(axis=1) * float(np.abs(self.rows).max(initial=0))
        while len(waiting):
            read = min(max(2 * read, k), count)
            least, most = self.bounds(queries[waiting], read)
            least[barred[waiting]] = -np.inf
            place = max(count - k, 0)
            needed = np.partition(least, place, axis=1)[:, place] - rounding[waiting]
            open_rows = (most >= needed[:, None]) & ~barred[waiting]
            settled = (open_rows.sum(axis=1) <= max(4 * k, count // 8)) | (read == count)
            for at in np.flatnonzero(settled):
                found[waiting[at]] = np.flatnonzero(open_rows[at])
            waiting = waiting[~settled]
        return found


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to smaller vec_id.

    Both tables have (vec_id, embedding array of long) without nulls. A query isn't its own candidate. Vectors
    of different lengths are compared as if the shorter ended in zeros. Fewer candidates than k
    give fewer rows; an empty table gives none. Rows repeating a vec_id compete as rows, and
    each query row gets k rows of its own.

    Every block of queries meets every block of candidates in a task of its own, so a task's
    memory has a fixed bound, and each returns k rows for a query.
    """
    candidates, queries = reliable_checkpoint(candidates), reliable_checkpoint(queries)
    n, width = candidates.agg(F.count("*"), F.max(F.size("embedding"))).first()
    m, query_width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, query_width or 0)
    rows, columns = max(math.ceil(n / CANDIDATES), 1), max(math.ceil(m / QUERIES), 1)

    def spread(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        numbered = table.withColumn("place", F.monotonically_increasing_id())
        return numbered.select(
            F.pmod(F.xxhash64("place"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
            "place",
            "vec_id",
            "embedding",
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(left) and len(right):
            ids, places, query_ids = (x.to_numpy() for x in (left["vec_id"], right["place"], right["vec_id"]))
            lists, vectors = SortedLists(matrix(left["embedding"], width)), matrix(right["embedding"], width)
            for start in range(0, len(vectors), TOGETHER):
                part = slice(start, start + TOGETHER)
                able = lists.able(vectors[part], query_ids[part, None] == ids, k)
                for place, query_id, query, rows in zip(places[part], query_ids[part], vectors[part], able):
                    scores = lists.rows[rows] @ query
                    order = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(order), place), np.full(len(order), query_id), ids[rows[order]], scores[order]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["place", "query_id", "vec_id", "score"])

    cells = spread(candidates, "row", rows, "column", columns).groupBy("row", "column").cogroup(
        spread(queries, "column", columns, "row", rows).groupBy("row", "column")
    )
    found = cells.applyInArrow(search, "place long, query_id long, vec_id long, score long")
    best = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, in steps of 1/1024."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    vectors = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 1024)))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
