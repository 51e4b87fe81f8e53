"""Whitening of embeddings along their principal components.

Spark sums up the vectors and then their centred products. The covariance, which is only as
large as the vectors are wide, is factored by pivoted Cholesky, and one-sided Jacobi rotations of
that factor give its eigenvectors without ever squaring the numbers again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.vectors import matrix
from tripflow.sources.storage import reliable_checkpoint

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
LARGEST = 2.0**40
RANK_TOLERANCE = 1e-11
SUMMING_TASKS = 16

WHITENED_COLUMNS = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T = covariance, one column for each dimension of its range.

    Rows keep their order; taken in the order of the pivots, F is lower triangular.
    """
    left = covariance.astype(float)
    least = RANK_TOLERANCE * max(left.diagonal().max(initial=0), 0)
    columns = []
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(left), 0))


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of factor @ factor.T, largest first, and its unit eigenvectors as columns.

    Pairs of columns are rotated until all are at right angles. Each round rotates every column
    once, in pairs apart from each other.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    turning = len(order) > 1
    while turning:
        turning = False
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            open_pairs = np.abs(xy) > 1e-15 * len(x) * np.sqrt(xx * yy)
            if open_pairs.any():
                turning = True
                ratio = (yy - xx) / np.where(open_pairs, 2 * xy, 1)
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)) * open_pairs
                cosine = 1 / np.hypot(1, tangent)
                columns[:, a] = cosine * (x - tangent * y)
                columns[:, b] = cosine * (y + tangent * x)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
    norms = np.linalg.norm(columns, axis=0)
    largest = np.argsort(-norms, kind="stable")[: factor.shape[1]]
    return norms[largest] ** 2, columns[:, largest] / norms[largest]


def _summed(
    table: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: type
) -> np.ndarray:
    """The sum over all vectors x of the matrices that ``of`` gives for blocks of them.

    A task adds up its blocks, and ``SUMMING_TASKS`` tasks add up those of all others.
    """

    def adding(read: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, kind)
            for batch in batches:
                total += read(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        return add

    def parts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, *shape).sum(axis=0)

    by_task = table.select("x").mapInArrow(adding(lambda x: of(matrix(x, width))), "total binary")
    return parts(by_task.repartition(SUMMING_TASKS).mapInArrow(adding(parts), "total binary").toArrow()["total"])


def whiten_embeddings(
    vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, origin: int = ORIGIN
) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) from (vec_id, embedding).

    An entry c counts as the whole number x = floor(steps * c) + origin, which makes sums exact.
    Means and covariance are those of the n distinct vectors x, so copies don't pull the
    components towards themselves. Every row gets its place on each of the first ``components``
    components, numbered from 1 and scaled to variance 1. explained is the component's share of
    the total variance, deviation the row's squared distance from the mean times n squared (null
    beyond 64 bits), and identity_error the largest error in the covariance of all places.

    Rows without a vector, or with an entry that is null, not finite or of 2**40 or more, are
    left out. A shorter vector counts as ending in zeros. Null and repeated vec_ids are kept.
    There are no more components than the vectors span, so an empty table or one with a single
    distinct vector gives no rows. Other columns are ignored.
    """
    sound = f"embedding is not null and forall(embedding, c -> c is not null and abs(c) < {LARGEST})"
    rows = vectors.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size("embedding"), F.lit(0)))
    x = F.transform(F.concat("embedding", padding), lambda c: F.floor(c * steps) + F.lit(origin).cast("long"))
    rows = rows.select("vec_id", x.alias("x"))
    if not width:
        return vectors.sparkSession.createDataFrame([], WHITENED_COLUMNS)
    distinct = reliable_checkpoint(rows.select("x").distinct())
    n = distinct.count()
    total = _summed(distinct, width, lambda x: x.sum(axis=0, keepdims=True), (1, width), np.int64)[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _summed(distinct, width, products, (width, width), np.float64) / n
    values, axes = one_sided_jacobi(pivoted_cholesky(covariance))
    values, axes = values[:components], axes[:, :components]
    explained, scaled = values / max(covariance.trace(), np.finfo(float).tiny), axes / np.sqrt(values)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED_COLUMNS)

    def place_products(x: np.ndarray) -> np.ndarray:
        places = np.column_stack([np.ones(len(x)), centred(x) @ scaled])
        return places.T @ places

    size = len(values) + 1
    moments = _summed(distinct, width, place_products, (size, size), np.float64) / n
    spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(spread - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            apart = n * x - total
            rough = (apart.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((apart * apart).sum(axis=1), mask=rough > 9.2e18)
            row = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").cast(pa.int64()).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    deviation.take(pa.array(row)),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(place, WHITENED_COLUMNS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
