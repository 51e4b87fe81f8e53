"""Toxicity scores by logistic regression, trained with FTRL-proximal on hashed word features.

Features are a text's distinct words, word stems, word pairs and pairs with one word left out
between them, hashed into ``BUCKETS`` weights. The L1 term keeps most weights at exactly zero, so the
model is a short list of (bucket, weight) pairs whose size has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import (
    LOWER,
    mix,
    prefix_codes,
    span_hashes,
    text_blocks,
    text_buffer,
    word_spans,
)

BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
THRESHOLD = 0.3


STEM_BYTES = 5


def feature_rows(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature buckets of each text."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    sums = prefix_codes(data)
    words = span_hashes(sums, starts, ends)
    stems = mix(span_hashes(sums, starts, np.minimum(starts + STEM_BYTES, ends)) + np.uint64(2))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    kinds = [(x & np.uint64(BUCKETS - 1)).astype(np.int32) for x in (words, stems, pairs, skips)]
    return [
        np.unique(np.concatenate([x[a : max(b - shorter, a)] for x, shorter in zip(kinds, (0, 0, 1, 2))]))
        for a, b in zip(before, before[1:])
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        rows = [x.tobytes() for x in feature_rows(block.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [block.column("rank"), block.column("label"), pa.array(rows, pa.binary())],
            ["rank", "label", "features"],
        )


def ftrl_weights(
    rows: list[np.ndarray],
    labels: np.ndarray,
    *,
    passes: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 0.0,
) -> np.ndarray:
    """Weights (the last is the bias) after ``passes`` over the rows, each a set of buckets.

    Every coordinate has its own learning rate, which falls with its summed squared gradients.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, l1)
    penalty[-1] = 0.0

    def weigh(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            i = np.append(row, BUCKETS)
            w = weigh(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weigh(np.arange(BUCKETS + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [x for x in batches if x.num_rows]
    if batches:
        table = pa.Table.from_batches(batches).sort_by([("rank", "ascending"), ("features", "ascending")])
        rows = [np.frombuffer(x, np.int32) for x in table["features"].to_pylist()]
        weights = ftrl_weights(rows, table["label"].to_numpy().astype(float))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept, pa.int64()), pa.array(weights[kept])], ["bucket", "weight"]
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Learn (bucket, weight) from labelled documents; bucket ``BUCKETS`` holds the bias.

    ``labels`` has doc_id and toxic. At most ``training_rows`` labels are used: those with the
    lowest hash of their doc_id, which makes the choice random but repeatable. Rows whose
    doc_id or label is null are left out; without any row the model is empty.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("label"), F.xxhash64("doc_id").alias("rank"))
        .orderBy("rank", "label")
        .limit(training_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("rank", "label", "text")
    features = rows.mapInArrow(_features, "rank long, label int, features binary")
    return features.repartition(1).mapInArrow(_train, "bucket long, weight double")


def score_toxicity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``documents``, from its whole text alone.

    A null or empty text gets the model's base rate. An empty model scores 0.5. The other
    columns stay; one already named toxicity is replaced.
    """
    rows = model.collect()  # at most BUCKETS + 1 pairs
    weights = np.zeros(BUCKETS + 1)
    weights[[r.bucket for r in rows]] = [r.weight for r in rows]
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts):
        w = shared.value
        scores = []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        for block in text_blocks(iter([batch])):
            rows = feature_rows(block.column("text"))
            scores += [w[row].sum(dtype=float) + w[BUCKETS] for row in rows]
        return type(texts)(1 / (1 + np.exp(-np.clip(scores, -35, 35))), dtype=float)

    return documents.withColumn("toxicity", score("text"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from labels outside the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
