"""Document scores from a masked language model: every word predicted from both sides.

A small network reads the two words before and after a masked one and predicts it in two steps,
first its class, then the word within the class. It is trained on all documents: every task
trains on its own share from common weights, and Spark averages the results after each round.

The network tells the most frequent words apart; all others share some of its ids. A third step
predicts the word among those of its id, by how often each occurs in the documents. These counts
cover every word and stay in a Spark table, so the vocabulary grows with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import text_blocks, text_buffer, word_hashes
from tripflow.sources.storage import reliable_checkpoint

CLASSES = 16
MEMBERS = 32
VOCABULARY = CLASSES * MEMBERS
RARE = 128  # ids that all words without an id of their own share by hash
HIDDEN = 16
SIDES = (-2, -1, 1, 2)
MINIBATCH = 8192
RATE = 0.15
SLICES = 64

SHAPES = {
    "context": (len(SIDES) * (VOCABULARY + 1), HIDDEN),
    "classes": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "members": (CLASSES, HIDDEN, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}


class MaskedModel(NamedTuple):
    known: np.ndarray  # hashes of the words with an id of their own, sorted
    ids: np.ndarray
    weights: dict[str, np.ndarray]
    shared: np.ndarray  # occurrences of all other words by the id they share
    counts: DataFrame  # (word, n): occurrences of every word


def initial_weights(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (0.0 if "bias" in k else 0.1) * rng.standard_normal(x).astype(np.float32) for k, x in SHAPES.items()}


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES]).astype(np.float32)


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(x) for x in SHAPES.values()])
    return {k: x.reshape(SHAPES[k]).copy() for k, x in zip(SHAPES, np.split(flat, ends[:-1]))}


def word_ids(words: np.ndarray, known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Ids of word hashes; those not ``known`` (sorted) share the last ``RARE`` ids."""
    rare = VOCABULARY - RARE + (words % np.uint64(RARE)).astype(np.int64)
    if not len(known):
        return rare
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, ids[at], rare)


def windows(ids: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of ``context`` weights for the neighbours of every word; none lie outside its text."""
    text = np.searchsorted(before, np.arange(len(ids)), "right") - 1
    place = np.arange(len(ids)) + 2 * (text + 1)
    stream = np.full(len(ids) + 2 * len(before) + 2, VOCABULARY)
    stream[place] = ids
    sides = [stream[place + k] + n * (VOCABULARY + 1) for n, k in enumerate(SIDES)]
    return np.stack(sides, axis=1).astype(np.uint16)


def _softmax(scores: np.ndarray) -> np.ndarray:
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores *= (1 / (scores @ np.ones(scores.shape[1], scores.dtype)))[:, None]
    return scores


def predict(
    weights: dict[str, np.ndarray], context: np.ndarray, ids: np.ndarray, gradient: dict | None = None
) -> np.ndarray:
    """log P(word | both sides) of every word; adds to ``gradient`` when one is given."""
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    context, target = context[order], ids[order]
    own, member = target // MEMBERS, target % MEMBERS
    row = np.arange(len(target))
    hidden = sum(weights["context"].take(side, axis=0) for side in context.T)
    np.tanh(hidden, out=hidden)
    classes = _softmax(hidden @ weights["classes"] + weights["class_bias"])
    chance = classes[row, own].copy()
    ends = np.searchsorted(own, np.arange(CLASSES + 1))
    if gradient is not None:
        classes[row, own] -= 1
        gradient["classes"] += hidden.T @ classes
        gradient["class_bias"] += classes.sum(axis=0)
        back = classes @ weights["classes"].T
    for k in np.flatnonzero(np.diff(ends)):
        part = slice(ends[k], ends[k + 1])
        members = _softmax(hidden[part] @ weights["members"][k] + weights["member_bias"][k])
        at = np.arange(len(members)), member[part]
        chance[part] *= members[at]
        if gradient is not None:
            members[at] -= 1
            gradient["members"][k] += hidden[part].T @ members
            gradient["member_bias"][k] += members.sum(axis=0)
            back[part] += members @ weights["members"][k].T
    if gradient is not None:
        back *= 1 - hidden * hidden
        for side in context.T:
            by = np.argsort(side, kind="stable")
            first = np.flatnonzero(np.diff(side[by].astype(int), prepend=-1))
            gradient["context"][side[by][first]] += np.add.reduceat(back[by], first)
    scores = np.empty(len(ids))
    scores[order] = np.log(np.maximum(chance, 1e-30))
    return scores


class Trainer:
    """Stochastic gradient descent with a rate of its own for every weight."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.squares = {k: np.full(x.shape, 1e-6, np.float32) for k, x in weights.items()}
        self.seen = 0

    def learn(self, context: np.ndarray, ids: np.ndarray) -> None:
        for k in range(0, len(ids), MINIBATCH):
            gradient = {name: np.zeros_like(x) for name, x in self.weights.items()}
            part = slice(k, k + MINIBATCH)
            predict(self.weights, context[part], ids[part], gradient)
            count = len(ids[part])
            self.seen += count
            for name, x in gradient.items():
                x /= count
                self.squares[name] += x * x
                self.weights[name] -= RATE * x / np.sqrt(self.squares[name])


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): the hash and the occurrences of every word of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=8 << 20):
            words, counts = np.unique(word_hashes(*text_buffer(block.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long")
    return reliable_checkpoint(counts.groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (sorted) and ids of the words with an id of their own, the most frequent; ties by hash.

    The third array holds the occurrences of all other words by the id they share.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - RARE).collect()
    known = np.array([x["word"] for x in top], np.int64).view(np.uint64)
    shared = np.zeros(RARE, np.int64)
    for key, n in counts.groupBy(F.col("word").bitwiseAND(RARE - 1)).agg(F.sum("n")).collect():
        shared[key] = n
    np.subtract.at(shared, (known % np.uint64(RARE)).astype(np.int64), np.array([x["n"] for x in top], np.int64))
    order = np.argsort(known)
    return known[order], order, shared


def train_masked_model(documents: DataFrame, rounds: int = 2) -> MaskedModel:
    """A model learned from every document once.

    Each round trains on its own share of the documents, dealt by a hash of the text, and starts
    from the average of the round before. Without any word the initial weights remain.
    """
    counts = count_words(documents)
    known, ids, shared = frequent_words(counts)
    weights = initial_weights()
    context = documents.sparkSession.sparkContext
    for number in range(rounds):
        start = context.broadcast((known, ids, _flat(weights)))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, ids, flat = start.value
            trainer = Trainer(_shaped(flat))
            for block in text_blocks(batches):
                words, before = word_hashes(*text_buffer(block.column("text")))
                found = word_ids(words, known, ids)
                trainer.learn(windows(found, before), found)
            if trainer.seen:
                slices = [x.tobytes() for x in np.array_split(_flat(trainer.weights), SLICES)]
                columns = [pa.array(range(SLICES), pa.int32()), pa.array([trainer.seen] * SLICES), pa.array(slices)]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "seen", "weights"])

        def average(table: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(x.as_buffer(), np.float32).astype(float) * seen
                for x, seen in zip(table["weights"], table["seen"].to_pylist())
            )
            mean = (total / sum(table["seen"].to_pylist())).astype(np.float32)
            return pa.table([table["slice"][:1], table["seen"][:1], pa.array([mean.tobytes()])], table.column_names)

        columns = "slice int, seen long, weights binary"
        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        found = share.mapInArrow(train, columns).groupBy("slice").applyInArrow(average, columns).collect()
        if found:
            found.sort(key=lambda x: x["slice"])
            weights = _shaped(np.frombuffer(b"".join(x["weights"] for x in found), np.float32))
    return MaskedModel(known, ids, weights, shared, counts)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of every row of ``documents``.

    log_likelihood sums log P(word | both sides) over all words of the whole text. A word that
    shares its id has the id's probability times its own share of the id's occurrences, to which
    one is added for all words that the model has never seen. A null or empty text has 0 words, a
    sum of 0 and a null mean. Other columns are ignored.
    """
    start = documents.sparkSession.sparkContext.broadcast(model[:4])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, weights, shared = start.value
        among = np.concatenate([np.zeros(VOCABULARY - RARE), -np.log(shared + 1.0)])
        for block in text_blocks(batches):
            words, before = word_hashes(*text_buffer(block.column("text")))
            found = word_ids(words, known, ids)
            context = windows(found, before)
            cuts = range(0, len(found), MINIBATCH)
            parts = [predict(weights, context[k : k + MINIBATCH], found[k : k + MINIBATCH]) for k in cuts]
            sums = np.concatenate([[0.0], np.cumsum(np.concatenate([np.zeros(0), *parts]) + among[found])])
            others = found >= VOCABULARY - RARE
            ends = np.concatenate([[0], np.cumsum(others)])[before].astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(words[others].view(np.int64)))
            values = [block.column("doc_id"), pa.array(np.diff(before)), pa.array(np.diff(sums[before])), rest]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_words", "by_id", "others"])

    columns = "doc_id long, n_words long, by_id double, others array<long>"
    scored = documents.select("doc_id", "text").mapInArrow(score, columns)
    # Stored, because both uses below must see the same row numbers.
    scored = reliable_checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
    repeated = model.counts.where("n > 1")  # the logarithm of one occurrence adds nothing
    found = scored.select("row", F.explode("others").alias("word")).join(repeated, "word")
    shares = found.groupBy("row").agg(F.sum(F.log("n")).alias("among"))
    total = F.col("by_id") + F.coalesce("among", F.lit(0.0))
    scored = scored.drop("others").join(shares, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return scored.withColumn("mean_log_likelihood", mean)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model trained on them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(documents, train_masked_model(documents))
