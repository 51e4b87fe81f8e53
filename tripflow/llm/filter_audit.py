"""How quality filters interact: what each removes, alone and after the others, in every order.

Documents stream in file by file. Four filters look at one text; the fifth removes a text that a
smaller doc_id has too, so a late file can overturn an earlier decision. A keyed state remembers
the smallest doc_id of every text, and counters take back what they said when a smaller one arrives.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.llm.text import prefix_codes, span_hashes, text_blocks, text_buffer, word_spans
from tripflow.sources.storage import fresh_folder

SHORT, REPETITIVE, CAPITALS, SIGNS, COPY = (1 << k for k in range(5))
FILTERS = "ABCDE"
LEAST_WORDS = 200
BUCKETS = 1024
BUCKETS_PER_PARTITION = 16
COMBINED_ROWS = 1_000_000

_SIGN_BYTES = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))

COUNTED = ["part", "mask", "good", "toxic"]
COPY_COLUMNS = "high long, low long, doc_id long, part string, mask int, good boolean, toxic boolean, n long"
CHANGE_COLUMNS = "part string, mask int, good boolean, toxic boolean, n long"


def text_failures(texts: pa.Array) -> np.ndarray:
    """For each text, the bits of the filters it fails by itself.

    SHORT: under 200 words. REPETITIVE: under half of its words are distinct. CAPITALS: over 3%
    of its characters are A-Z. SIGNS: it holds one of ``#$%&*|``. Words are runs of characters
    other than blanks and controls 9 to 13, case kept; a null text is empty.
    """
    data, offsets = text_buffer(texts)
    starts, ends, before = word_spans(data, offsets)
    words = np.diff(before)
    text = np.repeat(np.arange(len(words)), words)
    hashes = span_hashes(prefix_codes(data), starts, ends)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(words))

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(found)])[offsets])

    capitals = count((data >= ord("A")) & (data <= ord("Z")))
    return (
        SHORT * (words < LEAST_WORDS)
        + REPETITIVE * (100 * distinct < 50 * words)
        + CAPITALS * (100 * capitals > 3 * count((data & 0xC0) != 0x80))
        + SIGNS * (count(_SIGN_BYTES[data]) > 0)
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = block.column("text").cast(pa.large_binary()).fill_null(b"")
        digests = b"".join(hashlib.blake2b(x.as_buffer(), digest_size=16).digest() for x in texts)
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        columns = [block.column("doc_id"), block.column("part"), *(pa.array(x) for x in (high, low))]
        columns.append(pa.array(text_failures(block.column("text")), pa.int32()))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "high", "low", "mask"])


def _is_first(rows: pd.DataFrame) -> pd.Series:
    """Whether a row has the smallest doc_id of its text among these rows."""
    return rows["doc_id"] == rows.groupby(["high", "low"])["doc_id"].transform("min")


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a task with copies that it can settle itself counted together.

    A text that a third of all documents share thus leaves a task as a few rows.
    """

    def combine(waiting: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(waiting, ignore_index=True)
        copies = ~_is_first(rows)
        rows.loc[copies, "mask"] |= COPY
        rows.loc[copies, "doc_id"] = 0
        return rows.groupby(["high", "low", "doc_id", *COUNTED], as_index=False)["n"].sum()

    waiting, size = [], 0
    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= COMBINED_ROWS:
            yield combine(waiting)
            waiting, size = [], 0
    if size:
        yield combine(waiting)


def _load(state: GroupState) -> pd.DataFrame | None:
    return pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None


def _store(state: GroupState, rows: pd.DataFrame) -> None:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes from new rows of a bucket of texts, and the new smallest doc_ids.

    A known smallest doc_id that a new one undercuts is taken back and counted as a copy.
    """
    rows = pd.concat(frames, ignore_index=True).drop(columns="bucket")
    settled = rows["mask"] >= COPY
    fresh, known = rows[~settled], _load(state)
    both = fresh.assign(old=False)
    if known is not None:
        both = pd.concat([known.assign(old=True), both], ignore_index=True)
    first = _is_first(both)
    beaten = both[~first & both["old"]]
    changes = [
        rows[settled],
        both[first & ~both["old"]],
        both[~first].assign(mask=lambda x: x["mask"] | COPY),
        beaten.assign(n=-beaten["n"]),
    ]
    _store(state, both[first].groupby(["high", "low", "doc_id", *COUNTED], as_index=False)["n"].sum())
    counted = pd.concat(changes).groupby(COUNTED, as_index=False)["n"].sum()
    yield counted[counted["n"] != 0]


def filter_changes(documents: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Changes (part, mask, good, toxic, n) to the counters of a stream of documents.

    documents has doc_id, text and lang. part is lang, or '' where that is null; mask holds the
    bits of all filters that a document fails. good and toxic tell whether ``labels`` (doc_id,
    quality, toxic) has a 1 for it in any row. The sums of n are the counters. A null doc_id comes
    after all others. Rows that repeat a doc_id are documents of their own, and neither is a
    copy of the other. Other columns are ignored.

    Texts are known by 128-bit digests, whose state is kept in ``buckets``; one takes about 40
    bytes for each of its distinct texts. Their number must stay the same for a checkpoint.
    """
    last = F.lit(2**63 - 1)
    labelled = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    return (
        documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
        .mapInArrow(_judge, "doc_id long, part string, high long, low long, mask int")
        .join(labelled, "doc_id", "left")
        .select("high", "low", F.coalesce("doc_id", last).alias("doc_id"), "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"), F.lit(1).cast("long").alias("n"))
        .mapInPandas(_combined, COPY_COLUMNS)
        .withColumn("bucket", F.pmod("high", F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(_settle, CHANGE_COLUMNS, "texts binary", "append", GroupStateTimeout.NoTimeout)
    )


def start_filter_audit(
    documents: DataFrame,
    labels: DataFrame,
    path: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append counter changes to ``path``; by default until all files present are processed."""
    return (
        filter_changes(documents, labels, buckets)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def filter_interactions(changes: DataFrame) -> DataFrame:
    """What each filter removes in each order, from the changes that the stream stored.

    One row for each part, order of the filters (as letters) and step: kept, removed, redundant
    (failing documents that an earlier filter had removed), unique_fails (failing no other
    filter), good_lost, toxic_lost and shapley (removed by this filter, summed over all orders).
    """
    steps = [
        (order, step + 1, 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(x) for x in order[:step]))
        for order in map("".join, itertools.permutations(FILTERS))
        for step in range(len(order))
    ]
    steps = F.array(*(F.struct(*map(F.lit, x)) for x in steps))
    steps = steps.cast("array<struct<filter_order:string,step:int,own:int,earlier:int>>")
    counters = changes.groupBy(*COUNTED).agg(F.sum("n").alias("n")).select("*", F.explode(steps).alias("at"))
    fails = F.col("mask").bitwiseAND(F.col("at.own")) > 0
    gone = F.col("mask").bitwiseAND(F.col("at.earlier")) > 0
    n_orders = F.lit(len(list(itertools.permutations(FILTERS))))
    share = (n_orders / F.bit_count("mask")).cast("long")  # the orders in which this filter comes first among those failed

    def total(which, n="n"):
        return F.coalesce(F.sum(F.when(which, F.col(n) if isinstance(n, str) else n)), F.lit(0)).cast("long")

    return counters.groupBy("part", F.col("at.filter_order").alias("filter_order"), F.col("at.step").alias("step")).agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("at.own")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(fails, F.col("n") * share).alias("shapley"),
    )


def audited_filters(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Interactions of five filters over all documents, read as a stream of files."""
    place = fresh_folder(spark, "filter-audit")
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/documents.parquet").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    documents = reader.parquet(f"{folder}/{{documents}}.parquet")  # a stream reads a single file only by a pattern
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = start_filter_audit(documents, labels, f"{place}/changes", f"{place}/checkpoint", buckets)
    run.awaitTermination()
    return filter_interactions(spark.read.schema(CHANGE_COLUMNS).parquet(f"{place}/changes"))
