"""Removal of passages that an earlier document has, matched byte for byte.

Every string of ``length`` bytes is filed under its smallest 16-byte gram, so equal strings meet
under one gram wherever they stand. Documents first ask which of their grams occur elsewhere.
Only stretches of text under such grams are compared, by suffix arrays of the distinct stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.llm.pieces import gather
from tripflow.llm.suffix_arrays import repeated_strings
from tripflow.llm.text import prefix_codes, span_hashes, text_blocks, text_buffer

LENGTH = 50
GRAM = 16
SORTED_BYTES = 1 << 19
PACKED = "bucket int, docs binary, keys binary, starts binary, counts binary, texts binary"


def gram_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ``length``-byte strings within the texts, in runs that share their smallest gram.

    Gives each run's first start, its number of strings, the gram's hash and the text's index.
    """
    n = len(data) - GRAM + 1
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    if not strings.any():
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    at = np.arange(n)
    least, span, width = span_hashes(prefix_codes(data), at, at + GRAM), 1, length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    head = np.concatenate([[True], least[1:] != least[:-1], [True]])
    texts = np.flatnonzero(strings)
    first, last = offsets[texts], offsets[texts] + strings[texts]
    head[first] = head[last] = True
    inside = np.zeros(len(head), np.int8)
    inside[first] += 1
    inside[last[last < len(head)]] -= 1
    starts = np.flatnonzero(head)
    counts = np.diff(starts, append=len(least))
    kept = np.cumsum(inside[starts]) > 0
    starts, counts = starts[kept], counts[kept]
    return starts, counts, least[starts], np.searchsorted(offsets, starts, "right") - 1


def _pack(array: np.ndarray) -> bytes:
    """Numbers as compressed byte planes; their constant high bytes take no room."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack(values: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = (np.frombuffer(zstandard.decompress(x), np.uint8).reshape(size, -1).T for x in values)
    parts = [np.ascontiguousarray(x).view(kind).ravel() for x in planes]
    return np.concatenate([np.zeros(0, kind), *parts])


def _rows(buckets: np.ndarray, docs, keys, starts=None, counts=None, data=None) -> Iterator[tuple]:
    """One packed row for each bucket; ``data`` is the buffer that starts and counts refer to."""
    order = np.argsort(buckets, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if len(order) else []:
        row = [int(buckets[part[0]]), _pack(docs[part]), _pack(keys[part]), None, None, None]
        if starts is not None:
            row[3], row[4] = _pack(starts[part]), _pack(counts[part])
        if data is not None:
            where, spans = data[0][part], counts[part] + data[2] - 1
            row[5] = zstandard.compress(gather(data[1], where, spans).tobytes(), 1)
        yield tuple(row)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] + [pa.binary()] * 5
    columns = [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 6, kinds)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "keys", "starts", "counts", "texts"])


def _mixed(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


def _runs(starts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of every run of successive starts with one owner."""
    breaks = (np.diff(starts) != 1) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(np.concatenate([[len(starts) > 0], breaks])) if len(starts) else starts
    return first, np.diff(first, append=len(starts))


def shared_passages(
    documents: DataFrame,
    finish: Callable[[bytes, np.ndarray], tuple],
    columns: str,
    length: int = LENGTH,
) -> DataFrame:
    """doc_id and ``finish(text, spans)`` of all documents; spans has the byte ranges to remove.

    ``text`` is UTF-8 and ``spans`` holds rows of (start, end), ascending and apart. ``finish``
    runs where the spans are found, so no second Python process handles the texts; ``columns``
    declares what it returns. A byte is in a span if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller doc_id. Strings never cross documents and are judged on the texts
    as given. A null text is empty. Rows with a null doc_id take no part and have no spans; rows
    that repeat a doc_id are distinct texts of one document. Other columns are ignored.

    Within a block of texts, equal stretches are settled at once and only one is sent on, so a
    passage that a third of all documents share costs its task one stretch per block.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = to_arrow_schema(StructType.fromDDL(f"doc_id long, {columns}"))
    # The low 31 bits of an id times a 32-bit number fit into 64 bits.
    low_bits = F.pmod("doc_id", F.lit(1 << 31))
    dealt = F.coalesce(F.pmod(low_bits * F.lit(0x9E3779B1), F.lit(buckets)), F.lit(0)).cast("int")

    def owner_bucket(docs: np.ndarray) -> np.ndarray:
        return (docs % (1 << 31)) * 0x9E3779B1 % buckets

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            block = block.filter(block.column("doc_id").is_valid())
            data, offsets = text_buffer(block.column("text"))
            _, _, keys, text = gram_runs(data, offsets, length)
            docs = block.column("doc_id").to_numpy()[text]
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])])[: len(keys)])
            keys, docs = keys[new], docs[new]
            head = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            group = np.cumsum(head) - 1
            several = np.bincount(group, minlength=1)[group] > 1 if len(keys) else head
            marked = np.where(several, np.int64(-1), docs)  # -1: more than one document here
            rows = [*_rows(_mixed(keys[head], buckets), marked[head], keys[head])]
            known = _rows(owner_bucket(docs[several]), docs[several], keys[several])
            rows += [(*x[:3], b"known", None, None) for x in known]
            yield _batch(rows)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(x["bucket"], x["docs"], x["keys"], None, None, None) for x in rows if x["starts"]]
        asked = [x for x in rows if not x["starts"]]
        docs = _unpack([x["docs"] for x in asked], np.int64)
        keys = _unpack([x["keys"] for x in asked], np.uint64)
        order = np.argsort(keys, kind="stable")
        docs, keys = docs[order], keys[order]
        if len(keys):
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(first, append=len(keys))
            shared = np.repeat((sizes > 1) | (docs[first] == -1), sizes)
            # Documents of a block that had several already know; the others are told here.
            told = shared & (docs != -1)
            out += _rows(owner_bucket(docs[told]), docs[told], keys[told])
        return pa.Table.from_batches([_batch(out)])

    def stretch(texts: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _unpack(answers["docs"].to_pylist(), np.int64)
        keys = _unpack(answers["keys"].to_pylist(), np.uint64)
        known = np.unique(keys)
        rows = []
        batches = texts.filter(texts["doc_id"].is_valid()).to_batches() if len(docs) else []
        for block in text_blocks(iter(batches)):
            data, offsets = text_buffer(block.column("text"))
            runs = gram_runs(data, offsets, length)
            hit = known[np.minimum(np.searchsorted(known, runs[2]), len(known) - 1)] == runs[2]
            where, counts, found, text = (x[hit] for x in runs)
            owners = block.column("doc_id").to_numpy()[text]
            same = span_hashes(prefix_codes(data), where, where + counts + length - 1)
            order = np.lexsort((owners, same))
            where, found, text, owners, counts, same = (x[order] for x in (where, found, text, owners, counts, same))
            head = np.concatenate([[True], same[1:] != same[:-1]])[: len(same)]
            leader = owners[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
            later = owners > leader
            inside = where - offsets[text]
            one = ~later
            rows += _rows(_mixed(found[one], buckets), owners[one], found[one], inside[one], counts[one], (where[one], data, length))
            rows += _rows(owner_bucket(owners[later]), owners[later], found[later], inside[later], counts[later])
        return pa.Table.from_batches([_batch(rows)])

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(x["bucket"], x["docs"], x["keys"], x["starts"], x["counts"], None) for x in rows if x["texts"] is None]
        sent = [x for x in rows if x["texts"] is not None]
        docs, keys, starts, counts = (
            _unpack([x[name] for x in sent], kind)
            for name, kind in (("docs", np.int64), ("keys", np.uint64), ("starts", np.int64), ("counts", np.int64))
        )
        data = np.frombuffer(b"".join(zstandard.decompress(x["texts"]) for x in sent), np.uint8)
        sizes = counts + length - 1
        where = np.cumsum(sizes) - sizes
        found = [compare(data, where[part], keys[part], docs[part], starts[part], counts[part]) for part in portions(keys, sizes)]
        if found:
            docs, starts, counts = (np.concatenate(x) for x in zip(*found))
            out += _rows(owner_bucket(docs), docs, np.zeros(len(docs), np.uint8), starts, counts)
        return pa.Table.from_batches([_batch(out)])

    def portions(keys: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Stretches in groups of whole grams with about ``SORTED_BYTES`` of text."""
        order = np.argsort(keys, kind="stable")
        if len(order):
            portion = (np.cumsum(sizes[order]) - 1) // SORTED_BYTES
            head = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
            portion = portion[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
            yield from np.split(order, np.flatnonzero(np.diff(portion)) + 1)

    def compare(data, where, keys, docs, starts, counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs (doc, start, count) of strings that a smaller document has, among some stretches."""
        sizes = counts + length - 1
        text = gather(data, where, sizes)
        at = np.cumsum(sizes) - sizes
        same = np.concatenate([span_hashes(prefix_codes(text), at, at + sizes)])
        order = np.lexsort((docs, same))
        head = np.concatenate([[True], same[order][1:] != same[order][:-1]])
        leader = np.empty(len(order), np.int64)
        leader[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        later = docs > docs[leader]
        # Of equal stretches only the smallest document's is sorted, and none that has its gram alone.
        lead = np.flatnonzero(~later)
        _, gram, sharing = np.unique(keys[lead], return_inverse=True, return_counts=True)
        lead = lead[sharing[gram] > 1]
        if not len(lead):
            return docs[later], starts[later], counts[later]
        text = gather(text, at[lead], sizes[lead])
        at = np.cumsum(sizes[lead]) - sizes[lead]
        owner = np.repeat(np.arange(len(lead)), counts[lead])
        step = np.arange(len(owner)) - np.repeat(np.cumsum(counts[lead]) - counts[lead], counts[lead])
        position = at[owner] + step
        place, string = repeated_strings(text, position, length)
        of = np.empty(len(text), np.int64)
        of[position] = np.arange(len(position))
        index = of[place]
        whose = docs[lead][owner[index]]
        first = np.flatnonzero(np.diff(string, prepend=-1))
        least = np.repeat(np.minimum.reduceat(whose, first), np.diff(first, append=len(string)))
        removed = np.sort(index[least < whose])
        begins = starts[lead][owner[removed]] + step[removed]
        head, spans = _runs(begins, owner[removed])
        return (
            np.concatenate([docs[later], docs[lead][owner[removed]][head]]),
            np.concatenate([starts[later], begins[head]]),
            np.concatenate([counts[later], spans]),
        )

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs = _unpack(found["docs"].to_pylist(), np.int64)
        starts = _unpack(found["starts"].to_pylist(), np.int64)
        ends = starts + _unpack(found["counts"].to_pylist(), np.int64) + length - 1
        order = np.lexsort((starts, docs))
        docs, starts, ends = docs[order], starts[order], ends[order]
        ids = texts["doc_id"].to_pylist()
        spans = []
        for doc in ids:
            a, b = (0, 0) if doc is None else (np.searchsorted(docs, doc, side) for side in ("left", "right"))
            reach = np.maximum.accumulate(ends[a:b])
            first = np.flatnonzero(np.concatenate([[True], starts[a:b][1:] > reach[:-1]])[: b - a])
            last = np.append(first[1:], b - a) - 1 if b > a else first
            spans.append(np.stack([starts[a:b][first], reach[last]], axis=1))
        finished = [finish(text.as_buffer().to_pybytes(), x) for text, x in zip(texts["text"], spans)]
        values = [texts["doc_id"], *([pa.array(x) for x in zip(*finished)] or [pa.nulls(0)] * (len(schema) - 1))]
        return pa.table([x.cast(kind) for x, kind in zip(values, schema.types)], schema.names)

    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    dealt_texts = texts.withColumn("bucket", dealt).groupBy("bucket")
    answers = texts.mapInArrow(ask, PACKED).groupBy("bucket").applyInArrow(answer, PACKED)
    stretches = dealt_texts.cogroup(answers.groupBy("bucket")).applyInArrow(stretch, PACKED)
    found = stretches.groupBy("bucket").applyInArrow(settle, PACKED)
    return dealt_texts.cogroup(found.groupBy("bucket")).applyInArrow(cut, f"doc_id long, {columns}")


def kept_bytes(text: bytes, spans: np.ndarray) -> bytes:
    """``text`` without the bytes in ``spans``."""
    ends = spans.ravel().tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends[1::2]], [*ends[::2], len(text)]))


def remove_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``text`` cut by the spans of ``shared_passages``; other columns stay.

    Part of a character left by a cut is dropped too. A null text becomes empty, and rows
    with a null doc_id stay as they are. doc_id must not repeat.
    """

    def finish(text: bytes, spans: np.ndarray) -> tuple:
        return (kept_bytes(text, spans).decode("utf-8", "ignore"),)

    cut = shared_passages(documents.where("doc_id is not null"), finish, "text string", length)
    others = documents.drop("text").join(cut, "doc_id").select(documents.columns)
    return others.union(documents.where("doc_id is null"))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages of 50 bytes seen earlier are removed."""

    def finish(text: bytes, spans: np.ndarray) -> tuple:
        kept = kept_bytes(text, spans)
        return len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()

    return shared_passages(
        spark.read.parquet(f"{folder}/documents.parquet"),
        finish,
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
