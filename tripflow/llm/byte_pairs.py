"""Byte-level BPE by ranked merges over the distinct pieces of a block of texts.

All distinct pieces of a block are merged together, one array step for the next merge of every
piece, and their ids then return to the texts in order. Decoding joins the byte strings that the
ids stand for. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tripflow.llm.pieces import distinct_pieces, gather, piece_offsets
from tripflow.llm.text import text_blocks, text_buffer

NO_RANK = np.iinfo(np.int64).max
BLOCK_BYTES = 4 << 20


def read_ranks(path: str) -> list[tuple[bytes, int]]:
    """The byte strings of a rank file and their ranks, which are their ids."""
    with open(path, "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    return [(base64.b64decode(piece), int(rank)) for piece, rank in rows]


class RankedMerges:
    """Merges bytes by rank: of all neighbours in a piece, the pair with the lowest rank joins first."""

    def __init__(self, ranks: list[tuple[bytes, int]]):
        known = dict(ranks)
        self.bytes = np.array([known[bytes([k])] for k in range(256)], np.int64)
        self.whole = pa.array(list(known), pa.binary())
        self.whole_ids = np.fromiter(known.values(), np.int64)
        pairs = {
            known[piece[:k]] << 32 | known[piece[k:]]: rank
            for piece, rank in ranks
            for k in range(1, len(piece))
            if piece[:k] in known and piece[k:] in known
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each has."""
        whole = pc.index_in(pieces, self.whole)
        found = whole.is_valid().to_numpy(zero_copy_only=False)
        data, offsets = text_buffer(pieces)
        piece = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        done_ids = [self.whole_ids[whole.drop_null().to_numpy()]]
        done_pieces = [np.flatnonzero(found)]
        ids, piece = self.bytes[data[~found[piece]]], piece[~found[piece]]
        rank = np.full(len(ids), NO_RANK)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = least == NO_RANK
            done_ids.append(ids[over])
            done_pieces.append(piece[over])
            hits = np.flatnonzero((rank == least) & ~over)
            hits = hits[np.diff(piece[hits], prepend=-1) != 0]
            ids[hits] = rank[hits]
            kept = ~over
            kept[hits + 1] = False
            merged = (np.cumsum(kept) - 1)[hits]
            ids, piece, rank = ids[kept], piece[kept], rank[kept]
            for left in (merged, merged - 1):
                ends = (left < 0) | (left + 1 >= len(ids))
                left = left[~ends]
                joined = piece[left] == piece[left + 1]
                rank[left[joined]] = self._rank(ids[left[joined]], ids[left[joined] + 1])
                rank[left[~joined]] = NO_RANK
            if len(ids):
                rank[-1] = NO_RANK
        owners = np.concatenate(done_pieces)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(owners, minlength=len(pieces))


def slices(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends`` (the first is 0) into binary values."""
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


def encode_texts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) of every whole text; ids are little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Text that spells a special token is ordinary text. Rows
    with a null or repeated doc_id are encoded like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = RankedMerges(shared.value)
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            data, offsets = text_buffer(block.column("text"))
            starts, before = piece_offsets(data, offsets)
            ids, ends = np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
            if len(starts) > 1:
                index, pieces = distinct_pieces(data, starts)
                pool, lengths = merges.merge(pieces.cast(pa.binary()))
                ids = gather(pool, (np.cumsum(lengths) - lengths)[index], lengths[index])
                ends = np.concatenate([[0], np.cumsum(lengths[index])])[before]
            columns = [block.column("doc_id"), slices(ids.astype("<u4").view(np.uint8), 4 * ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for, one piece after another."""
    vocabulary = sorted(read_ranks(ranks_file), key=lambda x: x[1])
    lengths = np.zeros(vocabulary[-1][1] + 1, np.int64)
    lengths[[rank for _, rank in vocabulary]] = [len(piece) for piece, _ in vocabulary]
    pool = np.frombuffer(b"".join(piece for piece, _ in vocabulary), np.uint8)
    shared = encoded.sparkSession.sparkContext.broadcast((pool, np.cumsum(lengths) - lengths, lengths))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, starts, lengths = shared.value
        for block in text_blocks(batches, "ids", BLOCK_BYTES):
            data, ends = text_buffer(block.column("ids"))
            ids = data.view("<u4")
            after = np.concatenate([[0], np.cumsum(lengths[ids])])
            texts = slices(gather(pool, starts[ids], lengths[ids]), after[ends // 4])
            yield block.append_column("decoded", texts)

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; checksums of both results."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks_file)
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
