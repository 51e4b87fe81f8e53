"""Packing documents into training sequences of equal cost and without padding.

A task encodes its documents block by block and packs each block by itself, so no text is
shuffled. Attention within a document costs its length squared, so sequences of equal length
differ in cost; documents go, longest first, to the sequence that has cost least so far.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import text_blocks
from tripflow.llm.token_files import ENCODING_BYTES, piece_encoder

SEQUENCE_TOKENS = 1024
MODEL_WIDTH = 4096

PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def attention_cost(tokens: int, width: int = MODEL_WIDTH) -> float:
    """Work of a model of this width on a stretch of text, in units of its linear work on one token."""
    return tokens + tokens * tokens / (6 * width)


def sequence_rooms(tokens: int, size: int) -> list[int]:
    """Lengths of sequences that hold ``tokens`` exactly: full ones, then powers of two for the rest."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token of every document.

    Whole sequences are cut off long documents first. What remains goes, longest first, to the
    sequence of lowest cost that can hold it. If none can, the roomiest sequence is filled and
    the rest of the document waits for its turn. Sequences are filled exactly.
    """
    whole = lengths // size
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * size
    full = np.stack([document, start, np.full(len(document), size), np.arange(len(document)), np.zeros_like(document)], axis=1)
    rest = lengths - whole * size
    room = np.array(sequence_rooms(int(rest.sum()), size), np.int64)
    used, cost = np.zeros_like(room), np.zeros(len(room))
    waiting = [(-int(rest[k]), int(k), int(whole[k]) * size) for k in np.flatnonzero(rest)]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        length, owner, begin = heapq.heappop(waiting)
        length = -length
        fits = room >= length
        if fits.any():
            to = int(np.where(fits, cost, np.inf).argmin())
        else:
            to = int(room.argmax())
            heapq.heappush(waiting, (int(room[to]) - length, owner, begin + int(room[to])))
            length = int(room[to])
        placed.append((owner, begin, length, len(full) + to, int(used[to])))
        room[to] -= length
        used[to] += length
        cost[to] += attention_cost(length)
    return np.concatenate([full, np.array(placed, np.int64).reshape(-1, 5)])


def pack_documents(
    documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): the pieces of all documents.

    Every whole text is encoded and ends with ``end_id``; a null or empty text is that id alone.
    start counts the document's ids before the piece and offset the sequence's. Every id lies in
    one piece, and sequences have no gaps. They hold ``size`` ids; what a block of texts leaves
    over fills shorter ones with a power of two each, which need no padding either. Null and
    repeated doc_ids are packed like others, an empty table has no pieces, and other columns
    are ignored.

    sequence_id combines the task's number with a count, so a repeated task gives the same ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = piece_encoder(definition.value), TaskContext.get().partitionId() << 33
        for block in text_blocks(batches, limit=ENCODING_BYTES):
            found, counts = encoder.encode(block.column("text"))
            ids = np.insert(found, np.cumsum(counts), end_id).astype("<u4")
            tokens = counts + 1
            document, start, length, sequence, offset = pack_lengths(tokens, size).T
            begin = (np.cumsum(tokens) - tokens)[document] + start
            pieces = [ids[a:b].tobytes() for a, b in zip(begin, begin + length)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()).take(pa.array(document)),
                    *(pa.array(x, pa.int64()) for x in (start, length)),
                    pa.array(pieces, pa.binary()),
                    *(pa.array(x, pa.int64()) for x in (tokens[document], next_id + sequence, offset)),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            next_id += int(sequence.max()) + 1

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_COLUMNS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer).select(
        *["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset"],
    )
