"""Token ids in compressed byte planes, with an index of chunks.

A chunk holds whole documents. Its ids are cut into blocks of ``BLOCK_IDS``; each block is
transposed so that all lowest bytes come first, then all second bytes, and so on. The high
planes are almost constant and vanish under zstandard. The index columns of a chunk (part,
start, doc_ids, lengths) let a reader fetch any document or range of ids without the rest.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.pieces import distinct_pieces, gather, piece_offsets
from tripflow.llm.text import text_blocks, text_buffer
from tripflow.sources.storage import fresh_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
ENCODING_BYTES = 4 << 20
KNOWN_PIECES = 600_000

CHUNK_COLUMNS = (
    "part long, chunk long, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "planes array<binary>"
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for every block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[k : k + BLOCK_IDS] for k in range(0, len(ids), BLOCK_IDS))
    return [
        pack(plane.tobytes()) for x in blocks for plane in x.astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [np.zeros(0, "<u4")]
    for k in range(0, len(planes), 4):
        rows = np.stack([np.frombuffer(unpack(x), np.uint8) for x in planes[k : k + 4]])
        parts.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(parts)


class PieceEncoder:
    """Encodes blocks of texts with a tokenizer, asking it once for each distinct piece.

    A byte-level BPE tokenizer merges only within pieces, so the ids of a text are those of its
    pieces in order. At most ``KNOWN_PIECES`` pieces are remembered between blocks.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        if len(self.known) + len(pieces) > KNOWN_PIECES:
            self.forget()
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.pool = np.concatenate([self.pool, np.array(found.ids, np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and the number of ids of each text."""
        data, offsets = text_buffer(texts)
        starts, before = piece_offsets(data, offsets)
        if len(starts) == 1:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        index, pieces = distinct_pieces(data, starts)
        pieces = pieces.to_pylist()
        new = [x for x in pieces if x not in self.known]
        if new:
            self.learn(new)
            if len(new) < len(pieces) and not all(x in self.known for x in pieces):
                self.learn([x for x in pieces if x not in self.known])
        rows = np.fromiter((self.known[x] for x in pieces), np.int64, len(pieces))[index]
        lengths = (self.bounds[1:] - self.bounds[:-1])[rows]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.pool, self.bounds[rows], lengths), np.diff(total[before])


@functools.cache
def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder for each Python process, so that later tasks find its pieces known."""
    return PieceEncoder(definition)


def _chunk(part: int, number: int, start: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
    ids = np.concatenate(ids)
    values = [[part], [number], [start], [len(ids)], [docs], [lengths], [to_planes(ids)]]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
    names = ["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)


def write_token_ids(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of doc_id.

    Each document ends with ``end_id``; a null or empty text is that id alone. Text that spells
    a special token is ordinary text. Null doc_ids come first, and rows that repeat a doc_id
    follow each other in order of their text. Other columns are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(definition.value), TaskContext.get().partitionId()
        number = start = 0
        docs, lengths, ids = [], [], []
        for block in text_blocks(batches, limit=ENCODING_BYTES):
            found, counts = encoder.encode(block.column("text"))
            ends = np.cumsum(counts)
            ids.append(np.insert(found, ends, end_id))
            docs += block.column("doc_id").to_pylist()
            lengths += (counts + 1).tolist()
            if sum(map(len, ids)) >= CHUNK_IDS:
                yield _chunk(part, number, start, docs, lengths, ids)
                number, start = number + 1, start + sum(lengths)
                docs, lengths, ids = [], [], []
        if docs:
            yield _chunk(part, number, start, docs, lengths, ids)

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select("doc_id", "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, CHUNK_COLUMNS)
        .write.parquet(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document.

    start is the number of ids of all documents before it; ids are little-endian unsigned
    32-bit integers, end id included.
    """
    chunks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written file
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                values = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"] + row["base"], pa.int64()),
                        pa.array(values, pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return chunks.join(bases, "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of all documents, read them back and give each document's place and checksum."""
    path = fresh_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return read_token_ids(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
