"""Near-duplicate documents by MinHash signatures in an LSH forest.

A forest is several sort orders of the same signatures. Documents that share the first hashes of
an order form a region, and those next to each other in it share the longest prefixes. These
neighbours are compared first, which joins most near copies. Then all documents outside a
region's largest group are compared with the whole region. A link counts only after the full
shingle sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.pieces import gather
from tripflow.llm.text import mix, shingle_hashes, text_blocks, text_buffer, word_hashes
from tripflow.sources.storage import reliable_checkpoint

SIMILARITY = 0.8
ORDERS = 32
DEPTH = 6  # hashes that a region shares; a pair at SIMILARITY shares some region in 99.99% of cases
DEEPER = 8  # further hashes that neighbours in a region are sorted by
FIRST = 8  # orders whose neighbours are compared before whole regions are
BLOCK = 8192  # documents, and
BLOCK_SHINGLES = 1 << 22  # shingles of a region in one task
SKETCH = ORDERS * DEPTH

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, SKETCH).astype(np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(1, 2**63, SKETCH).astype(np.uint64)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """A byte of the smallest of all shingle hashes under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        part = shingles[first : first + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8)


def _shingle_sets(block: pa.RecordBatch, words: int) -> list[np.ndarray]:
    hashes, before = word_hashes(*text_buffer(block.column("text")))
    return [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(before, before[1:])]


def _signer(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = _shingle_sets(block, words)
            columns = [
                block.column("doc_id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([minhashes(x).tobytes() if len(x) else None for x in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])

    return sign


def _shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition without those alone in their region.

    The first and last row stay, as their regions may go on in another partition.
    """
    last, follows = None, True
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        region = table["region"].to_numpy()
        same = region[1:] == region[:-1]
        kept = np.concatenate([[follows], same[:-1]])[: len(same)] | same
        yield from table.slice(0, len(same)).filter(pa.array(kept)).to_batches()
        last, follows = batch.slice(len(batch) - 1), bool(same[-1]) if len(same) else True
    if last is not None:
        yield last


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of successive documents of one region of the ``FIRST`` orders in a sorted partition."""
    region = ids = order = np.zeros(0, np.int64)
    for batch in batches:
        region = np.concatenate([region[-1:], batch.column("region").to_numpy()])
        ids = np.concatenate([ids[-1:], batch.column("doc_id").to_numpy()])
        order = np.concatenate([order[-1:], batch.column("order").to_numpy()])
        near = np.flatnonzero((region[1:] == region[:-1]) & (ids[1:] != ids[:-1]) & (order[1:] < FIRST))
        a, b = ids[near], ids[near + 1]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell of a sorted partition, for cells with several rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cuts = [0, *(np.flatnonzero(np.diff(table["cell"].to_numpy())) + 1).tolist()]
        yield from (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b - a > 1)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def _alike(cell: pa.Table, least_share: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each outlier of a cell with the rows at home there that agree with enough of its sketch.

    Rows of its own group are left out, and so are those that share a region of an earlier order.
    """
    sketch = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint8).reshape(-1, SKETCH)
    part, order = cell["part"].to_numpy(), cell["order"][0].as_py()
    home = np.flatnonzero(cell["home"].to_numpy(zero_copy_only=False))
    columns = np.ascontiguousarray(sketch[home].T)
    for row in np.flatnonzero(cell["outlier"].to_numpy(zero_copy_only=False)):
        equal = columns == sketch[row][:, None]
        near = (equal.sum(axis=0, dtype=np.uint16) >= least_share * SKETCH) & (part[home] != part[row])
        near = np.flatnonzero(near)
        met = equal[: order * DEPTH, near].reshape(order, DEPTH, len(near)).all(axis=1).any(axis=0)
        if not met.all():
            yield row, home[near[~met]]


def _candidates(least_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of sorted cells that are in some pair of ``_alike``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            chosen = np.zeros(len(cell), bool)
            for row, others in _alike(cell, least_share):
                chosen[row] = chosen[others] = True
            yield from cell.filter(pa.array(chosen)).to_batches()

    return choose


def _confirm(similarity: float, least_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the documents of sorted cells; none between those that others already connect."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell["shingles"]]
            sizes = np.array([len(x) for x in sets])
            pool, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
            ids = cell["doc_id"].to_numpy()
            group = np.unique(cell["part"].to_numpy(), return_inverse=True)[1]
            links = []
            for row, others in _alike(cell, least_share):
                small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
                others = others[(group[others] != group[row]) & (100 * small >= percent * large)]
                if not len(others):
                    continue
                shingles = gather(pool, starts[others], sizes[others])
                at = np.minimum(np.searchsorted(sets[row], shingles), sizes[row] - 1)
                both = np.add.reduceat((sets[row][at] == shingles).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                linked = others[100 * both >= percent * (sizes[others] + sizes[row] - both)]
                for other in linked[np.unique(group[linked], return_index=True)[1]]:
                    links.append((ids[row], ids[other]))
                    group[group == group[other]] = group[row]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return confirm


def _shingle_table(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [x.tobytes() for x in _shingle_sets(block, words)]
            columns = [block.column("doc_id"), pa.array([hashlib.md5(x).digest() for x in sets]), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "shingles"])

    return shingle


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Words are runs of bytes other than blanks and controls 9 to 13, with A-Z read as a-z. Two
    documents are linked when their sets of word shingles have a Jaccard similarity of at least
    ``similarity`` (in whole percent); a text with fewer words is one shingle. component_id is the
    smallest doc_id reachable by links and kept marks that document. Texts without words link
    with nothing. A null doc_id has a null component and is kept. Rows that repeat a doc_id are
    judged each by its own text. Other columns are ignored.

    Documents with equal sets are one node, so copies cost one row each. After neighbours are
    linked, a region of near copies is mostly one group. Only the documents outside it are still
    compared, each with the whole region. A region of over ``BLOCK`` documents is cut into
    blocks; its documents stay in one block each, and only the outliers visit all.
    """
    session = documents.sparkSession
    texts = documents.select("doc_id", "text")
    signed = reliable_checkpoint(
        texts.mapInArrow(
            _signer(shingle_words), "doc_id long, n_shingles long, digest binary, signature binary"
        )
    )
    nodes = reliable_checkpoint(
        signed.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("signature").alias("signature"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    least_share = similarity - 4 * (similarity * (1 - similarity) / SKETCH) ** 0.5  # four standard deviations

    def linked(cells: DataFrame) -> DataFrame:
        """Links (a, b) from cells (cell, order, doc_id, part, outlier, home)."""
        columns = "cell long, order int, doc_id long, part long, outlier boolean, home boolean, digest binary, signature binary"
        chosen = reliable_checkpoint(
            cells.join(nodes.select("doc_id", "digest", "signature"), "doc_id")
            .select("cell", "order", "doc_id", "part", "outlier", "home", "digest", "signature")
            .repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(_candidates(least_share), columns)
        )
        key = ["doc_id", "digest"]
        sets = (
            texts.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(_shingle_table(shingle_words), "doc_id long, digest binary, shingles binary")
            .dropDuplicates(key)
        )
        return reliable_checkpoint(
            chosen.join(sets, key)
            .repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(_confirm(similarity, least_share), "a long, b long")
        )

    start = F.col("order") * DEPTH + 1
    region = F.xxhash64("order", F.substring("signature", start, F.lit(DEPTH)))
    deeper = F.substring(F.concat("signature", "signature"), start + DEPTH, F.lit(DEEPER))
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    places = reliable_checkpoint(
        nodes.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
        .select("doc_id", "order", region.alias("region"), deeper.alias("deeper"))
        .repartitionByRange(parts, "region", "deeper", "doc_id")
        .sortWithinPartitions("region", "deeper", "doc_id")
        .select("doc_id", "order", "region")
        .mapInArrow(_shared_regions, "doc_id long, order int, region long")
    )
    pairs = places.mapInArrow(_neighbours, "a long, b long").distinct()
    yes = F.lit(True)
    near = linked(
        pairs.select(
            F.xxhash64("a", "b").alias("cell"),
            F.lit(0).alias("order"),
            F.explode(F.array(F.struct(F.col("a").alias("doc_id"), yes.alias("outlier")), F.struct(F.col("b").alias("doc_id"), F.lit(False).alias("outlier")))).alias("x"),
        ).select("cell", "order", "x.doc_id", F.col("x.doc_id").alias("part"), "x.outlier", yes.alias("home"))
    )
    joined = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    joined = nodes.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")).join(joined, "doc_id", "left")
    places = reliable_checkpoint(places.join(joined.withColumn("part", F.coalesce("part", "doc_id")), "doc_id"))
    regions = (
        places.groupBy("region", "part")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
        .groupBy("region")
        .agg(
            F.max_by("part", F.struct("members", "part")).alias("main"),
            F.max("members").alias("largest"),
            F.sum("members").alias("members"),
            F.sum("shingles").alias("shingles"),
        )
        .where("largest < members")
    )
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    visited = F.when(F.col("outlier"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block))
    cells = (
        places.join(regions.select("region", "main", blocks.alias("blocks")), "region")
        .withColumn("outlier", F.col("part") != F.col("main"))
        .select("*", block.alias("block"), F.explode(visited).alias("at"))
        .select(
            F.xxhash64("region", "at").alias("cell"),
            *["order", "doc_id", "part", "outlier"],
            (F.col("block") == F.col("at")).alias("home"),
        )
    )
    links = near.union(linked(cells))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    nodes = nodes.select("digest", "doc_id").join(groups, "doc_id", "left")
    nodes = nodes.select("digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(nodes, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on word pairs, at a similarity of 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
