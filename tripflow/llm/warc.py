"""Web pages as WARC files, and a fixity audit that compares two replicas by hash trees.

The audit hashes every record, then hashes ever wider ranges of file offsets up to one root per
archive. Replicas with equal roots are equal. Where roots differ, only the ranges below them
that differ are followed, down to the damaged records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.storage import reliable_checkpoint

RECORD_END = "\r\n\r\n"
FILE_RECORDS = 1000
LEAF_BITS = 14  # a lowest range spans 16 KiB of offsets
FAN_BITS = 8  # each wider range joins 256
ROOT_BITS = 38
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)


def write_warc(pages: DataFrame, path: str) -> None:
    """Store (page_id, url, html) as WARC resource records in files of ``FILE_RECORDS`` records.

    A null page_id, url or html is written as empty text. Line breaks in a url become blanks,
    since they would end its header. Other columns are not stored.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    html = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(RECORD_END),
        html,
    )
    pages.select(head).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gap = len(RECORD_END)
    for batch in batches:
        for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            data, at = memoryview(content.as_buffer()), 0
            archive, offsets, records = name.rsplit("/", 1)[-1], [], []
            while at < len(data):
                size = 1 << 12
                while (head := bytes(data[at : at + size]).find(RECORD_END.encode())) < 0 and at + size < len(data):
                    size *= 4
                length = _LENGTH.search(bytes(data[at : at + max(head, 0)]))
                if head < 0 or not length:
                    raise ValueError(f"{archive}: no WARC record at offset {at}")
                end = at + head + gap + int(length[1]) + gap
                offsets.append(at)
                records.append(bytes(data[at:end]))
                at = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([archive] * len(offsets), pa.string()), pa.array(offsets, pa.int64()), pa.array(records, pa.binary())],
                ["archive", "offset", "record"],
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, record) of every record in the WARC files of ``path``.

    archive is the file's name and record holds all its bytes. A file that doesn't parse raises
    an error that names the file and offset.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_records, "archive string, offset long, record binary")


def _tree(records: DataFrame) -> list[DataFrame]:
    """Hashes by (archive, place) of records first, then of ranges of 2**k offsets up to the root."""
    leaves = records.where("archive is not null and offset is not null").groupBy("archive", F.col("offset").alias("place"))
    hashes = F.array_sort(F.collect_list(F.sha2(F.coalesce("record", F.lit(b"")), 256)))
    levels = [reliable_checkpoint(leaves.agg(F.sha2(F.array_join(hashes, ""), 256).alias("hash")))]
    shift = LEAF_BITS
    while shift <= ROOT_BITS:
        ordered = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["place"], x["hash"])), ",")
        parent = F.shiftright("place", LEAF_BITS if len(levels) == 1 else FAN_BITS)
        levels.append(levels[-1].groupBy("archive", parent.alias("place")).agg(F.sha2(joined, 256).alias("hash")))
        shift += FAN_BITS
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    theirs = right.withColumnRenamed("hash", "other")
    return left.join(theirs, ["archive", "place"], "full").where("not (hash <=> other)")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, offset, damage) for every record in which two replicas differ.

    Both have (archive, offset, record). damage is 'changed', or 'missing' or 'added' as seen
    from the first replica. Equal replicas, empty ones included, give no rows. A null record is
    empty; rows without archive or offset can't be placed and are left out. Several records
    given for one place are compared together.
    """
    ours, theirs = _tree(first), _tree(second)
    open_ranges = reliable_checkpoint(_differing(ours[-1], theirs[-1]).select("archive", "place"))
    for level in range(len(ours) - 2, -1, -1):
        parent = F.shiftright("place", LEAF_BITS if level == 0 else FAN_BITS)
        below = [
            x[level].withColumn("parent", parent).join(
                open_ranges.withColumnRenamed("place", "parent"), ["archive", "parent"], "left_semi"
            )
            for x in (ours, theirs)
        ]
        found = _differing(below[0].drop("parent"), below[1].drop("parent"))
        open_ranges = reliable_checkpoint(found.select("archive", "place")) if level else None
    damage = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return found.select("archive", F.col("place").alias("offset"), damage.alias("damage"))
