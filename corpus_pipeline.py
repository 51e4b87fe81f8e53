"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_pairs import encode_texts
from tripflow.llm.mixture import mix_sources
from tripflow.llm.near_duplicates import near_duplicate_groups
from tripflow.llm.passages import remove_passages
from tripflow.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from tripflow.sources.storage import fresh_folder, reliable_checkpoint


def by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text, source, row) with a doc_id of its own for every row; row holds the other columns.

    Where doc_ids are missing or repeat, rows are numbered anew in the order of doc_id, null last,
    and text, so that stages still prefer the smallest. :func:`restored` gives the columns back.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select("doc_id", "text", "source", rest)
    faulty = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if not faulty.isEmpty():
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col("doc_id").asc_nulls_last(), F.col("text")]
        rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        rows = reliable_checkpoint(rows.withColumn("doc_id", F.monotonically_increasing_id()))
    return rows


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of :func:`by_row` with their first columns."""
    return rows.select("row.*", "text").select(*[F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold, each judged by its own text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    scored = score_toxicity(docs.select("text", rest), train_toxicity(docs, labels))
    return restored(scored.where(F.col("toxicity") < THRESHOLD), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, that of the smallest doc_id.

    Rows that repeat a doc_id are documents of their own.
    """
    rows = by_row(docs)
    dropped = near_duplicate_groups(rows).where(~F.col("kept")).select("doc_id")
    return restored(rows.join(dropped, "doc_id", "left_anti"), docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller doc_id has; n_chars follows the text.

    Rows that repeat a doc_id are documents of their own. A null text becomes empty.
    """
    return restored(remove_passages(by_row(docs)), docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks, rows without a doc_id included."""
    rows = by_row(docs)
    copies = mix_sources(rows).where("copies > 0").select("doc_id", "copies")
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return restored(rows.join(copies, "doc_id").withColumn("copy", repeats), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as token ids; one row for each row of ``docs``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("source mixture", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
