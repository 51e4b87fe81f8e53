"""The corpus pipeline and its stages on made-up documents, with missing and repeated doc_ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy int, copies string, toxicity string, row int"


def words(topic: str, count: int = 120) -> str:
    return " ".join(f"{topic}{k}" for k in range(count))


# Made-up documents: (doc_id, text, source).
DOCUMENTS = [
    (1, words("a"), "s"),
    (2, words("a") + " end", "s"),
    (3, words("b"), None),
    (3, words("c"), "t"),
    (3, words("c"), "t"),
    (None, words("d"), "t"),
    (None, words("e") + " " + PASSAGE, "s"),
    (7, "start " + PASSAGE + " " + words("f"), "s"),
    (8, None, "s"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(d, t, "en", s, len(t or ""), 5, "x", "y", k) for k, (d, t, s) in enumerate(DOCUMENTS)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture()
def folder(spark, documents, scratch):
    """A folder with documents, and labels that mark made-up insults as toxic."""
    insults = [(100 + k, f"you vile awful rotten fool number {k}", "en", "s", 30, 5, "x", "y", 100) for k in range(40)]
    documents.union(spark.createDataFrame(insults, COLUMNS)).write.parquet(f"{scratch}/documents.parquet")
    labels = [(100 + k, 0, 1) for k in range(40)] + [(k, 1, 0) for k in (1, 2, 3, 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_toxicity_stage_keeps_clean_rows_whole(spark, documents, folder):
    everything = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, everything, folder)
    assert kept.columns == documents.columns
    assert sorted(kept.where("row < 8").collect(), key=repr) == sorted(documents.where("row < 8").collect(), key=repr)
    assert kept.where("row = 100").count() == 0


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, documents, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, folder)
    assert kept.columns == documents.columns
    rows = sorted(x.row for x in kept.collect())
    assert rows in ([0, 2, 3, 5, 6, 7, 8], [0, 2, 4, 5, 6, 7, 8])  # rows 3 and 4 are alike


def test_passage_stage_cuts_later_rows_only(spark, documents, folder):
    cut = corpus_pipeline.cut_passages(spark, documents, folder)
    assert cut.columns == documents.columns
    texts = {x.row: x.text for x in cut.collect()}
    assert len(texts) == len(DOCUMENTS)
    assert PASSAGE in texts[7] and PASSAGE[:50] not in texts[6]  # a missing doc_id comes after all others
    assert texts[0] == DOCUMENTS[0][1] and texts[2] == DOCUMENTS[2][1] and texts[8] == ""
    assert sorted(len(texts[k]) for k in (3, 4)) == [0, len(DOCUMENTS[3][1])]
    assert all(x.n_chars == len(x.text) for x in cut.collect())


def test_mixing_stage_takes_rows_up_to_twice(spark, documents, folder):
    mixed = corpus_pipeline.mix_to_weights(spark, documents, folder)
    assert mixed.columns == documents.columns
    counts = {x.row: x["count"] for x in mixed.groupBy("row").count().collect()}
    assert max(counts.values()) <= 2 and {5, 6} & set(counts)
    originals = {repr(x) for x in documents.collect()}
    assert all(repr(x) in originals for x in mixed.collect())


def test_stages_accept_an_empty_table(spark, documents, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), folder).count() == 0


def test_whole_pipeline_encodes_what_is_kept(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert "ids" in found.columns and found.count() > 0
