"""Embedding operators and the archive audit on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm.embedding_duplicates import embedding_groups
from tripflow.llm.top_k import top_k
from tripflow.llm.warc import audit_replicas, read_warc, write_warc


def test_top_k_equals_full_scores(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (400, 12))
    vectors[7] = vectors[9]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<long>")
    found = sorted(tuple(x) for x in top_k(table, table.where("vec_id % 50 = 0"), 5).collect())
    expected = []
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        expected += [(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)]
    assert found == expected
    assert top_k(table.where("false"), table, 5).count() == 0


def test_top_k_with_repeated_and_few_rows(spark):
    rows = [(1, [3, -1]), (1, [3, -1]), (2, [3, -1]), (3, [5]), (4, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = sorted(tuple(x) for x in top_k(table, table.where("vec_id in (1, 4)"), 3).collect())
    assert found == [
        *[(1, 1, 3, 15)] * 2,
        *[(1, 2, 2, 10)] * 2,
        *[(1, 3, 4, 0)] * 2,
        (4, 1, 1, 0),
        (4, 2, 1, 0),
        (4, 3, 2, 0),
    ]


def test_embedding_groups_equal_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = [x.tolist() for x in np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:3]])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    found = sorted(embedding_groups(table).collect())
    assert [x.n_links for x in found] == [*(links.sum(axis=1) - 1).tolist(), 0, 0, 0, 0]
    assert [x.component_id for x in found[:80]] == [*range(60), *range(20)]
    assert embedding_groups(table.where("false")).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark, scratch):
    # Made-up pages, one with text that looks like a record's end.
    rows = [(k, f"http://a.example/{k}", "<p>é</p>\r\n\r\nWARC/1.0" * (k % 5)) for k in range(50)] + [(None, None, None)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    records = read_warc(spark, f"{scratch}/warc")
    assert records.count() == 51
    changed = records.withColumn("record", records["record"].substr(2, 10**6)).where("offset = 0")
    copy = records.where("offset > 0").union(changed)
    found = audit_replicas(records, copy).collect()
    assert {(x.offset, x.damage) for x in found} == {(0, "changed")}
    assert audit_replicas(records, records.where("offset > 0")).collect()[0].damage == "missing"
    assert audit_replicas(records, records).count() == 0


@pytest.mark.parametrize("pivots", [48, 144])
def test_dense_groups_keep_their_links_with_more_pivots(spark, pivots):
    """All vectors lie close together, and links are the closest pairs among them."""
    rng = np.random.default_rng(4)
    noise = rng.standard_normal((1500, 64))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    center = np.zeros(64)
    center[0] = 1
    vectors = center + noise * np.sqrt(1 / 0.91 - 1)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embedding_groups(table, pivots=pivots).agg(F.sum("n_links")).first()[0]
    assert links > 200 and 0.9 * links <= found <= links


def test_a_single_vector_is_its_own_group(spark):
    table = spark.createDataFrame([(3, [1.0, 2.0]), (4, None)], "vec_id long, embedding array<double>")
    assert sorted(tuple(x) for x in embedding_groups(table).collect()) == [(3, 0, 3, True), (4, 0, 4, True)]
