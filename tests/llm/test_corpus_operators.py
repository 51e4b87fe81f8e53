"""Packing, whitening and the filter audit on small made-up rows, compared with plain versions."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import filter_audit, packing
from tripflow.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten_embeddings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("lengths", [[1], [1024], [5000, 3], [700, 700, 700], [1] * 40, list(range(1, 400))])
def test_packing_places_every_token_once_without_padding(lengths):
    placed = packing.pack_lengths(np.array(lengths))
    covered = np.concatenate([[f"{d}:{k}" for k in range(s, s + n)] for d, s, n, _, _ in placed])
    assert sorted(covered) == sorted(f"{d}:{k}" for d, n in enumerate(lengths) for k in range(n))
    for sequence in np.unique(placed[:, 3]):
        rows = placed[placed[:, 3] == sequence]
        rows = rows[np.argsort(rows[:, 4])]
        assert rows[:, 4].tolist() == [0, *np.cumsum(rows[:, 2])[:-1]]
        size = rows[:, 2].sum()
        assert size <= 1024 and size & (size - 1) == 0


def test_packing_balances_cost():
    placed = packing.pack_lengths(np.array([512] * 8 + [64] * 64))
    costs = [sum(map(packing.attention_cost, placed[placed[:, 3] == s, 2].tolist())) for s in np.unique(placed[:, 3])]
    assert max(costs) - min(costs) < 20


def test_packed_pieces_join_to_the_encoded_documents(spark):
    # Made-up texts, with a null, an empty one, a repeated id and a column that clashes.
    texts = [None, "", "a <|endoftext|> b", "wörd " * 3000, "x y z", "x y z"]
    rows = [(None if k == 4 else min(k, 4), text, 7) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = packing.pack_documents(table, path).collect()
    for doc_id, text, _ in rows:
        own = sorted((x for x in pieces if x.doc_id == doc_id), key=lambda x: x.start)
        ids = np.concatenate([np.frombuffer(x.ids, "<u4") for x in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert {x.doc_tokens for x in own} == {len(ids)}
    assert packing.pack_documents(table.where("false"), path).count() == 0


def test_eigenvectors_of_a_near_singular_matrix():
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.standard_normal((7, 7)))[0]
    values = np.array([1e4, 1e4, 30, 2, 1e-3, 0, 0])
    found, axes = one_sided_jacobi(pivoted_cholesky(basis * values @ basis.T))
    assert np.allclose(found, values[:5], rtol=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-12)


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 50).tolist()
    vectors += [vectors[0]] * 200 + [[50.0] * 3]
    # Made-up faults: a missing vector and entries that are null or not finite.
    odd = [None, [None] * 5, [float("nan")] * 5, [float("inf")] * 5]
    rows = [(k, x, "clash") for k, x in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = sorted(whiten_embeddings(table, components=3).collect())
    assert len(found) == 3 * len(vectors)
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v + [0.0] * (5 - len(v))] for v in vectors])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    for row in found:
        apart = n * x[row.vec_id] - total
        assert row.n == n and row.deviation == int((apart * apart).sum())
        place = (apart / n) @ axes[:, row.component - 1] / np.sqrt(values[row.component - 1])
        assert abs(row.whitened) == pytest.approx(abs(place), abs=1e-8)
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    assert whiten_embeddings(table.where("false")).count() == 0
    assert whiten_embeddings(table.where("vec_id = 1")).count() == 0


def _failed(text: str | None, copy: bool) -> set[str]:
    words = WORD.findall(text or "")
    capitals = len(re.findall("[A-Z]", text or ""))
    return {
        letter
        for letter, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 3 * len(text or ""),
            "D": bool(re.search("[#$%&*|]", text or "")),
            "E": copy,
        }.items()
        if fails
    }


def test_filter_audit_takes_back_early_decisions(spark, scratch):
    # Made-up documents; later files bring smaller ids, so that early first copies become copies.
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, None, "", "é É A", "a a a #", long + " $", "A" * 9, long]
    rows = [(100 - k, texts[k * 5 % 8], ["en", None, "de"][k % 3], 1) for k in range(60)]
    rows += [(rows[0][0], rows[0][1], "en", 1), (None, long, "en", 1)]
    for k in range(0, len(rows), 16):
        part = spark.createDataFrame(rows[k : k + 16], "doc_id long, text string, lang string, mask int")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    labels = [(k, k % 2, int(k % 7 == 0)) for k in range(30, 101, 3)] + [(99, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good = {k for k, quality, _ in labels if quality}
    toxic = {k for k, _, bad in labels if bad}
    least = {}
    for doc_id, text, *_ in rows:
        least[text or ""] = min(least.get(text or "", 1e9), 1e9 if doc_id is None else doc_id)
    fails = [(lang or "", d, _failed(text, (1e9 if d is None else d) > least[text or ""])) for d, text, lang, _ in rows]
    removed_by = dict.fromkeys(itertools.product(["en", "de", ""], "ABCDE"), 0)
    expected = {}
    for part, order in itertools.product(["en", "de", ""], map("".join, itertools.permutations("ABCDE"))):
        docs = [(d, f) for p, d, f in fails if p == part]
        for step, own in enumerate(order):
            left = [(d, f) for d, f in docs if not f & set(order[:step])]
            gone = [d for d, f in left if own in f]
            removed_by[part, own] += len(gone)
            expected[part, order, step + 1] = (
                len(left) - len(gone),
                len(gone),
                sum(own in f for _, f in docs) - len(gone),
                sum(f == {own} for _, f in docs),
                sum(d in good for d in gone),
                sum(d in toxic for d in gone),
            )
    for files in (1, None):
        found = filter_audit.audited_filters(spark, scratch, files).collect()
        assert {tuple(x[:3]): tuple(x[3:9]) for x in found} == expected
        assert all(x.shapley == removed_by[x.part, x.filter_order[x.step - 1]] for x in found)


def test_filter_audit_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit.audited_filters(spark, scratch).count() == 0
