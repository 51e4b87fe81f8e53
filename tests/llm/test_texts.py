"""Text operators on small made-up rows, compared with plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tripflow.llm import byte_pairs, mixture, near_duplicates, passages, pseudo_likelihood, token_files, toxicity
from tripflow.llm.pieces import PATTERN
from tripflow.llm.suffix_arrays import suffix_array
from tripflow.llm.text import text_buffer, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill "

# Made-up texts: nulls, empties, blanks only, odd characters, copies, near copies, a long text.
TEXTS = [
    None, "", "  \n\t ", "word", "It's  the\n\n dog's 3 bowls... <|endoftext|> ", "naïve 漢字 😀 ٣x",
    PASSAGE * 2 + "alpha", PASSAGE * 2 + "alpha", "start " + PASSAGE + "end", "a" * 300,
    " ".join(f"w{k}" for k in range(200)), " ".join(f"w{k}" for k in range(195)), "x y " * 30_000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "en", None if k % 4 == 0 else f"s{k % 3}", "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_encoding_equals_the_tokenizer_and_round_trips(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=dict(byte_pairs.read_ranks(path)), special_tokens={})
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert byte_pairs.encode_texts(nothing, path).count() == 0


def test_token_files_return_what_was_encoded(spark, documents, nothing, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    token_files.write_token_ids(documents, f"{scratch}/ids", path)
    at = 0
    for row in sorted(token_files.read_token_ids(spark, f"{scratch}/ids").collect()):
        expected = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, expected)
        at += len(expected)
    token_files.write_token_ids(nothing, f"{scratch}/none", path)
    assert token_files.read_token_ids(spark, f"{scratch}/none").count() == 0


def test_passages_equal_brute_force(documents, nothing):
    def finish(text, spans):
        return len(spans), hashlib.md5(passages.kept_bytes(text, spans)).hexdigest()

    found = {x.doc_id: x for x in passages.shared_passages(documents, finish, "n long, kept string").collect()}
    seen: set[bytes] = set()
    for doc_id, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        removed = np.zeros(len(data) + 1, np.int8)
        for k, x in enumerate(strings):
            if x in seen:
                removed[k : k + 50] = 1
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[removed[:-1] == 0])
        spans = int((np.diff(removed, prepend=0) == 1).sum())
        assert (found[doc_id].n, found[doc_id].kept) == (spans, hashlib.md5(kept).hexdigest())
    assert passages.remove_passages(nothing).count() == 0
    assert passages.remove_passages(documents).columns == documents.columns


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array_sorts_all_suffixes(letters):
    data = np.random.default_rng(letters).integers(0, letters, 300).astype(np.uint8)
    order = suffix_array(data, 50)
    heads = [data.tobytes()[k : k + 50].ljust(50, b"\0") for k in order]
    assert sorted(order) == list(range(300)) and heads == sorted(heads)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(documents, nothing, size):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1 if words else 0))}

    sets = [shingles(x) for x in TEXTS]
    expected = list(range(len(TEXTS)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                expected[b] = min(expected[b], expected[a])
    rows = sorted(near_duplicates.near_duplicate_groups(documents, size).collect())
    assert [(x.n_shingles, x.component_id, x.kept) for x in rows] == [
        (len(x), c, c == k) for k, (x, c) in enumerate(zip(sets, expected))
    ]
    assert near_duplicates.near_duplicate_groups(nothing, size).count() == 0


def test_near_duplicates_link_all_edited_copies_of_an_original(spark):
    # Made-up words; every copy replaces its own 20 of 400, so copies are nearer to the original than to each other.
    rng = np.random.default_rng(3)
    rows = [(0, " ".join(f"w{k}" for k in range(400)))]
    for copy in range(1, 601):
        words = [f"w{k}" for k in range(400)]
        for k in rng.choice(200, 17, replace=False) * 2:
            words[k] = f"c{copy}x{k}"
        rows.append((copy, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, 2).collect()
    assert {x.component_id for x in found} == {0}


def test_near_duplicate_candidates_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    # Made-up words: copies of one text, each edited so that hardly any two are similar enough.
    kept = []
    monkeypatch.setattr(near_duplicates, "reliable_checkpoint", lambda df: kept.append(df.checkpoint()) or kept[-1])
    rng, candidates = np.random.default_rng(5), []
    for copies in (300, 600):
        texts = [[f"w{k}" if rng.random() > 0.06 else f"x{rng.integers(1e9)}" for k in range(150)] for _ in range(copies)]
        table = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
        kept.clear()
        sets = [set(zip(x, x[1:])) for x in texts]
        least = list(range(copies))
        for a in range(copies):
            for b in range(a):
                if least[a] != least[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((least[a], least[b]))
                    least = [low if x == high else x for x in least]
        found = sorted(near_duplicates.near_duplicate_groups(table, 2).collect())
        assert [x.component_id for x in found] == least
        candidates.append(sum(df.count() for df in kept if "cell" in df.columns))
    assert candidates[1] < 2.5 * candidates[0]


def test_near_duplicates_are_found_among_documents_of_one_template(spark, monkeypatch):
    # Made-up words: 2,000 texts share a template, and each of the last 100 also has a near copy.
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rows = []
    for doc in range(2000):
        own = [f"d{doc}x{k}" for k in range(100)]
        rows.append((doc, " ".join([f"t{k}" for k in range(200)] + own)))
        if doc >= 1900:
            own[10:70:4] = [f"e{doc}x{k}" for k in range(15)]
            rows.append((doc + 10_000, " ".join([f"t{k}" for k in range(200)] + own)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, 2).collect()
    assert all(x.component_id == x.doc_id % 10_000 for x in found)


def test_mixture_meets_targets_and_repeats(documents, nothing):
    rows = mixture.mix_sources(documents).collect()
    assert sorted(rows, key=repr) == sorted(mixture.mix_sources(documents).collect(), key=repr)
    assert {x.doc_id: x["size"] for x in rows} == {k: len(WORD.findall(t or "")) for k, t in enumerate(TEXTS)}
    assert max(x.copies for x in rows) <= 2
    assert mixture.mix_sources(nothing).count() == 0


def test_budget_is_filled_exactly_where_a_sum_exists():
    lengths, counts = np.array([0, 3, 7, 100]), np.array([5, 4, 3, 2])
    for budget in (0, 1, 3, 13, 33, 110, 233, 400):
        taken = mixture.fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and lengths @ taken <= budget
    assert lengths @ mixture.fill_budget(lengths, counts, 113) == 113


def test_toxicity_separates_marked_words(spark, nothing):
    # Made-up labels: documents with the word "vile" are toxic.
    rows = [(k, f"some plain words {k % 7} " + ("vile vilest" if k % 3 == 0 else "kind"), int(k % 3 == 0)) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 200").drop("text"))
    scored = toxicity.score_toxicity(table, model).collect()
    assert all((x.toxicity >= toxicity.THRESHOLD) == bool(x.toxic) for x in scored if x.text)
    empty = toxicity.train_toxicity(nothing, table.drop("text"))
    assert {x.toxicity for x in toxicity.score_toxicity(table, empty).collect()} == {0.5}


def test_language_model_prefers_text_in_order(spark, nothing):
    # Made-up sentences with a fixed word order.
    rows = [(k, "one two three four five six seven eight nine ten " * 40) for k in range(200)]
    model = pseudo_likelihood.train_masked_model(spark.createDataFrame(rows, "doc_id long, text string"))
    probe = [(0, "two three four five six"), (1, "six three two five four"), (2, None)]
    scores = sorted(pseudo_likelihood.score_documents(spark.createDataFrame(probe, "doc_id long, text string"), model).collect())
    assert scores[0].log_likelihood > scores[1].log_likelihood
    assert (scores[2].n_words, scores[2].log_likelihood, scores[2].mean_log_likelihood) == (0, 0.0, None)
    assert pseudo_likelihood.score_documents(nothing, model).count() == 0


def test_pieces_follow_the_pattern(documents):
    import pyarrow as pa

    from tripflow.llm.pieces import piece_offsets
    from tripflow.llm.text import text_buffer

    data, offsets = text_buffer(pa.array(TEXTS, pa.string()))
    starts, _ = piece_offsets(data, offsets)
    pieces = [data.tobytes()[a:b].decode() for a, b in zip(starts, starts[1:])]
    assert pieces == [x for text in TEXTS for x in regex.findall(PATTERN, text or "")]


def test_shares_of_lengths_do_not_depend_on_the_number_of_documents():
    lengths = np.array([100, 1000, 5000])
    for documents in (20_000, 20_000_000):
        counts = np.full(3, documents)
        budget = int(lengths @ counts) // 2
        taken = mixture.fill_budget(lengths, counts, budget)
        assert int(lengths @ taken) == budget
        assert np.allclose(taken / counts, 0.5, atol=0.01)


def test_passages_are_found_whatever_the_ids(spark):
    # Made-up texts with one passage under ids near the limits of a long.
    ids = [-(2**63), -5, 3, 4_000_000_000, 2**63 - 1]
    rows = [(doc_id, f"{k} own words {PASSAGE}") for k, doc_id in enumerate(ids)]
    found = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id for x in found if PASSAGE in x.text} == {ids[0]}


def test_language_model_tells_all_words_apart(spark):
    # Made-up words: "common" ones fill the ids of frequent words, the others share ids and occur 1 to 5 times.
    known = pseudo_likelihood.VOCABULARY - pseudo_likelihood.RARE
    counts = {f"common{k}": 9 for k in range(known)} | {f"seldom{k}": k % 5 + 1 for k in range(600)}
    rows = [(k, " ".join([word] * n)) for k, (word, n) in enumerate(counts.items())]
    model = pseudo_likelihood.train_masked_model(spark.createDataFrame(rows, "doc_id long, text string"))
    words = [*(x for x in counts if x.startswith("seldom")), *(f"unseen{k}" for k in range(100))]
    scored = pseudo_likelihood.score_documents(spark.createDataFrame(enumerate(words), "doc_id long, text string"), model)
    by_id: dict[int, list] = {}
    for x in scored.collect():
        hashes, _ = word_hashes(*text_buffer(pa.array([words[x.doc_id]])))
        by_id.setdefault(int(hashes[0] % pseudo_likelihood.RARE), []).append((x.log_likelihood, counts.get(words[x.doc_id], 1)))
    assert sum(len(same) for same in by_id.values()) == 700
    for same in by_id.values():
        for score, n in same:
            assert score - same[0][0] == pytest.approx(np.log(n / same[0][1]), abs=1e-5)
