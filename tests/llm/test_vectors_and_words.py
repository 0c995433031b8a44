"""Lexical search, whitening and word-level BPE against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flagwise.llm import impact_search, whitening, word_bpe

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plain_ranking(texts, items, k):
    """Scores every document for every item."""
    words = {doc: TERM.findall((text or "").translate(LOWER)) for doc, text in texts}
    n_docs, total = sum(map(bool, words.values())), sum(map(len, words.values()))
    holders = Counter(w for own in words.values() for w in set(own))
    ranked = []
    for item, text in items:
        scores = []
        for doc, own in words.items():
            if own:
                times, m = Counter(own), 75 + 25 * len(own) * n_docs // total
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * m))
                    for w in TERM.findall((text or "").translate(LOWER))
                )
                if score:
                    scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(impact_search, "HEAVY_TERMS", 2)


def test_search_finds_the_best_documents(spark, small_buckets):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Élan", "漢字", "É", "x9"]
    line = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    texts = [(i, line(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    texts += [(i, texts[7][1]) for i in range(300, 340)]
    texts += [(400, None), (401, ""), (402, "?! --"), (403, "W1\x00w2_w3" + " w5" * 5000)]
    items = [(i, line(12)) for i in range(9)] + [(20, None), (21, ""), (22, "unheard of"), (23, "w1 W1 w1 w59")]
    docs = spark.createDataFrame([(t, "x", d, 1.0) for d, t in texts], "text string, score string, doc_id long, length double").repartition(5)
    found = impact_search.top_documents(docs, spark.createDataFrame([*items, items[0]], "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(texts, items, 7)
    none = docs.limit(0)
    assert impact_search.top_documents(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert impact_search.top_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_a_null_id_comes_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one two"), (3, "one two"), (4, "six")], "doc_id long, text string")
    found = impact_search.top_documents(docs, spark.createDataFrame([("a", "one")], "item_id string, text string"))
    assert [(r.item_id, r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [("a", 1, 3), ("a", 2, 5), ("a", 3, None)]


def test_sums_of_products_are_exact():
    rng = np.random.default_rng(1)
    for top in (1, 40, 10**6, 10**11):
        rows = rng.integers(-top, top, size=(131, 5))
        rows[:, 2] = 7
        sums, products = whitening.sums_of_products(rows)
        exact = rows.astype(object)
        assert sums.tolist() == exact.sum(axis=0).tolist()
        assert products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(made)]
    odd = [None, [], [None, *[1.0] * 5], [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5]]
    rows += [rows[3], *((1000 + i, v, 0, "x") for i, v in enumerate(odd))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, whitened string")
    found = whitening.whiten(table.repartition(3), components=4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:401]])).astype(int)
    n, total = len(x), x.sum(axis=0)
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    deviation = {r[0]: int(((n * own - total) ** 2).sum()) for r, own in zip(rows, x)}
    assert all(int(r.deviation) == deviation[r.vec_id] for r in found)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 5):
        own = {r.vec_id: r.whitened for r in found if r.component == c}
        wanted = (x - total / n) @ axes[:, -c] / math.sqrt(values[-c])
        got = np.array([own[r[0]] for r in rows[:401]])
        assert np.allclose(got, wanted, atol=1e-8) or np.allclose(got, -wanted, atol=1e-8)
        assert all(r.explained == pytest.approx(values[-c] / values.sum()) for r in found if r.component == c)
    assert max(r.identity_error for r in found) < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 5")).count() == 0


def test_words_are_encoded_as_by_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = [
        None, "", " \n ", "Hello WORLD's  12ab\nẛx <|endoftext|>foo!!! ΑΣ \x1c a\x1cb İstanbul ñ ́á <|endoftext|", "a" * 3000, "ab" * 2000,
        *("".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 900), rng.randrange(0x4E00, 0xD7FF), rng.randrange(0xF900, 0x1F700)])) for _ in range(300)) for _ in range(30)),
        *("".join(rng.choices("aeinorst'. ", k=400)) for _ in range(30)),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, n_tokens int")
    for row in word_bpe.encode_documents(docs, path).collect():
        ids = library.encode([*texts, texts[3]][row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_bpe.encode_documents(docs.limit(0), path).count() == 0
