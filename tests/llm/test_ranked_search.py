"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from rosewater.llm import ranked_search


def _all_scores(docs: list[tuple], terms: set[bytes], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(ranked_search.terms_of(text))) for doc_id, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
    scores = []
    for doc_id, c in counts:
        m = 50 + 50 * c.total() * n_docs // n_all
        score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
        if score > 0:
            scores.append((-score, doc_id is None, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(scores)[:k]]


@pytest.mark.parametrize("block", [150, 1_000_000])
def test_ranks_equal_all_scores(spark, monkeypatch, block):
    # Made-up documents with frequent and rare words; a third of them are equal.
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "WIDTH", 3)
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5000)]
    docs = [(i, "the same TEXT w3 w5" if i % 3 == 0 else " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(600)]
    docs += [(None, "w7 w9"), (700, None), (701, "é w7")]
    items = [(1, "W3, w5 w5 text"), (2, "w1 w2 w7 w900 é"), (3, "nowhere"), (4, None), (1, "w9"), (None, "w2")]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        k=7,
    ).collect()
    for item in (1, 2, 3, 4, None):
        terms = {t for i, text in items if i == item for t in ranked_search.terms_of(text)}
        ranked = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item)
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r[1:] for r in ranked] == _all_scores(docs, terms, 7)


def test_items_are_searched_in_groups(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 20)
    docs = spark.createDataFrame([(i, f"word{i} and") for i in range(20)], "doc_id long, text string")
    items = docs.selectExpr("doc_id AS item_id", "text")
    found = ranked_search.best_documents(docs, items, k=1).collect()
    assert {r.item_id: r.doc_id for r in found} == {i: i for i in range(20)}
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_only_ascii_letters_are_folded():
    assert ranked_search.terms_of("A-b_C É9 K\n") == ["a".encode(), b"b", b"c", "É9".encode(), "K".encode()]
