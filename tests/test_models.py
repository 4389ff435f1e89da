"""Model jobs: held-out accuracy and structural guarantees of their outputs."""

from __future__ import annotations

import random

import pytest
from rosewater.operators.topics import fit_topics, main_topics


def test_topics_part_texts_of_different_words(spark):
    # Made-up texts: each has words of one of two kinds only.
    rows = [([4 * (i % 2) + j for j in {i % 4, (i // 3) % 4, 3}], None) for i in range(300)]
    texts = spark.createDataFrame([(t, [1.0] * len(t)) for t, _ in rows], "terms array<int>, counts array<double>")
    of_term, weights = fit_topics(texts, 10, 2, seed=3)
    assert of_term.sum(axis=0) == pytest.approx([1, 1]) and not of_term[8:].any()
    assert {of_term[:4, t].sum().round(1) for t in (0, 1)} == {0.0, 1.0}
    assert {(r.topic, r.n) for r in main_topics(texts, weights).collect()} == {(0, 150), (1, 150)}
