"""Graph and similarity jobs against brute-force computations on small tables."""

from __future__ import annotations

import io
import re

import numpy as np
import pytest

from rosewater.operators.graph import connected_components, pagerank
from rosewater.plans.tables import reviews_now


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return reviews_now(spark, sf001).select("author_id", "product_id", "rating", "review_text").collect()


def _edges(rows):
    return {(r.author_id, r.product_id) for r in rows if r.author_id is not None and r.product_id is not None}


def test_pagerank_needs_few_rounds(spark):
    # Two chains of reviewers and products, along which ranks spread slowly, and a lone product.
    pairs = [(c * 100 + i, f"P{c}{i + k:02}") for c in (1, 2) for i in range(20) for k in (0, 1)]
    edges = spark.createDataFrame(pairs + [(1, "Q")], "author_id long, product_id string")
    products = edges.select("product_id").distinct().unionByName(spark.createDataFrame([("R",)], "product_id string"))
    authors, ranks = pagerank(edges, edges.select("author_id").distinct(), products, max_rounds=25)
    rank = {r[0]: (r["rank"], r["degree"]) for part in (authors, ranks) for r in part.collect()}
    assert sum(r for r, _ in rank.values()) == pytest.approx(1)
    flow = dict.fromkeys(rank, 0.15 / len(rank) + 0.85 * rank["R"][0] / len(rank))
    for a, p in pairs + [(1, "Q")]:
        flow[a] += 0.85 * rank[p][0] / rank[p][1]
        flow[p] += 0.85 * rank[a][0] / rank[a][1]
    assert {k: r for k, (r, _) in rank.items()} == pytest.approx(flow, abs=1e-9)


def test_unfinished_loop_is_an_error(spark):
    edges = spark.createDataFrame([(1, "P2"), (1, "P1"), (2, "P2"), (2, "P3")], "author_id long, product_id string")
    products = edges.select("product_id").distinct()
    with pytest.raises(RuntimeError):
        connected_components(edges, products, max_rounds=1)
