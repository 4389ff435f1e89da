"""Cheaper twins against a comparison of all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosewater.plans import twins
from rosewater.plans.catalogue import ingredients_of
from rosewater.plans.tables import catalogue


def _all_pairs(rows: list) -> list[tuple]:
    usable = [r for r in rows if r.secondary_category is not None and r.found and r.price_usd is not None and r.price_usd > 0]
    out = []
    for a in usable:
        near = []
        for b in usable:
            both, either = len(set(a.found) & set(b.found)), len(set(a.found) | set(b.found))
            if b.price_usd < a.price_usd and b.secondary_category == a.secondary_category and 2 * both >= either:
                near.append((-both / either, b.price_usd, b.product_id.encode(), b.product_id))
        for rank, (similarity, price, _, twin) in enumerate(sorted(near)[:5], 1):
            out.append((a.product_id, rank, twin, -similarity, pytest.approx(1 - price / a.price_usd)))
    return sorted(out, key=lambda r: r[:2])


def test_twins_equal_all_pairs(spark, sf001):
    products = catalogue(spark, sf001)
    rows = products.withColumn("found", ingredients_of()).collect()
    got = sorted(tuple(r) for r in twins.cheaper_ingredient_twins_job(spark, sf001).collect())
    assert got == _all_pairs(rows) and got


def test_products_with_water_are_not_all_compared(spark):
    # Made-up catalogue: every product has water, and one other product has its formula.
    rows = [
        (f"P{i:04}", float(1 + i), "['Water, " + ", ".join(f"herb {i // 2}-{k}" for k in range(5)) + "']", "Serum", i) for i in range(600)
    ]
    rows += [("A", 5.0, "['water']", "Serum", 1), ("B", 9.0, "['WATER ', 'water']", "Serum", 1), ("C", float("nan"), "['water']", "Serum", 1), ("D", 1.0, "[]", None, 1)]
    products = spark.createDataFrame(rows, "product_id string, price_usd float, ingredients string, secondary_category string, loves_count int")
    sets = twins.ingredient_sets(products)
    keys = sets.select("product_id", F.explode("rare").alias("shared")).groupBy("shared").count()
    assert keys.agg(F.max("count")).first()[0] <= 2
    found = {r.product_id: (r.twin_id, r.similarity) for r in twins.cheaper_twins(products).collect()}
    assert found == {"B": ("A", 1.0), **{f"P{i:04}": (f"P{i - 1:04}", 1.0) for i in range(1, 600, 2)}}


def test_large_groups_are_compared_in_blocks_by_many_tasks(spark, sf001, tasks_of):
    products = catalogue(spark, sf001)
    rows = products.withColumn("found", ingredients_of()).collect()
    sets, found = twins.ingredient_sets(products), []
    tasks = tasks_of(lambda: found.extend(twins.near_twins(sets, 5, block=3).collect()))
    assert max(tasks) >= 8
    best = {}
    for r in set(found):
        best.setdefault(r.product_id, []).append((-r.similarity, r.twin_price, r.twin_id.encode()))
    got = [(p, rank, t.decode(), -s) for p, near in best.items() for rank, (s, _, t) in enumerate(sorted(near)[:5], 1)]
    assert sorted(got) == [r[:4] for r in _all_pairs(rows)]
