"""Combinations of ingredients against counts of all sets."""

from __future__ import annotations

import itertools
import math

import pytest

from rosewater.plans import combinations as c
from rosewater.plans.catalogue import ingredients_of
from rosewater.plans.tables import catalogue


def _counted(lists: list[set[str]], least: int) -> dict[tuple, int]:
    """Grows sets by one ingredient at a time, as long as enough products have them."""
    layer = {(i,): sum(i in x for x in lists) for i in set().union(*lists)}
    found = {}
    while layer := {s: n for s, n in layer.items() if n >= least}:
        found |= layer
        wider = {tuple(sorted({*a, *b})) for a, b in itertools.combinations(layer, 2) if len({*a, *b}) == len(a) + 1}
        layer = {s: sum(x.issuperset(s) for x in lists) for s in wider}
    return found


def test_combinations_equal_all_sets(spark, sf001):
    lists = [set(r[0]) for r in catalogue(spark, sf001, "ingredients").select(ingredients_of()).collect() if r[0]]
    n = len(lists)
    want = _counted(lists, max(4, math.ceil(n / 10)))
    got = {r.ingredients: r for r in c.ingredient_combinations_job(spark, sf001).collect()}
    assert set(got) == {", ".join(s) for s in want if len(s) > 1} and got
    for s, count in want.items():
        if len(s) > 1:
            row = got[", ".join(s)]
            chance = math.prod(want[i,] / n for i in s)
            assert (row.n_products, row.n_ingredients) == (count, len(s))
            assert (row.share, row.lift) == (pytest.approx(count / n), pytest.approx(count / n / chance))


def test_rules_and_small_catalogues(spark):
    # Made-up catalogue: every product with rose also has oil.
    rows = [("['Rose', 'Oil']",)] * 5 + [("['OIL', 'oil']",)] * 3 + [("[]",), (None,)]
    products = spark.createDataFrame(rows, "ingredients string")
    model, n = c.fit_combinations(products)
    assert n == 8 and [tuple(r) for r in c.combinations(model, n).collect()] == [("oil, rose", 2, 5, 0.625, 1.0)]
    assert [tuple(r) for r in c.rules(model).collect()] == [("rose", "oil", 1.0, 1.0)]
    model, n = c.fit_combinations(products.limit(0))
    assert c.combinations(model, n or 1).count() == 0
