"""Cheaper products with nearly the same ingredients.

Two products are alike when the ingredients that both have are at least half of those that
either has. Most ingredients are in most products (water is in nearly all), so comparing
all products that share one would compare nearly all pairs. But two alike products also
share one of their rarest: with each list ordered from rare to common, the first half and
one more of either list must meet. Only products that share one of those are compared, and
no pair is missed. Where few ingredients make up all lists, most pairs still meet: they are
compared in blocks, which keep the best twins of each product and never list the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.operators.topk import top_n_distinct_per_group
from rosewater.plans.catalogue import ingredients_of
from rosewater.plans.tables import catalogue

#: Products compared at once with as many others.
BLOCK = 2_000


def ingredient_sets(products: DataFrame) -> DataFrame:
    """``product_id, kind, price, ingredients, rare`` for products with a kind, a price and an
    ingredient. ``rare`` are the ingredients that an alike product must share one of, the
    rarest first."""
    price = F.col("price_usd").cast("double")
    usable = products.where(F.col("secondary_category").isNotNull() & ~F.isnan(price) & (price > 0)).select(
        "product_id", F.col("secondary_category").alias("kind"), price.alias("price"), F.explode(ingredients_of()).alias("ingredient")
    )
    counts = usable.groupBy("ingredient").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "ingredient")))["ingredient"]
    sets = usable.join(counts, "ingredient").groupBy("product_id", "kind", "price").agg(ordered.alias("ingredients"))
    return sets.withColumn("rare", F.slice("ingredients", F.lit(1), F.floor(F.size("ingredients") / 2).cast("int") + 1))


def _nearest(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` most similar cheaper products of each product of two blocks in the other
    block, or of one block in itself. Shared ingredients are counted by matrix products."""
    rows = rows.sort_values(["price", "product_id"], ignore_index=True)
    ids, price, size = rows["product_id"].to_numpy(), rows["price"].to_numpy(), rows["ingredients"].map(len).to_numpy()
    owner, (code, names) = np.repeat(np.arange(len(rows)), size), pd.factorize(np.concatenate(rows["ingredients"].to_numpy()))
    blocks = [np.flatnonzero(rows["block"] == k) for k in rows["block"].unique()]
    x, y = blocks[0], blocks[-1]
    both = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, len(names), 1000):
        used = (code >= start) & (code < start + 1000)
        has = np.zeros((len(rows), min(1000, len(names) - start)), np.float32)
        has[owner[used], code[used] - start] = 1
        both += has[x] @ has[y].T
    found = [(x[:0], x[:0], price[:0])]
    for a, b, shared in [(x, y, both), (y, x, both.T)][: len(blocks)]:
        cheaper = np.searchsorted(price[b], price[a])
        for start in range(0, len(a), 250):
            part = slice(start, start + 250)
            most = cheaper[part].max()
            if most == 0:
                continue
            common = shared[part, :most].astype(np.float64, order="C")
            alike = common / (size[a[part], None] + size[b[:most]] - common)
            alike[(alike < 0.5) | (np.arange(most) >= cheaper[part, None])] = 0
            line = np.arange(len(alike))
            for _ in range(n):  # the first of equals is the cheapest
                best = alike.argmax(axis=1)
                value = alike[line, best]
                hit = value > 0
                found.append((a[part][hit], b[best[hit]], value[hit]))
                alike[line, best] = 0
    a, b, similarity = (np.concatenate(c) for c in zip(*found))
    return pd.DataFrame(
        {"product_id": ids[a], "price": price[a], "twin_id": ids[b], "twin_price": price[b], "similarity": similarity}
    )


def near_twins(sets: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """``product_id, price, twin_id, twin_price, similarity`` of cheaper products of the same
    kind that are at least half alike, the ``n`` best of each product among them.

    Products that share a rare ingredient are compared in blocks of about ``block``, every
    block with every other, so a group of any size is spread over tasks of equal work. A pair
    comes once for each rare ingredient that it shares."""
    keyed = sets.withColumn("shared", F.explode("rare"))
    sizes = keyed.groupBy("kind", "shared").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    sized = keyed.join(sizes, ["kind", "shared"]).withColumn("blocks", F.ceil(F.col("size") / block))
    own = sized.withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = ["kind", "shared", "x", "y"]
    rows = met.select(
        "kind", "shared", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        "block", "product_id", "price", "ingredients",
    )
    # A number of partitions of its own keeps the blocks apart: they are small, but take long to compare.
    rows = rows.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), *pair)
    found = "product_id string, price double, twin_id string, twin_price double, similarity double"
    return rows.groupBy(*pair).applyInPandas(lambda pdf: _nearest(pdf, n), found)


def cheaper_twins(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most similar cheaper products of each product, ties to the cheapest, and the
    share of the price that each saves."""
    order = [F.col("similarity").desc(), F.col("twin_price").asc(), F.col("twin_id").asc()]
    best = top_n_distinct_per_group(near_twins(ingredient_sets(products), n), ["product_id"], order, n)
    saving = 1 - F.col("twin_price") / F.col("price")
    return best.select("product_id", "rank", "twin_id", "similarity", saving.alias("saving"))


def cheaper_ingredient_twins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cheaper product has nearly the same formula?"""
    return cheaper_twins(catalogue(spark, data_dir, "secondary_category", "ingredients"))
