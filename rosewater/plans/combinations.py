"""Ingredients that products often combine, and which ones suggest another.

Spark ML's FP-growth finds the combinations: products are dealt by their ingredients and
each task grows the combinations of its own, so no task sees all products and no
combination is proposed that few products have.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.plans.catalogue import ingredients_of
from rosewater.plans.tables import catalogue
from rosewater.session import fresh_dir


def fit_combinations(products: DataFrame, share: float = 0.1, least: int = 4, confidence: float = 0.8) -> tuple[FPGrowthModel, int]:
    """The model of all sets of ingredients that at least ``share`` of the products with
    ingredients, and at least ``least`` products, have; and the number of those products.
    Its rules hold at least as often as ``confidence``."""
    lists = products.select(ingredients_of().alias("items")).where(F.size("items") > 0)
    n = lists.count()
    wanted = max(least, math.ceil(round(n * share, 9)))
    # FP-growth rounds the number of products up; half a product less is safe from rounding.
    support = min(1.0, (wanted - 0.5) / max(n, 1))
    return FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(lists), n


def combinations(model: FPGrowthModel, n: int) -> DataFrame:
    """The sets of two and more ingredients: how many products have them, their share of the
    ``n`` products, and how many times more often they meet than by chance (``lift``)."""
    sets = model.freqItemsets
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("alone"))
    found = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("n_products"))
    chance = found.withColumn("item", F.explode("items")).join(single, "item").groupBy("items", "n_products").agg(F.product("alone").alias("chance"))
    together = F.col("n_products") / n
    return chance.select(
        F.array_join("items", ", ").alias("ingredients"),
        F.size("items").alias("n_ingredients"),
        "n_products",
        together.alias("share"),
        (together / F.col("chance")).alias("lift"),
    )


def rules(model: FPGrowthModel) -> DataFrame:
    """``ingredients, suggested, confidence, lift``: with these ingredients, a product also has
    the suggested one in that share of cases."""
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), ", ").alias("ingredients"), F.col("consequent")[0].alias("suggested"), "confidence", "lift"
    )


def ingredient_combinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ingredients go together? The rules are written to a table of their own."""
    model, n = fit_combinations(catalogue(spark, data_dir, "ingredients"))
    rules(model).write.parquet(fresh_dir(spark, "ingredient-rules"))
    return combinations(model, n)
