"""Loading of the raw tables and of their current, product-level views.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Everything returned here is lazy; Spark prunes the columns each job uses down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosewater.operators.current import catalogue_rows, current_reviews


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogue rows as landed: integer flags, repeats and conflicting versions."""
    return read_table(spark, data_dir, "product_info")


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All review rows of every landing, with ``source_file`` and ``landed_at``."""
    return read_table(spark, data_dir, "user_reviews")


def catalogue(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One catalogue row per product id (see :func:`catalogue_rows`), raw columns. With
    ``columns``, only these and the ones that choose the row are read."""
    products = raw_products(spark, data_dir)
    if columns:
        products = products.select(*dict.fromkeys(["product_id", "loves_count", "price_usd", *columns]))
    return catalogue_rows(products)


def reviews_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each review file's latest landing (see :func:`current_reviews`)."""
    return current_reviews(raw_reviews(spark, data_dir))
