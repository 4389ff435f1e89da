"""Jobs exposing the basic operators over the raw tables: counts, missing counts,
the clean tables, compacted Parquet output and a warehouse table reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.operators.cleaning import clean_products, clean_reviews
from rosewater.operators.current import current_reviews
from rosewater.operators.profiling import missing_counts, row_count
from rosewater.plans.tables import raw_products, raw_reviews
from rosewater.session import fresh_dir
from rosewater.sources.files import read_parquet
from rosewater.sources.sinks import compact_parquet, replace_table, write_parquet


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both raw tables, all-NULL rows included."""
    return row_count(raw_products(spark, data_dir)).select(
        F.lit("product_info").alias("table_name"), "n_rows"
    ).unionByName(row_count(raw_reviews(spark, data_dir)).select(F.lit("user_reviews").alias("table_name"), "n_rows"))


def missing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row: catalogue rows and each catalogue column's missing count."""
    return missing_counts(raw_products(spark, data_dir))


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row cleaned: boolean flags, sparse columns dropped."""
    return clean_products(raw_products(spark, data_dir))


def clean_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current review rows cleaned, landing columns kept."""
    return clean_reviews(current_reviews(raw_reviews(spark, data_dir)))


def parquet_single_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean reviews, compacts them to a single Parquet file, or to as many of
    256 MB as a large table takes, and reports the rows and data files read back."""
    out = fresh_dir(spark, "single-file")
    write_parquet(clean_reviews_job(spark, data_dir), f"{out}/parts")
    compact_parquet(spark, f"{out}/parts", f"{out}/compact")
    back = read_parquet(spark, f"{out}/compact")
    return back.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("_metadata.file_name")).alias("n_files"),
    )


def table_truncate_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the clean catalogue into a warehouse table twice, the second load
    replacing the first, and returns the table."""
    location = fresh_dir(spark, "table-load")
    clean = clean_products_job(spark, data_dir)
    replace_table(spark, clean.limit(1), "product_reload", location)
    name = replace_table(spark, clean, "product_reload", location)
    return spark.table(name)
