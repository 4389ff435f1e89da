"""The whole daily flow: from downloaded archives to the warehouse tables.

A run unpacks the CSV files of all archives into a raw zone, cleans them and publishes both
tables. Everything that a run writes lies in a folder of its own, and the warehouse tables
``product`` and ``review`` are pointed to it only when both are complete. A run that fails,
for want of a file or halfway, leaves both tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.operators.cleaning import clean_products, clean_reviews
from rosewater.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA
from rosewater.session import new_name
from rosewater.sources.archives import archives_at, land_members, list_members
from rosewater.sources.csv import read_csv
from rosewater.sources.sinks import point_tables, write_parquet

#: Each table's files in the download, their schema and how they are cleaned.
TABLES = {
    "product": ("product_info", PRODUCT_SCHEMA, clean_products),
    "review": ("reviews", REVIEW_SCHEMA, clean_reviews),
}


def archive_to_warehouse(spark: SparkSession, download_dir: str, storage_dir: str, database: str) -> DataFrame:
    """Publishes the archives of ``download_dir`` and reports, for each table, ``n_files``
    landed for it, ``n_rows``, ``n_columns`` and ``n_products``, the distinct non-empty
    product ids.

    The run's folder under ``storage_dir`` holds ``raw`` (the CSV files as they came) and the
    clean tables as Parquet. Raises ``FileNotFoundError`` if either table has no file.
    """
    members = [m for archive in archives_at(spark, download_dir) for m in list_members(archive, "*.csv")]
    names = {m.file_name for m in members}
    for table, (prefix, _, _) in TABLES.items():
        if not any(name.startswith(prefix) for name in names):
            raise FileNotFoundError(f"no {prefix}*.csv in the archives of {download_dir}: table {table} stays as it is")

    run = f"{storage_dir.rstrip('/')}/{new_name('run')}"
    landed = land_members(spark, members, f"{run}/raw")
    n_files = {table: sum(name.startswith(prefix) for name in landed) for table, (prefix, _, _) in TABLES.items()}
    for table, (prefix, schema, clean) in TABLES.items():
        rows = read_csv(spark, f"{run}/raw", schema, multiline=True, path_glob_filter=f"{prefix}*.csv")
        # A large file is parsed by one task, then its rows are spread.
        write_parquet(clean(rows).hint("rebalance"), f"{run}/{table}")
    point_tables(spark, {table: f"{run}/{table}" for table in TABLES}, database)

    reports = []
    for table in TABLES:
        rows = spark.table(f"`{database}`.`{table}`")
        reports.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.lit(n_files[table]).cast("long").alias("n_files"),
                F.lit(len(rows.columns)).alias("n_columns"),
                F.nullif("product_id", F.lit("")).alias("product_id"),
            )
            .groupBy("table_name", "n_files", "n_columns")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("product_id").alias("n_products"))
        )
    return reports[0].unionByName(reports[1]).select("table_name", "n_files", "n_rows", "n_columns", "n_products")
