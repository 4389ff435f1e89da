"""Every version of each catalogue product, with the time it was valid.

Each edition of the catalogue replaces the last one. Here a product's editions are kept as
versions: runs of consecutive editions that list it unchanged. The table holds the newest
version of each product apart from the earlier ones, which never change again, so new
editions are compared with one row for each product, however long the history is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.plans.tables import read_table
from rosewater.session import fresh_dir
from rosewater.sources.batches import BatchTable

TRACKED = ["product_name", "brand_id", "brand_name", "primary_category", "price_usd", "is_out_of_stock"]
#: ``first`` and ``last`` number the editions of the run.
VERSIONS = (
    "product_id string, version int, product_name string, brand_id long, brand_name string, primary_category string, "
    "price_usd float, is_out_of_stock int, first long, last long, n_editions long"
)
EDITIONS = "edition long, landed_at timestamp"


def load_editions(spark: SparkSession, history: DataFrame, table_dir: str, max_editions: int | None = None) -> int:
    """Adds the editions in ``history`` that are newer than those loaded, and returns their
    number. With ``max_editions``, only so many of them, oldest first.

    Loading one by one or all at once gives the same versions; an edition offered again
    changes nothing. Repeated rows of an edition count once. A load that stops before its
    end never counts.
    """
    table = BatchTable(spark, table_dir)
    known, newest = table.read("editions", EDITIONS).agg(F.count(F.lit(1)), F.max("landed_at")).first()
    pending = history.select("landed_at").distinct()
    pending = pending.where(F.col("landed_at") > F.lit(newest)) if known else pending
    pending = pending.orderBy("landed_at").limit(max_editions) if max_editions is not None else pending
    number = F.row_number().over(Window.orderBy("landed_at")) - 1 + F.lit(known)
    pending = pending.select(number.cast("long").alias("edition"), "landed_at").cache()
    try:
        n, first, last = pending.agg(F.count(F.lit(1)), F.min("landed_at"), F.max("landed_at")).first()
        if n == 0:
            return 0
        # Constants, so that the scan skips editions loaded before.
        listed = history.where(F.col("landed_at").between(F.lit(first), F.lit(last))).join(pending, "landed_at")
        runs = _runs(listed, table.read("newest", VERSIONS, newest_only=True)).cache()
        is_newest = F.col("run") == F.col("runs")
        columns = [c.split()[0] for c in VERSIONS.split(", ")]
        table.add(
            {
                "earlier": runs.where(~is_newest).select(*columns),
                "newest": runs.where(is_newest).select(*columns),
                "editions": pending,
            }
        )
        runs.unpersist()
    finally:
        pending.unpersist()
    return n


def _runs(listed: DataFrame, newest: DataFrame) -> DataFrame:
    """The versions of ``newest``, one for each product, carried on with the rows ``listed`` in
    new editions. ``run`` counts a product's versions here from 1 to ``runs``."""
    rows = listed.dropDuplicates(["product_id", "edition"]).select(
        "product_id",
        F.lit(None).cast("int").alias("version"),
        *TRACKED,
        F.col("edition").alias("first"),
        F.col("edition").alias("last"),
        F.lit(1).cast("long").alias("n_editions"),
    )
    in_time = Window.partitionBy("product_id").orderBy("first")
    values = F.struct(*TRACKED)
    goes_on = (F.lag("last").over(in_time) + 1 == F.col("first")) & F.lag(values).over(in_time).eqNullSafe(values)
    marked = newest.unionByName(rows).withColumn("starts", F.when(goes_on, 0).otherwise(1))
    whole = Window.partitionBy("product_id")
    counted = marked.withColumns(
        {"run": F.sum("starts").over(in_time), "known": F.coalesce(F.max("version").over(whole), F.lit(1))}
    ).withColumn("runs", F.max("run").over(whole))
    return counted.groupBy("product_id", "run", "runs", "known", *TRACKED).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_editions").alias("n_editions")
    ).withColumn("version", (F.col("known") + F.col("run") - 1).cast("int"))


def product_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The version table. ``valid_to`` is the first edition after a version's last one, NULL
    while the newest edition still lists it."""
    table = BatchTable(spark, table_dir)
    editions = table.read("editions", EDITIONS)
    versions = table.read("earlier", VERSIONS).unionByName(table.read("newest", VERSIONS, newest_only=True))
    starts = editions.select(F.col("edition").alias("first"), F.col("landed_at").alias("valid_from"))
    ends = editions.select((F.col("edition") - 1).alias("last"), F.col("landed_at").alias("valid_to"))
    return versions.join(starts, "first").join(ends, "last", "left").select(
        "product_id", "version", *TRACKED, "valid_from", "valid_to", "n_editions"
    )


def product_version_history_job(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Loads all catalogue editions in a few runs, as weeks pass, and returns the versions."""
    history, table = read_table(spark, data_dir, "catalogue_history"), fresh_dir(spark, "product-versions")
    editions = history.select("landed_at").distinct().count()
    while load_editions(spark, history, table, max(1, math.ceil(editions / loads))):
        pass
    return product_versions(spark, table)
