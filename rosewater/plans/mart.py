"""The dashboard's daily product figures, kept current as review files land.

The mart holds changes, not totals. A landing adds the figures of its rows to their product
days; if its file has landed before, the figures of the rows it replaces are taken back
from theirs. The table is the sum of all changes, so a landing costs what its own files
hold, late and corrected reviews included, and the figures of any earlier instant can still
be read. After ``MERGE_AFTER`` loads the changes are summed up to one batch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.functions.expressions import as_flag, strict_date
from rosewater.plans.tables import raw_reviews
from rosewater.session import fresh_dir
from rosewater.sources.batches import BatchTable
from rosewater.sources.landing import BROADCAST_LANDINGS

FIGURES = ["n_reviews", "n_rated", "rating_sum", "n_flagged", "n_recommended", "positive_feedback", "total_feedback"]
CHANGES = "changed_at timestamp, product_id string, review_date date, " + ", ".join(f"{f} long" for f in FIGURES)
LANDINGS = "source_file string, landed_at timestamp"
MERGE_AFTER = 30


def _figures() -> dict[str, Column]:
    """What one review row adds to its product day."""
    one = F.lit(1).cast("long")

    def count(condition: Column) -> Column:
        return F.when(condition, one).otherwise(F.lit(0).cast("long"))

    return {
        "n_reviews": one,
        "n_rated": count(F.col("rating").isNotNull()),
        "rating_sum": F.coalesce(F.col("rating"), F.lit(0)).cast("long"),
        "n_flagged": count(F.col("is_recommended").isNotNull()),
        "n_recommended": count(F.coalesce(as_flag("is_recommended"), F.lit(False))),
        "positive_feedback": F.coalesce(F.col("total_pos_feedback_count"), F.lit(0)).cast("long"),
        "total_feedback": F.coalesce(F.col("total_feedback_count"), F.lit(0)).cast("long"),
    }


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*keys, "product_id", "review_date").agg(*[F.sum(f).alias(f) for f in FIGURES])


def load_landings(spark: SparkSession, rows: DataFrame, mart_dir: str, max_instants: int | None = None) -> int:
    """Applies the landings in ``rows`` that the mart has not seen, oldest first, and returns
    their number. ``rows`` are landed reviews; the rows that a landing replaces must be among
    them. With ``max_instants``, only the landings of so many instants are applied.

    A landing offered again changes nothing, nor does one older than what the mart has of
    its file. A load that stops before its end never counts.
    """
    mart = BatchTable(spark, mart_dir)
    loaded = mart.read("landings", LANDINGS)
    seen = rows.select("source_file", "landed_at").distinct()
    pending = seen.join(loaded, ["source_file", "landed_at"], "left_anti")
    if max_instants is not None:
        instants = pending.select("landed_at").distinct().orderBy("landed_at").limit(max_instants)
        pending = pending.join(instants, "landed_at", "left_semi").select("source_file", "landed_at")
    pending = pending.cache()
    try:
        n = pending.count()
        if n == 0:
            return 0
        mart.add({"changes": _changes(rows, pending, loaded, n), "landings": pending})
    finally:
        pending.unpersist()
    if len(mart.batches()) > MERGE_AFTER:
        merge(spark, mart_dir)
    return n


def _changes(rows: DataFrame, pending: DataFrame, loaded: DataFrame, n: int) -> DataFrame:
    """The sums that ``pending`` landings add and take back, by the instant of the landing."""
    newest = loaded.groupBy("source_file").agg(F.max("landed_at").alias("newest"))
    fresh = pending.join(newest, "source_file", "left").where(F.col("newest").isNull() | (F.col("landed_at") > F.col("newest")))
    replaced = newest.join(fresh.select("source_file").distinct(), "source_file").select(
        "source_file", F.col("newest").alias("landed_at"), F.lit(False).alias("is_new")
    )
    landings = fresh.select("source_file", "landed_at", F.lit(True).alias("is_new")).unionByName(replaced)
    after = F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    added = F.when(F.col("is_new"), F.struct(F.col("landed_at").alias("changed_at"), F.lit(1).alias("sign")))
    taken_back = F.when(after.isNotNull(), F.struct(after.alias("changed_at"), F.lit(-1).alias("sign")))
    landings = landings.select("source_file", "landed_at", F.array_compact(F.array(added, taken_back)).alias("change"))
    # A file has at most one landing here besides the pending ones.
    landings = F.broadcast(landings) if n <= BROADCAST_LANDINGS // 2 else landings
    signed = rows.join(landings, ["source_file", "landed_at"]).select(
        F.inline("change"), "product_id", strict_date("submission_time").alias("review_date"), *[c.alias(f) for f, c in _figures().items()]
    )
    signed = signed.withColumns({f: F.col(f) * F.col("sign") for f in FIGURES})
    return _summed(signed, "changed_at").where(F.greatest(*[F.abs(f) for f in FIGURES]) > 0)


def merge(spark: SparkSession, mart_dir: str) -> None:
    """Sums all changes up to one batch. Figures of earlier instants can no longer be read."""
    mart = BatchTable(spark, mart_dir)
    changes = mart.read("changes", CHANGES)
    newest = changes.agg(F.max("changed_at")).first()[0]
    merged = _summed(changes).withColumn("changed_at", F.lit(newest))
    mart.add({"changes": merged, "landings": mart.read("landings", LANDINGS)}, whole=True)


def daily_figures(spark: SparkSession, mart_dir: str, as_of=None) -> DataFrame:
    """The daily table: ``product_id, review_date`` and their figures, after all landings or
    after those up to the instant ``as_of``. Reviews without a valid date share a NULL day."""
    changes = BatchTable(spark, mart_dir).read("changes", CHANGES)
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of))
    return _summed(changes).where(F.col("n_reviews") > 0).select("product_id", "review_date", *FIGURES)


def daily_product_mart_job(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Loads all landings in a few runs, as days pass, and returns the daily table."""
    rows, mart = raw_reviews(spark, data_dir), fresh_dir(spark, "daily-mart")
    instants = rows.select("landed_at").distinct().count()
    while load_landings(spark, rows, mart, max(1, math.ceil(instants / loads))):
        pass
    return daily_figures(spark, mart)
