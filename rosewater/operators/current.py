"""The current view of landed data.

Review files land daily and may land again later with corrected rows; only the
latest landing of each file counts. The catalogue holds repeated and conflicting
rows per product; the row with the most loves, then the highest price, counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosewater.functions.expressions import order_key_low_missing


def latest_landings(reviews: DataFrame) -> DataFrame:
    """One row per source file with the instant of its latest landing."""
    return reviews.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def superseded_landings(reviews: DataFrame) -> DataFrame:
    """``(source_file, landed_at)`` of every landing that a later landing of the same
    file replaced. Only re-sent files have one, so this is a small table."""
    landings = reviews.select("source_file", "landed_at").distinct()
    latest = landings.groupBy("source_file").agg(F.max("landed_at").alias("latest"))
    return (
        landings.join(latest, "source_file")
        .where(F.col("landed_at") < F.col("latest"))
        .select("source_file", "landed_at")
    )


def current_reviews(reviews: DataFrame) -> DataFrame:
    """The rows of each source file's latest landing; repeats inside it are kept.

    Rows of superseded landings are removed with an anti-join. The superseded landings
    are found and counted first, from two narrow columns, so that Spark knows their size
    when it plans the join: it broadcasts them and leaves the review rows where they are,
    or shuffles both sides if they exceed the broadcast threshold.
    """
    superseded = superseded_landings(reviews).cache()
    superseded.count()
    kept = reviews.join(superseded, ["source_file", "landed_at"], "left_anti")
    return kept.select(*reviews.columns)


def catalogue_rows(products: DataFrame) -> DataFrame:
    """One row per ``product_id``: the one with the greatest ``loves_count``, then the
    greatest ``price_usd`` (NULL and NaN lowest). Remaining ties are full repeats or
    equally good versions; any one of them is kept.

    All columns of the input are kept, in order.
    """
    cols = products.columns
    rank = F.struct(
        F.coalesce(F.col("loves_count").cast("long"), F.lit(-(2**63))).alias("loves"),
        order_key_low_missing("price_usd").alias("price"),
    )
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("best")
    return products.groupBy("product_id").agg(best).select(
        *[F.col(f"best.{c}").alias(c) for c in cols]
    )


def version_counts(products: DataFrame) -> DataFrame:
    """Number of distinct full rows per ``product_id`` (NULL equal to NULL, NaN to NaN)."""
    return (
        products.distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
