"""Review measures: volume, mean score, recommendation rate and helpfulness.

Measures are computed from additive partial sums, so reviews can be aggregated per
product before any join and the sums re-aggregated at brand, category or any other
level. A zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosewater.functions.expressions import as_flag, ratio

SUM_COLUMNS = [
    "n_reviews",
    "rating_sum",
    "rating_n",
    "rec_true",
    "rec_n",
    "pos_sum",
    "total_sum",
]


def review_sums() -> list[Column]:
    """Aggregates over review rows giving the additive parts of every measure."""
    flag = as_flag("is_recommended")
    return [
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count_if(flag).alias("rec_true"),
        F.count(flag).alias("rec_n"),
        F.sum(F.col("total_pos_feedback_count").cast("long")).alias("pos_sum"),
        F.sum(F.col("total_feedback_count").cast("long")).alias("total_sum"),
    ]


def resum() -> list[Column]:
    """Aggregates adding partial sums of :func:`review_sums` at a coarser level."""
    return [F.sum(c).alias(c) for c in SUM_COLUMNS]


def finish(*, rating: bool = True, recommend: bool = True, helpful: bool = True) -> list[Column]:
    """Turns partial sums into ``n_reviews`` and the rates."""
    out = [F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long").alias("n_reviews")]
    if rating:
        out.append(ratio(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"))
    if recommend:
        out.append(ratio(F.col("rec_true"), F.col("rec_n")).alias("recommend_rate"))
    if helpful:
        out.append(ratio(F.col("pos_sum"), F.col("total_sum")).alias("helpful_rate"))
    return out


def measures() -> list[Column]:
    """Direct aggregates of the four review measures over review rows."""
    flag = as_flag("is_recommended")
    return [
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        ratio(F.count_if(flag), F.count(flag)).alias("recommend_rate"),
        ratio(
            F.sum(F.col("total_pos_feedback_count").cast("long")),
            F.sum(F.col("total_feedback_count").cast("long")),
        ).alias("helpful_rate"),
    ]
