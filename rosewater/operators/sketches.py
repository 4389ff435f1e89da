"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Each summary is a mergeable aggregate, so Spark computes it partially on every
task and merges the partial states after the shuffle; a group of any size costs a
fixed amount of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosewater.functions.expressions import ratio


def distinct_estimate(df: DataFrame, key: str, value: str, lg_entries: int = 12) -> DataFrame:
    """Per ``key``: row count and an estimate of the distinct non-NULL ``value``s.

    The estimate is a theta sketch of ``2 ** lg_entries`` hashes. It counts exactly until
    it is full, and has a relative standard error of about ``2 ** (-lg_entries / 2)``
    beyond that.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_reviews"), estimate.cast("long").alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys (non-NULL) holding at least ``share`` of all rows, with exact counts.

    Counting per key is a partially aggregated group-by: every task sends at most
    one partial count per key it saw, and the total row count is a scalar subquery.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share) * total).select(
        key, "count", ratio(F.col("count"), total).alias("share")
    )


def quantiles_per_group(
    df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: ``n`` and, per ``q``, an observed value whose rank is within about
    ``n / accuracy`` of ``q * n`` (``percentile_approx``)."""
    qs = list(qs)
    per_group = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.percentile_approx(value, qs, accuracy).alias("values"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_group.select(
        *keys,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))),
        "n",
    )
