"""When a product's review scores shifted for good.

A product's reviews are divided by date into periods so that the scores differ little
within each and every further period pays for itself. Reviews are first summed by product
and day, so the largest product is as many rows as it has days; the best division of those
is then found exactly, from the last day back to the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.functions.expressions import strict_date
from rosewater.plans.tables import reviews_now

PERIODS = (
    "product_id string, period int, from_date date, to_date date, n_reviews long, avg_rating double, shift double"
)
#: Costs this close are equal.
EQUAL = 1e-9


def divide(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int, penalty: float) -> list[int]:
    """The first day of each period. ``n``, ``total`` and ``squares`` are the number, the sum
    and the sum of squares of each day's scores.

    The cost is the sum of squared differences between each score and its period's mean,
    plus ``penalty`` for each period of at least ``least`` scores. Of equal costs fewer
    periods win, then the earlier boundary.
    """
    days = len(n)
    sums = [np.concatenate([[0], np.cumsum(x.astype(np.float64))]) for x in (n, total, squares)]
    if sums[0][-1] < least:
        return [0]
    cost, periods = np.full(days + 1, np.inf), np.zeros(days + 1, dtype=np.int64)
    following = np.zeros(days + 1, dtype=np.int64)
    cost[days] = 0
    for first in range(days - 1, -1, -1):
        count, plain, square = (s[first + 1 :] - s[first] for s in sums)
        spread = np.maximum(square - plain**2 / count, 0)
        whole = np.where(count >= least, spread + penalty + cost[first + 1 :], np.inf)
        best = whole.min()
        if np.isfinite(best):
            near = np.flatnonzero(whole <= best + EQUAL)
            chosen = near[np.argmin(periods[first + 1 :][near])]
            cost[first], periods[first] = best, periods[first + 1 + chosen] + 1
            following[first] = first + 1 + chosen
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def rating_periods(reviews: DataFrame, least: int = 10, penalty: float = 15.0) -> DataFrame:
    """The periods of each product: their dates, number of reviews, mean score, and ``shift``,
    the mean less that of the period before. Reviews without a score or a valid date are left
    out; a product with fewer than ``least`` others has one period."""
    scored = reviews.select("product_id", strict_date("submission_time").alias("day"), F.col("rating").cast("long").alias("rating"))
    daily = (
        scored.where(F.col("day").isNotNull() & F.col("rating").isNotNull())
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    )

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        n, total, squares = (days[c].to_numpy() for c in ("n", "total", "squares"))
        starts = np.array(divide(n, total, squares, least, penalty))
        ends = np.append(starts[1:], len(days)) - 1
        counts = np.add.reduceat(n, starts)
        means = np.add.reduceat(total, starts) / counts
        return pd.DataFrame(
            {
                "product_id": days["product_id"].iloc[0],
                "period": np.arange(1, len(starts) + 1),
                "from_date": days["day"].to_numpy()[starts],
                "to_date": days["day"].to_numpy()[ends],
                "n_reviews": counts,
                "avg_rating": means,
                "shift": pd.array([None, *np.diff(means)], dtype="Float64"),
            }
        )

    return daily.groupBy("product_id").applyInPandas(periods, PERIODS)


def rating_shift_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are rated otherwise than before, and since when?"""
    return rating_periods(reviews_now(spark, data_dir))
