"""Top-k rows per group.

``row_number`` filtered to ``<= k`` lets Spark insert a partial per-group limit
before the shuffle (``WindowGroupLimit``), so each task forwards at most ``k`` rows
per group and a hot group never arrives whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= n)


def top_n_distinct_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Like :func:`top_n_per_group`, but rows tied on every order column (copies of
    one record) share a rank and only one of them is kept."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_column, F.dense_rank().over(w)).where(F.col(rank_column) <= n)
    return ranked.dropDuplicates([*group_by, rank_column])
