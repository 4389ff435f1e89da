"""Profiling: row counts, missing-value counts and shares, sparse-column drops, previews.

A profile is one aggregate over the table: the row count and every column's missing
count are computed in the same pass, so a table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosewater.functions.expressions import is_missing, ratio


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: all rows, all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def missing_counts(df: DataFrame) -> DataFrame:
    """One wide row: ``n_rows`` and, per input column, the count of missing values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields]
    return df.agg(*aggs)


def null_profile_wide(df: DataFrame) -> DataFrame:
    """One wide row with the input's column names: each column's missing share in 0..1.

    An empty table gives NULL shares.
    """
    counts = missing_counts(df)
    return counts.select(
        *[ratio(F.col(f"`{c}`"), F.col("n_rows")).alias(c) for c in df.columns]
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Long profile: one row per column with ``n_rows``, ``n_missing``, ``missing_share``."""
    counts = missing_counts(df)
    stacked = counts.select(
        F.col("n_rows"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("n_missing"))
                    for c in df.columns
                ]
            )
        ),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_missing",
        ratio(F.col("n_missing"), F.col("n_rows")).alias("missing_share"),
    )


def sparse_columns(df: DataFrame, threshold: float = 0.85) -> list[str]:
    """Names of the columns whose missing share is strictly above ``threshold``.

    The profile is a single row of one number per column, so bringing it to the
    driver is bounded by the table's width, not its length. An empty table has NULL
    shares and loses no column.
    """
    shares = null_profile_wide(df).first()
    if shares is None:
        return []
    return [c for c in df.columns if shares[c] is not None and shares[c] > threshold]


def drop_sparse(df: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Drops every column more than ``threshold`` missing; the rest keep their order."""
    return df.drop(*sparse_columns(df, threshold))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given, else in no defined order.

    With an order, Spark keeps the top ``n`` per partition before merging them, so
    the preview never sorts the whole table.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
