"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["product_info", "user_reviews", "review_csv_lines", "landed_files", "catalogue_history"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Asserts the Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
