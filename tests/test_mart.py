"""The daily product mart against figures computed afresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosewater.plans import mart, mart_sql
from rosewater.plans.tables import raw_reviews
from rosewater.session import fresh_dir
from rosewater.sources.batches import BatchTable
from tests.oracle import assert_same


def test_mart_equals_fresh_figures(spark, sf001):
    assert_same(mart.daily_product_mart_job(spark, sf001), sf001, mart_sql.DAILY_PRODUCT_MART)


def _fresh(until) -> str:
    return mart_sql.DAILY_FIGURES.format(until=f"to_timestamp({until.timestamp()!r})")


def test_every_landing_gives_fresh_figures(spark, sf0001, monkeypatch):
    rows, folder = raw_reviews(spark, sf0001), fresh_dir(spark, "mart-test")
    instants = [r.landed_at for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()]
    half = len(instants) // 2
    early = rows.where(F.col("landed_at") <= instants[half])
    assert mart.load_landings(spark, early, folder) > 0
    assert mart.load_landings(spark, early, folder) == 0

    # A load that stops before it is logged leaves the figures as they were.
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(BatchTable, "_log", stop)
        mart.load_landings(spark, rows, folder)
    assert_same(mart.daily_figures(spark, folder), sf0001, _fresh(instants[half]))
    mart.load_landings(spark, rows, folder, max_instants=1)
    assert_same(mart.daily_figures(spark, folder), sf0001, _fresh(instants[half + 1]))
    mart.load_landings(spark, rows, folder)
    for at in instants[:: max(1, len(instants) // 5)]:
        assert_same(mart.daily_figures(spark, folder, at), sf0001, _fresh(at))
    mart.merge(spark, folder)
    assert mart.load_landings(spark, rows, folder) == 0
    assert_same(mart.daily_figures(spark, folder), sf0001, mart_sql.DAILY_PRODUCT_MART)


def test_a_landing_changes_only_its_product_days(spark):
    # Made-up landings: file a lands twice with a moved review, b once, then a's old landing again.
    def row(file, at, product, day, rating):
        return (file, at, product, day, rating, 1.0, 0, 0)

    schema = (
        "source_file string, landed_at timestamp_ltz, product_id string, submission_time string, rating int, "
        "is_recommended float, total_pos_feedback_count int, total_feedback_count int"
    )

    def frame(*rows):
        return spark.createDataFrame([row(*r) for r in rows], schema.replace("timestamp_ltz", "string")).withColumn(
            "landed_at", F.to_timestamp("landed_at")
        )

    first = [("a", "2022-01-01", "P1", "2022-01-01", 5), ("a", "2022-01-01", "P2", "2022-01-01", 4), ("b", "2022-01-01", "P1", "bad", 1)]
    again = [("a", "2022-01-02", "P1", "2022-01-01", 5), ("a", "2022-01-02", "P2", "2022-01-02", 4)]
    folder = fresh_dir(spark, "mart-test")
    assert mart.load_landings(spark, frame(*first), folder) == 2
    assert mart.load_landings(spark, frame(*first, *again), folder) == 1
    changed = BatchTable(spark, folder).read("changes", mart.CHANGES, newest_only=True)
    assert sorted((r.product_id, str(r.review_date), r.n_reviews) for r in changed.collect()) == [
        ("P2", "2022-01-01", -1),
        ("P2", "2022-01-02", 1),
    ]
    assert mart.load_landings(spark, frame(("a", "2021-12-31", "P9", "2022-01-01", 1)), folder) == 1
    got = {(r.product_id, str(r.review_date)): r.rating_sum for r in mart.daily_figures(spark, folder).collect()}
    assert got == {("P1", "2022-01-01"): 5, ("P2", "2022-01-02"): 4, ("P1", "None"): 1}
