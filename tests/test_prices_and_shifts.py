"""Prices in force against oracle SQL, and shifts of scores against all divisions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from rosewater.plans import prices, prices_sql, shifts
from tests.oracle import assert_same


def test_prices_equal_oracle_sql(spark, sf001):
    assert_same(prices.review_price_as_of_job(spark, sf001), sf001, prices_sql.REVIEW_PRICE_AS_OF)


def test_price_of_the_day(spark):
    # Made-up editions and reviews around a change of price, a gap and the ends of the history.
    editions = [("P", "2022-01-05 08:00:00", 5.0), ("P", "2022-01-05 20:00:00", 6.0), ("P", "2022-03-31 01:00:00", 7.0), ("P", "2022-04-02 01:00:00", None)]
    history = spark.createDataFrame(editions, "product_id string, landed_at string, price_usd float").withColumn("landed_at", F.to_timestamp("landed_at"))
    days = {"2022-01-04": None, "2022-01-05": 6.0, "2022-02-10": 6.0, "2022-03-30": 6.0, "2022-03-31": 7.0, "2022-04-02": 7.0, "9999-12-31": 7.0, "bad": None}
    rows = [("f", i, "P", day, 6.0) for i, day in enumerate(days)] + [("f", 9, "p", "2022-02-10", 6.0)]
    reviews = spark.createDataFrame(rows, "source_file string, review_id int, product_id string, submission_time string, price_usd float")
    found = sorted(prices.price_as_of(history, reviews).select("review_id", "catalogue_price").collect())
    assert [r.catalogue_price for r in found] == [*days.values(), None]
    months = prices.price_spans(history).groupBy("month").count().count()
    assert months == 3


def _best(scores: list[list[int]], least: int, penalty: float) -> list[int]:
    days, found = len(scores), []
    for size in range(days):
        for cuts in itertools.combinations(range(1, days), size):
            bounds = [0, *cuts, days]
            parts = [np.array(sum(scores[a:b], [])) for a, b in zip(bounds, bounds[1:])]
            if all(len(p) >= least for p in parts):
                found.append((round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 8), size, [0, *cuts]))
    return min(found)[2] if found else [0]


def test_periods_equal_all_divisions():
    # Made-up daily scores of up to nine days, some of them constant.
    rng = random.Random(3)
    for _ in range(150):
        level = rng.randrange(1, 5)
        scores = [[rng.choice([level, level + rng.randrange(2), 5 if day > 4 else 1]) for _ in range(rng.randrange(1, 6))] for day in range(rng.randrange(1, 10))]
        n, total, squares = (np.array([sum(x**k for x in day) for day in scores]) for k in (0, 1, 2))
        assert shifts.divide(n, total, squares, 3, 2.0) == _best(scores, 3, 2.0), scores


def test_planted_shifts_are_found(spark, sf0001):
    # Made-up reviews: one product drops from 5 to 1, one never changes, one has few reviews.
    start = dt.date(2022, 1, 1)
    rows = [("drop", start + dt.timedelta(days=i), 5 if i < 30 else 1) for i in range(60)]
    rows += [("same", start + dt.timedelta(days=i), 4) for i in range(60)] + [("few", start, 1), ("few", start + dt.timedelta(days=90), 5)]
    rows = [(p, str(day), score) for p, day, score in rows] + [("drop", "2022-1-1", 1), ("drop", "2022-01-01", None)]
    reviews = spark.createDataFrame(rows, "product_id string, submission_time string, rating int")
    found = {(r.product_id, r.period): (str(r.from_date), r.n_reviews, r.avg_rating, r.shift) for r in shifts.rating_periods(reviews).collect()}
    assert found == {
        ("drop", 1): ("2022-01-01", 30, 5.0, None),
        ("drop", 2): ("2022-01-31", 30, 1.0, -4.0),
        ("same", 1): ("2022-01-01", 60, 4.0, None),
        ("few", 1): ("2022-01-01", 2, 3.0, None),
    }
    periods = shifts.rating_shift_points_job(spark, sf0001).collect()
    assert periods and all(r.n_reviews >= 10 for r in periods if r.period > 1)
