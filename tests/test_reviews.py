"""Review analyses against their oracle SQL, and sketches against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosewater.plans import reviews as r
from rosewater.plans import reviews_sql as q
from rosewater.plans.tables import raw_reviews, reviews_now
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (r.reviewer_activity_job, q.REVIEWER_ACTIVITY),
    (r.reviewer_segments_job, q.REVIEWER_SEGMENTS),
    (r.rating_histogram_per_product_job, q.RATING_HISTOGRAM_PER_PRODUCT),
    (r.most_helpful_reviews_job, q.MOST_HELPFUL_REVIEWS),
    (r.recommendation_by_rating_job, q.RECOMMENDATION_BY_RATING),
    (r.review_length_by_rating_job, q.REVIEW_LENGTH_BY_RATING),
    (r.review_term_frequency_job, q.REVIEW_TERM_FREQUENCY),
    (r.review_keyword_search_job, q.REVIEW_KEYWORD_SEARCH),
    (r.reviewer_profile_conflicts_job, q.REVIEWER_PROFILE_CONFLICTS),
    (r.repeat_reviewers_per_product_job, q.REPEAT_REVIEWERS_PER_PRODUCT),
    (r.reviewer_cohort_retention_job, q.REVIEWER_COHORT_RETENTION),
    (r.rolling_product_rating_job, q.ROLLING_PRODUCT_RATING),
    (r.review_latency_distribution_job, q.REVIEW_LATENCY_DISTRIBUTION),
    (r.trending_products_job, q.TRENDING_PRODUCTS),
    (r.heavy_hitter_authors_job, q.HEAVY_HITTER_AUTHORS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_distinct_reviewers_within_bounds(spark, sf001):
    got = {row.product_id: (row.n_reviews, row.est_authors) for row in r.approx_distinct_reviewers_job(spark, sf001).collect()}
    truth = (
        raw_reviews(spark, sf001)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("author_id").alias("d"))
        .collect()
    )
    assert len(got) == len(truth)
    within5 = 0
    for row in truth:
        n, est = got[row.product_id]
        assert n == row.n
        if row.d <= 100:
            assert est == row.d
        assert abs(est - row.d) <= 0.15 * row.d
        within5 += abs(est - row.d) <= 0.05 * row.d
    assert within5 >= 0.95 * len(truth)


def test_length_percentiles_rank_bounds(spark, sf001):
    texts = reviews_now(spark, sf001).where(F.col("review_text").isNotNull())
    lengths: dict = {}
    for row in texts.select("rating", F.length("review_text").alias("l")).collect():
        lengths.setdefault(row.rating, []).append(row.l)
    out = r.approx_review_length_percentiles_job(spark, sf001).collect()
    assert len(out) == 2 * len(lengths)
    for row in out:
        values = sorted(lengths[row.rating])
        n = len(values)
        assert row.n == n and row.length in values
        slack = max(0.01 * n, 1)
        lo = values.index(row.length) + 1
        hi = n - values[::-1].index(row.length)
        assert lo - slack <= row.q * n <= hi + slack


def test_sample_is_stratified_and_repeatable(spark, sf001):
    first = r.stratified_review_sample(reviews_now(spark, sf001), seed=7)
    again = r.stratified_review_sample(reviews_now(spark, sf001), seed=7)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    sizes = {row.rating: row.c for row in first.groupBy("rating").agg(F.count(F.lit(1)).alias("c")).collect()}
    for row in reviews_now(spark, sf001).groupBy("rating").agg(F.count(F.lit(1)).alias("n")).collect():
        expected = 0.01 * row.n
        assert abs(sizes.get(row.rating, 0) - expected) <= 3 * expected**0.5 + 1
    assert first.columns == raw_reviews(spark, sf001).columns


def test_exact_repeats_are_drawn_one_by_one(spark, sf001):
    row = reviews_now(spark, sf001).limit(1)
    copies = row.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("copy")
    drawn = r.stratified_review_sample(copies, fraction=0.5)
    assert 900 < drawn.count() < 1100
    assert drawn.distinct().count() == 1


def test_heavy_hitters_listed(spark, sf001):
    cols, rows = duckdb_rows(sf001, q.HEAVY_HITTER_AUTHORS)
    assert len(rows) > 0
