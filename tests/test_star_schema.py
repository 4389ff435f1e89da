"""The star: facts as stored, keys that last, and the check before a star counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosewater.plans import star_schema
from rosewater.plans.tables import raw_products, reviews_now
from rosewater.session import fresh_dir
from tests.oracle import assert_same

FACTS = """WITH now AS (
  SELECT * FROM user_reviews QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file))
SELECT source_file, review_id, product_id, author_id,
  CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(submission_time AS DATE) END AS review_date,
  rating, is_recommended != 0 AS recommended, total_pos_feedback_count AS positive_feedback, total_feedback_count AS total_feedback
FROM now"""


def _members(star) -> dict[str, set]:
    return {
        name: {tuple(r) for r in star[name].select(key, member).collect()}
        for name, key, member in (("product", "product_key", "product_id"), ("reviewer", "author_key", "author_id"), ("date", "date_key", "review_date"))
    }


def test_facts_and_their_dimensions(spark, sf001):
    facts = star_schema.review_star_schema_job(spark, sf001).cache()
    assert_same(facts.drop("product_key", "author_key", "date_key"), sf001, FACTS)
    known = {r.product_id for r in raw_products(spark, sf001).select("product_id").distinct().collect()}
    pairs = {"product_key": set(), "author_key": set(), "date_key": set()}
    for r in facts.collect():
        pairs["product_key"].add((r.product_key, r.product_id if r.product_id in known else None))
        pairs["author_key"].add((r.author_key, r.author_id))
        pairs["date_key"].add((r.date_key, r.review_date))
    for found in pairs.values():
        assert len(found) == len({key for key, _ in found}) == len({member for _, member in found})
        assert all(key is not None for key, _ in found)


def test_keys_last(spark, sf0001):
    products, reviews, folder = raw_products(spark, sf0001), reviews_now(spark, sf0001), fresh_dir(spark, "star-test")
    some = products.where(F.crc32("product_id") % 2 == 0), reviews.where(F.crc32("product_id") % 3 == 0)
    star_schema.refresh_star(spark, *some, folder)
    first = _members(star_schema.read_star(spark, folder))
    star_schema.refresh_star(spark, products, reviews, folder)
    second = _members(star_schema.read_star(spark, folder))
    assert all(first[name] < second[name] for name in first)
    assert len(second["product"]) == products.select("product_id").distinct().count() + 1
    star_schema.refresh_star(spark, products, reviews, folder)
    assert _members(star_schema.read_star(spark, folder)) == second


def test_a_star_with_lost_facts_does_not_count(spark, sf0001, monkeypatch):
    products, reviews, folder = raw_products(spark, sf0001), reviews_now(spark, sf0001), fresh_dir(spark, "star-test")
    with monkeypatch.context() as m, pytest.raises(ValueError, match="dimension"):
        m.setattr(star_schema, "_with_unknown", lambda rows, schema: rows)
        star_schema.refresh_star(spark, products, reviews, folder)
    assert star_schema.read_star(spark, folder)["fact"].count() == 0
