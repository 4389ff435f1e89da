"""Data-quality jobs against their oracle SQL on the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from rosewater.plans import quality as j
from rosewater.plans import quality_sql as q
from rosewater.schemas import LANDED_REVIEW_SCHEMA
from tests.oracle import assert_same

CASES = [
    (j.orphan_reviews_job, q.ORPHAN_REVIEWS),
    (j.duplicate_products_job, q.DUPLICATE_PRODUCTS),
    (j.duplicate_reviews_job, q.DUPLICATE_REVIEWS),
    (j.feedback_count_inconsistency_job, q.FEEDBACK_COUNT_INCONSISTENCY),
    (j.brand_name_variants_job, q.BRAND_NAME_VARIANTS),
    (j.flag_cast_audit_job, q.FLAG_CAST_AUDIT),
    (j.unparseable_dates_job, q.UNPARSEABLE_DATES),
    (j.quoted_product_names_job, q.QUOTED_PRODUCT_NAMES),
    (j.helpfulness_recompute_job, q.HELPFULNESS_RECOMPUTE),
    (j.list_column_parse_job, q.LIST_COLUMN_PARSE),
    (j.null_profile_job, q.NULL_PROFILE),
    (j.sparse_column_drop_job, q.SPARSE_COLUMN_DROP),
    (j.catalogue_preview_job, q.CATALOGUE_PREVIEW),
    (j.current_catalogue_job, q.CURRENT_CATALOGUE),
    (j.catalogue_validation_job, q.CATALOGUE_VALIDATION),
    (j.review_validation_job, q.REVIEW_VALIDATION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_oracle_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_validation_sorts_every_row_out(spark, sf001):
    from rosewater.plans.tables import raw_products, reviews_now
    from rosewater.session import fresh_dir

    products, reviews = raw_products(spark, sf001), reviews_now(spark, sf001)
    for validate, rows, unfit in (
        (lambda out: j.catalogue_validation(products, out), products, set(j.CATALOGUE_RULES) - {"duplicate_id"}),
        (lambda out: j.review_validation(reviews, products, out), reviews, {"bad_rating", "bad_date", "unknown_product"}),
    ):
        out = fresh_dir(spark, "validation")
        counts = {r.rule: r.n_rows for r in validate(out).collect()}
        written = spark.read.parquet(out)
        assert written.drop("rules", "outcome").exceptAll(rows).isEmpty() and written.count() == rows.count()
        combinations = written.groupBy("outcome", "rules").count().collect()
        assert all((r.outcome == "quarantine") == bool(unfit & set(r.rules)) for r in combinations)
        assert all(sum(r["count"] for r in combinations if rule in r.rules) == counts[rule] for rule in unfit)


def test_validation_of_empty_tables(spark, sf001):
    from rosewater.plans.tables import raw_products
    from rosewater.session import fresh_dir

    none = raw_products(spark, sf001).limit(0)
    assert {r.n_rows for r in j.catalogue_validation(none, fresh_dir(spark, "validation")).collect()} == {0}


def test_changed_rows_are_found_without_shuffling_texts(spark):
    # Made-up reviews: one landed again as it was but for the sign of a zero, one with another text.
    fields = {f.name: None for f in LANDED_REVIEW_SCHEMA.fields} | {"product_id": "P", "source_file": "a.csv"}
    rows = []
    for day, zero, text in ((1, 0.0, "old"), (2, -0.0, "new")):
        for i, words in ((1, "same"), (2, text)):
            rows.append(fields | {"review_id": i, "price_usd": zero, "review_text": words, "landed_at": datetime(2023, 1, day)})
    found = j.duplicate_reviews(spark.createDataFrame(rows, LANDED_REVIEW_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("a.csv", 2, 4, 0, 1)]
    exchanges = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line]
    assert exchanges and not any("review_text" in line for line in exchanges)
