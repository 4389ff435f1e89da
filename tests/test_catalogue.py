"""Catalogue analyses against their oracle SQL on the sf0.01 tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from rosewater.plans import catalogue as c
from rosewater.plans import catalogue_sql as q
from tests.oracle import assert_same

CASES = [
    (c.product_performance_job, q.PRODUCT_PERFORMANCE),
    (c.value_distribution_job, q.VALUE_DISTRIBUTION),
    (c.numeric_histogram_job, q.NUMERIC_HISTOGRAM),
    (c.brand_performance_job, q.BRAND_PERFORMANCE),
    (c.category_performance_job, q.CATEGORY_PERFORMANCE),
    (c.monthly_review_trend_job, q.MONTHLY_REVIEW_TREND),
    (c.top_products_per_category_job, q.TOP_PRODUCTS_PER_CATEGORY),
    (c.price_band_satisfaction_job, q.PRICE_BAND_SATISFACTION),
    (c.catalogue_rating_drift_job, q.CATALOGUE_RATING_DRIFT),
    (c.flag_performance_job, q.FLAG_PERFORMANCE),
    (c.ingredient_frequency_job, q.INGREDIENT_FREQUENCY),
    (c.ingredient_rating_job, q.INGREDIENT_RATING),
    (c.highlight_tag_performance_job, q.HIGHLIGHT_TAG_PERFORMANCE),
    (c.out_of_stock_demand_job, q.OUT_OF_STOCK_DEMAND),
    (c.discount_depth_job, q.DISCOUNT_DEPTH),
    (c.variation_price_spread_job, q.VARIATION_PRICE_SPREAD),
    (c.product_rank_within_brand_job, q.PRODUCT_RANK_WITHIN_BRAND),
    (c.price_per_ounce_job, q.PRICE_PER_OUNCE),
    (c.segment_category_preference_job, q.SEGMENT_CATEGORY_PREFERENCE),
    (c.top_products_per_skin_type_job, q.TOP_PRODUCTS_PER_SKIN_TYPE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_price_deciles_lie_at_their_ranks(spark, sf001):
    found = c.approx_price_quantiles_job(spark, sf001).collect()
    by_product = f"""SELECT primary_category, price_usd FROM '{sf001}/product_info.parquet'
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loves_count DESC, price_usd DESC NULLS LAST) = 1"""
    prices = duckdb.sql(by_product).df().dropna(subset="price_usd")
    groups = {name: np.sort(g.to_numpy()) for name, g in prices.groupby("primary_category", dropna=False)["price_usd"]}
    assert len(found) == 9 * len(groups)
    for r in found:
        of_group = groups[r.primary_category]
        below, up_to = np.searchsorted(of_group, r.price, "left"), np.searchsorted(of_group, r.price, "right")
        assert r.n == len(of_group) and below < up_to
        assert below - 1 <= r.q * r.n <= up_to + 1


@pytest.mark.parametrize("job", [c.brand_performance_job, c.ingredient_rating_job, c.catalogue_rating_drift_job, c.price_band_satisfaction_job])
def test_jobs_read_few_catalogue_columns(spark, sf001, job, capsys):
    job(spark, sf001).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "loves_count" in line]
    assert schemas and all(line.count(":") <= 7 for line in schemas)
