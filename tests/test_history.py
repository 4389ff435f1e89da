"""Jobs over catalogue editions against their oracle SQL."""

from __future__ import annotations

import pytest

from rosewater.plans import history as j
from rosewater.plans import history_sql as q
from tests.oracle import assert_same

CASES = [
    (j.brand_canonical_rollup_job, q.BRAND_CANONICAL_ROLLUP),
    (j.review_landing_freshness_job, q.REVIEW_LANDING_FRESHNESS),
    (j.product_review_velocity_job, q.PRODUCT_REVIEW_VELOCITY),
    (j.price_change_response_job, q.PRICE_CHANGE_RESPONSE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_oracle_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
