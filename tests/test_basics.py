"""Basic operator jobs against their oracle SQL."""

from __future__ import annotations

import pytest

from rosewater.plans import basics as j
from rosewater.plans import basics_sql as q
from tests.oracle import assert_same

CASES = [
    (j.row_count_job, q.ROW_COUNT),
    (j.missing_counts_job, q.MISSING_COUNTS),
    (j.clean_products_job, q.CLEAN_PRODUCTS),
    (j.clean_reviews_job, q.CLEAN_REVIEWS),
    (j.parquet_single_file_job, q.PARQUET_SINGLE_FILE),
    (j.table_truncate_load_job, q.TABLE_TRUNCATE_LOAD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_oracle_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_table_reload_from_a_new_catalog_entry(spark, sf001):
    from rosewater.session import fresh_dir
    from rosewater.sources.sinks import replace_table

    location = fresh_dir(spark, "table-load")
    clean = j.clean_products_job(spark, sf001)
    replace_table(spark, clean, "product_again", location)
    spark.sql("DROP TABLE product_again")
    name = replace_table(spark, clean, "product_again", location)
    assert spark.table(name).count() == clean.count()
