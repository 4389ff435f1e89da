"""Product versions against oracle SQL and against a single load."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rosewater.plans import versions, versions_sql
from rosewater.plans.tables import read_table
from rosewater.session import fresh_dir
from tests.oracle import assert_same


def test_versions_equal_oracle_sql(spark, sf001):
    assert_same(versions.product_version_history_job(spark, sf001), sf001, versions_sql.PRODUCT_VERSION_HISTORY)


def test_one_load_gives_the_same_versions(spark, sf0001):
    history, folder = read_table(spark, sf0001, "catalogue_history"), fresh_dir(spark, "versions-test")
    assert versions.load_editions(spark, history, folder) > 0
    assert versions.load_editions(spark, history, folder) == 0
    assert_same(versions.product_versions(spark, folder), sf0001, versions_sql.PRODUCT_VERSION_HISTORY)


def test_versions_loaded_edition_by_edition(spark):
    # Made-up editions: a price change and back, a week off the list, values that are missing.
    nan = math.nan
    prices = {"A": [5.0, 5.0, 6.0, 5.0], "B": [1.0, None, 1.0, 1.0], "C": [nan, nan, nan, nan], "D": ["-", 2.0, "-", "-"]}
    prices["B"][1] = "-"
    rows = [
        (p, "x", None, "b", "c", price, 0, f"2022-01-0{week + 1}")
        for p, weeks in prices.items()
        for week, price in enumerate(weeks)
        if price != "-"
    ]
    columns = "product_id string, product_name string, brand_id long, brand_name string, primary_category string, price_usd float, is_out_of_stock int, landed_at string"
    history = spark.createDataFrame([*rows, rows[0]], columns).withColumn("landed_at", F.to_timestamp("landed_at"))
    folder = fresh_dir(spark, "versions-test")
    assert [versions.load_editions(spark, history, folder, 1) for _ in range(5)] == [1, 1, 1, 1, 0]
    found = versions.product_versions(spark, folder).orderBy("product_id", "version").collect()
    days = [(r.product_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_editions) for r in found]
    assert days == [
        ("A", 1, 1, 3, 2),
        ("A", 2, 3, 4, 1),
        ("A", 3, 4, None, 1),
        ("B", 1, 1, 2, 1),
        ("B", 2, 3, None, 2),
        ("C", 1, 1, None, 4),
        ("D", 1, 2, 3, 1),
    ]
