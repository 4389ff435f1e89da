"""Parsers on very long values, and plans that leave the review rows in place."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from rosewater.functions.lists import parse_list
from rosewater.operators.current import current_reviews
from rosewater.plans import catalogue
from rosewater.sources.csv_records import split_record


def test_long_list(spark):
    text = "[" + ", ".join(["'Water'"] * 20_000) + "]"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.size(parse_list("t"))).first()[0] == 20_000


def test_long_record(spark):
    line = 'a,"' + "b, " * 30_000 + '",,c'
    df = spark.createDataFrame([(line,), ("",), (",",)], "line string")
    assert [len(r[0]) for r in df.select(split_record(F.col("line"))).collect()] == [4, 1, 2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_reviews_are_not_shuffled(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/user_reviews.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = _plan(current_reviews(reviews).select("review_text"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined = plan[: plan.index("InMemoryTableScan")]
    assert "BroadcastHashJoin" in joined and "Exchange hashpartitioning" not in joined


def test_histogram_reads_three_columns(spark, sf001):
    plan = _plan(catalogue.numeric_histogram_job(spark, sf001))
    schema = plan[plan.index("ReadSchema") :].splitlines()[0]
    assert schema.count(":") - 1 == 3, schema
