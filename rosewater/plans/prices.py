"""The catalogue price in force when each review was written.

A price holds from the day of its edition to the day before the product's next priced one.
Those spans are cut at month ends and reviews look theirs up by product and month, so a
product with very many reviews is spread over as many groups as it has months, and a
review meets the few prices of one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.functions.expressions import not_nan, strict_date, utc_date
from rosewater.plans.tables import read_table, reviews_now


def _priced(history: DataFrame) -> DataFrame:
    return history.where(F.col("price_usd").isNotNull() & ~F.isnan("price_usd"))


def _last_day(history: DataFrame) -> Column:
    """The day of the last priced edition, after which no price changes."""
    return _priced(history).agg(utc_date(F.max("landed_at"))).scalar()


def price_spans(history: DataFrame) -> DataFrame:
    """``product_id, month, from_day, until, catalogue_price, priced_at``: the price on the days
    from ``from_day`` to before ``until`` (NULL: for good) that lie in ``month``. Of several
    editions on one day the last one counts."""
    newest = F.max_by(F.struct(F.col("price_usd").alias("catalogue_price"), F.col("landed_at").alias("priced_at")), "landed_at")
    days = _priced(history).groupBy("product_id", utc_date("landed_at").alias("from_day")).agg(newest.alias("price"))
    until = F.lead("from_day").over(Window.partitionBy("product_id").orderBy("from_day"))
    months = F.sequence(
        F.trunc("from_day", "month"), F.trunc(F.coalesce(F.date_sub("until", 1), _last_day(history)), "month"), F.expr("INTERVAL 1 MONTH")
    )
    return days.withColumn("until", until).select(
        "product_id", F.explode(months).alias("month"), "from_day", "until", "price.catalogue_price", "price.priced_at"
    )


def price_as_of(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per review with the price copied into it, the catalogue price in force on its
    day and the gap between them. Without a valid date or an earlier price both the
    catalogue price and the gap are NULL."""
    spans = price_spans(history).alias("p")
    # A later review finds the price of the last month that has any.
    looked_up = F.when(F.col("review_date").isNotNull(), F.least("review_date", _last_day(history)))

    def as_double(price: Column) -> Column:
        return price.cast("double")

    dated = reviews.select(
        "source_file",
        "review_id",
        "product_id",
        strict_date("submission_time").alias("review_date"),
        not_nan("price_usd").cast("float").alias("review_price"),
    ).withColumn("looked_up", looked_up).alias("r")
    in_force = (
        (F.col("r.product_id") == F.col("p.product_id"))
        & (F.trunc("r.looked_up", "month") == F.col("p.month"))
        & (F.col("r.looked_up") >= F.col("p.from_day"))
        & (F.col("p.until").isNull() | (F.col("r.looked_up") < F.col("p.until")))
    )
    return dated.join(spans, in_force, "left").select(
        "source_file",
        "review_id",
        "r.product_id",
        "review_date",
        "review_price",
        "catalogue_price",
        "priced_at",
        (as_double(F.col("review_price")) - as_double(F.col("catalogue_price"))).alias("price_gap"),
    )


def review_price_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reviews carry another price than the catalogue had that day?"""
    return price_as_of(read_table(spark, data_dir, "catalogue_history"), reviews_now(spark, data_dir))
