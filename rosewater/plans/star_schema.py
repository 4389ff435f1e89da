"""The warehouse as a star: a fact table of reviews with product, reviewer and date dimensions.

Products and reviewers get a key when they first appear and keep it for good: keys are kept
apart from the star and only ever added to, so a rebuilt star can be joined with whatever
was exported from an earlier one. New keys follow the greatest one so far, with gaps. Dates
are their own keys. Key 0 is the unknown member of each dimension.

A star is written whole and checked before it counts: every fact must find exactly one row
in each dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosewater.functions.expressions import as_flag, strict_date
from rosewater.operators.current import catalogue_rows
from rosewater.plans.tables import raw_products, reviews_now
from rosewater.schemas import PROFILE_COLUMNS
from rosewater.session import fresh_dir
from rosewater.sources.batches import BatchTable

UNKNOWN = 0
DIMENSIONS = {"product": "product_key", "reviewer": "author_key", "date": "date_key"}
PRODUCT = "product_key long, product_id string, product_name string, brand_name string, primary_category string, price_usd float"
REVIEWER = "author_key long, author_id long, skin_tone string, eye_color string, skin_type string, hair_color string"
DATE = "date_key long, review_date date, year int, month int, day int, weekday int"
FACT = (
    "source_file string, review_id int, product_id string, author_id long, review_date date, product_key long, "
    "author_key long, date_key long, rating int, recommended boolean, positive_feedback int, total_feedback int"
)


def add_keys(keys: BatchTable, part: str, members: DataFrame) -> DataFrame:
    """``key`` and the member for everything in the one column of ``members``, NULL left out.
    Members without a key get one; the others keep theirs."""
    (member,) = members.schema.fields
    schema = f"key long, {member.name} {member.dataType.simpleString()}"
    known = keys.read(part, schema)
    new = members.where(F.col(member.name).isNotNull()).distinct().join(known, member.name, "left_anti")
    greatest = known.agg(F.max("key")).first()[0] or UNKNOWN
    new = new.select((F.monotonically_increasing_id() + F.lit(greatest + 1)).alias("key"), member.name)
    if not new.isEmpty():
        keys.add({part: new})
    return keys.read(part, schema)


def _with_unknown(rows: DataFrame, schema: str) -> DataFrame:
    empty = [UNKNOWN, *[None] * (len(rows.columns) - 1)]
    return rows.unionByName(rows.sparkSession.createDataFrame([empty], schema))


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _check(star: dict[str, DataFrame]) -> None:
    for dimension, key in DIMENSIONS.items():
        keys = star[dimension].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        used = star["fact"].groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
        lost = used.join(keys, key, "left").where(F.coalesce("rows", F.lit(0)) != 1)
        n = lost.agg(F.sum("facts")).first()[0]
        if n:
            raise ValueError(f"{n} reviews do not find exactly one row of the {dimension} dimension")


def refresh_star(spark: SparkSession, products: DataFrame, reviews: DataFrame, warehouse_dir: str) -> None:
    """Replaces the star by one of the catalogue ``products`` and the current ``reviews``."""
    product_keys = add_keys(BatchTable(spark, f"{warehouse_dir}/product_keys"), "keys", products.select("product_id"))
    author_keys = add_keys(BatchTable(spark, f"{warehouse_dir}/author_keys"), "keys", reviews.select("author_id"))
    product = product_keys.join(catalogue_rows(products.select("loves_count", *_names(PRODUCT)[1:])), "product_id")
    product = product.withColumnRenamed("key", "product_key").select(*_names(PRODUCT))

    newest = F.max_by(F.struct(*PROFILE_COLUMNS), F.struct("landed_at", "source_file", "review_id")).alias("profile")
    profiles = reviews.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(newest)
    reviewer = author_keys.join(profiles, "author_id", "left").select(F.col("key").alias("author_key"), "author_id", "profile.*")

    day = F.col("review_date")
    date_key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    dates = reviews.select(strict_date("submission_time").alias("review_date")).where(day.isNotNull()).distinct()
    date = dates.select(
        date_key.cast("long").alias("date_key"),
        "review_date",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("weekday"),
    )

    fact = (
        reviews.select(
            "source_file",
            "review_id",
            "product_id",
            "author_id",
            strict_date("submission_time").alias("review_date"),
            "rating",
            as_flag("is_recommended").alias("recommended"),
            F.col("total_pos_feedback_count").alias("positive_feedback"),
            F.col("total_feedback_count").alias("total_feedback"),
        )
        .join(product.select("product_id", "product_key"), "product_id", "left")
        .join(author_keys.withColumnRenamed("key", "author_key"), "author_id", "left")
        .withColumn("date_key", date_key.cast("long"))
        .fillna(UNKNOWN, list(DIMENSIONS.values()))
    )
    star = {
        "product": _with_unknown(product, PRODUCT),
        "reviewer": _with_unknown(reviewer, REVIEWER),
        "date": _with_unknown(date, DATE),
        "fact": fact.select(*_names(FACT)),
    }
    BatchTable(spark, f"{warehouse_dir}/star").add(star, whole=True, check=_check)


def read_star(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables ``fact``, ``product``, ``reviewer`` and ``date`` of the newest star."""
    star = BatchTable(spark, f"{warehouse_dir}/star")
    schemas = {"fact": FACT, "product": PRODUCT, "reviewer": REVIEWER, "date": DATE}
    return {name: star.read(name, schema, newest_only=True) for name, schema in schemas.items()}


def review_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the star of the current reviews and returns its fact table."""
    warehouse = fresh_dir(spark, "star")
    refresh_star(spark, raw_products(spark, data_dir), reviews_now(spark, data_dir), warehouse)
    return read_star(spark, warehouse)["fact"]
