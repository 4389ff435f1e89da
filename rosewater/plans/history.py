"""Jobs over the editions of the catalogue: brands whose id changed, supplier delays, how
fast products gather reviews and how reviews respond to price changes.

Reviews are summed per product, or per product and day, before they meet the catalogue,
so a product with very many reviews is one row, or one row a day, in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.functions.expressions import ratio, strict_date, utc_date, utc_midnight
from rosewater.operators.measures import finish, resum, review_sums
from rosewater.plans.tables import raw_reviews, read_table, reviews_now

#: Eight digits in a row, neither more nor fewer: the date in a file's name.
NAME_DATE = r"(?<![0-9])([0-9]{8})(?![0-9])"


def canonical_brands(history: DataFrame) -> DataFrame:
    """``brand_id, brand`` with the spelling on most of the id's rows, ties to the smallest."""
    spellings = history.where(F.col("brand_id").isNotNull()).groupBy("brand_id", "brand_name")
    rank = F.struct(F.col("brand_name").isNull(), -F.col("n"), F.col("brand_name"))
    return spellings.agg(F.count(F.lit(1)).alias("n")).groupBy("brand_id").agg(
        F.min_by("brand_name", rank).alias("brand")
    )


def brand_canonical_rollup(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Brand performance by canonical spelling, so a brand whose id changed is one brand.
    A product belongs to the brand of its latest edition."""
    brands = canonical_brands(history)
    ids = brands.groupBy("brand").agg(F.sort_array(F.collect_list("brand_id")).alias("brand_ids"))
    latest = F.max_by(F.struct("brand_id", "brand_name", "loves_count"), "landed_at").alias("latest")
    products = history.groupBy("product_id").agg(latest).select("product_id", "latest.*")
    sums = reviews.groupBy("product_id").agg(*review_sums())
    per_brand = (
        products.join(brands, "brand_id", "left")
        .join(sums, "product_id", "left")
        .groupBy(F.coalesce("brand", "brand_name").alias("brand_name"))
        .agg(F.count(F.lit(1)).alias("n_products"), F.sum("loves_count").alias("total_loves"), *resum())
    )
    none = F.array().cast("array<bigint>")
    return per_brand.join(ids, F.col("brand_name").eqNullSafe(F.col("brand")), "left").select(
        "brand_name", F.coalesce("brand_ids", none).alias("brand_ids"), "n_products", "total_loves", *finish()
    )


def landing_freshness(*landed: DataFrame) -> DataFrame:
    """Hours from the date in each source file's name to the file's first landing."""
    first = None
    for rows in landed:
        files = rows.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(F.min("landed_at").alias("at"))
        first = files if first is None else first.unionByName(files)
    digits = F.nullif(F.regexp_extract("source_file", NAME_DATE, 1), F.lit(""))
    dated = first.groupBy("source_file").agg(F.min("at").alias("first_landed_at")).withColumn(
        "file_date", F.try_to_date(digits, "yyyyMMdd")
    )
    late = F.unix_micros("first_landed_at") - F.unix_micros(utc_midnight("file_date"))
    return dated.select("source_file", "file_date", "first_landed_at", (late / 3.6e9).alias("delay_hours"))


def product_review_velocity(history: DataFrame, reviews: DataFrame, marks: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """Days from a product's first edition to its 10th, 50th and 100th dated review. Exact
    repeats of a review count once."""
    listed = history.groupBy("product_id").agg(utc_date(F.min("landed_at")).alias("first_listed"))
    dated = reviews.select("product_id", "source_file", "landed_at", "review_id", strict_date("submission_time").alias("day"))
    daily = dated.where(F.col("day").isNotNull()).distinct().groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("product_id").orderBy("day"))
    reached = daily.withColumn("so_far", so_far).groupBy("product_id").agg(
        F.sum("n").alias("n_reviews"),
        *[F.min(F.when(F.col("so_far") >= m, F.col("day"))).alias(f"day_{m}") for m in marks],
    )
    return listed.join(reached, "product_id", "left").select(
        "product_id",
        "first_listed",
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        *[F.datediff(f"day_{m}", "first_listed").alias(f"days_to_{m}") for m in marks],
    )


def price_change_response(history: DataFrame, reviews: DataFrame, days: int = 30) -> DataFrame:
    """Reviews in the ``days`` before each price change and in the ``days`` from it on."""
    priced = history.where(F.col("price_usd").isNotNull() & ~F.isnan("price_usd"))
    priced = priced.select("product_id", "landed_at", "price_usd").distinct()
    old = F.lag("price_usd").over(Window.partitionBy("product_id").orderBy("landed_at"))
    changes = priced.withColumn("old_price", old).where(F.col("old_price") != F.col("price_usd")).select(
        "product_id",
        F.col("landed_at").alias("changed_at"),
        "old_price",
        F.col("price_usd").alias("new_price"),
        utc_date("landed_at").alias("changed_on"),
    )
    daily = (
        reviews.withColumn("day", strict_date("submission_time"))
        .where(F.col("day").isNotNull())
        .groupBy(F.col("product_id").alias("reviewed"), "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("rating").cast("long")).alias("stars"),
            F.count("rating").alias("rated"),
        )
    )
    age = F.datediff("day", "changed_on")
    near = (F.col("product_id") == F.col("reviewed")) & age.between(-days, days - 1)
    sums = {
        f"{part}_{when}": F.sum(F.when(side, F.col(part)))
        for when, side in (("before", age < 0), ("after", age >= 0))
        for part in ("n", "stars", "rated")
    }
    keys = ["product_id", "changed_at", "old_price", "new_price"]
    found = changes.join(daily, near, "left").groupBy(*keys).agg(*[c.alias(name) for name, c in sums.items()])
    return found.select(
        *keys,
        *[F.coalesce(f"n_{w}", F.lit(0)).cast("long").alias(f"n_{w}") for w in ("before", "after")],
        *[ratio(F.col(f"stars_{w}"), F.col(f"rated_{w}")).alias(f"avg_rating_{w}") for w in ("before", "after")],
    )


def brand_canonical_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does each brand do, whatever ids it has had?"""
    return brand_canonical_rollup(read_table(spark, data_dir, "catalogue_history"), reviews_now(spark, data_dir))


def review_landing_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late do suppliers deliver review and catalogue files?"""
    return landing_freshness(raw_reviews(spark, data_dir), read_table(spark, data_dir, "catalogue_history"))


def product_review_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast do products gather reviews after their launch?"""
    return product_review_velocity(read_table(spark, data_dir, "catalogue_history"), reviews_now(spark, data_dir))


def price_change_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do reviews and scores change when a price does?"""
    return price_change_response(read_table(spark, data_dir, "catalogue_history"), reviews_now(spark, data_dir))
