"""Product-level analyses: how catalogue products perform with shoppers.

Every function takes the catalogue (one row per product id, see
:func:`rosewater.operators.current.catalogue_rows`) and, where reviews matter, the
current reviews. Reviews are aggregated per product *before* any join, so the join
sees one row per product on both sides and the hot product, which holds a large
share of all reviews, is reduced by partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.functions.expressions import as_flag, cents, not_nan, ratio, strict_date
from rosewater.functions.lists import parse_list
from rosewater.operators import measures
from rosewater.operators.topk import top_n_per_group
from rosewater.plans.tables import catalogue, reviews_now
from rosewater.schemas import PRODUCT_FLAGS


def product_sums(reviews: DataFrame) -> DataFrame:
    """Per product id (exact text): the additive parts of the review measures."""
    return reviews.groupBy("product_id").agg(*measures.review_sums())


def product_performance(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each catalogue product with its review count, mean score, recommendation and
    helpfulness rates. Unreviewed products get ``n_reviews`` 0 and NULL rates;
    reviews of unknown products are left out."""
    sums = product_sums(reviews)
    return products.select(
        "product_id", "product_name", "brand_name", "primary_category", "loves_count"
    ).join(sums, "product_id", "left").select(
        "product_id",
        "product_name",
        "brand_name",
        "primary_category",
        "loves_count",
        *measures.finish(),
    )


def product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product performance over the clean tables published to the warehouse folder."""
    from rosewater.plans.warehouse import clean_tables

    products, reviews = clean_tables(spark, data_dir)
    return product_performance(products.transform(_catalogue_of_clean), reviews)


def _catalogue_of_clean(products: DataFrame) -> DataFrame:
    from rosewater.operators.current import catalogue_rows

    shown = ["product_id", "product_name", "brand_name", "primary_category", "loves_count", "price_usd"]
    return catalogue_rows(products.select(*shown))


def value_distribution(products: DataFrame) -> DataFrame:
    """Count and share of catalogue products per value of the category columns, the
    variation type and the highlight tags. Tags count once per product; a list that
    is NULL, empty or malformed adds nothing."""
    total = products.agg(F.count(F.lit(1))).scalar()
    scalar_cols = ["primary_category", "secondary_category", "tertiary_category", "variation_type"]
    scalars = products.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in scalar_cols
                ]
            )
        )
    )
    tags = products.select(
        F.lit("highlights").alias("column_name"),
        F.explode(F.array_distinct(parse_list("highlights"))).alias("value"),
    )
    counts = scalars.unionByName(tags).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("column_name", "value", "n", ratio(F.col("n"), total).alias("share"))


def numeric_histogram(products: DataFrame, column: str = "price_usd", width: float = 10.0) -> DataFrame:
    """Counts per fixed-width bin, closed below and open above, of a value rounded to
    cents. NULL, NaN and infinite values are skipped."""
    value = cents(column)
    bin_start = (F.floor(value / F.lit(width)) * F.lit(width)).cast("double")
    return (
        products.where(value.isNotNull())
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _catalogue_with_sums(products: DataFrame, reviews: DataFrame, *cols: str) -> DataFrame:
    return products.select("product_id", *cols).join(product_sums(reviews), "product_id", "left")


def brand_performance(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per brand id: its usual name, catalogue size, total loves and review measures."""
    names = (
        products.groupBy("brand_id", "brand_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("brand_id")
        .agg(
            F.min_by(
                "brand_name", F.struct((-F.col("n")).alias("n"), F.col("brand_name"))
            ).alias("brand_name")
        )
    )
    joined = _catalogue_with_sums(products, reviews, "brand_id", "loves_count")
    per_brand = joined.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.col("loves_count").cast("long")).alias("total_loves"),
        *measures.resum(),
    )
    joined = per_brand.alias("b").join(
        names.alias("n"), F.col("b.brand_id").eqNullSafe(F.col("n.brand_id")), "left"
    )
    return joined.select(
        F.col("b.brand_id").alias("brand_id"),
        F.col("n.brand_name").alias("brand_name"),
        "n_products",
        "total_loves",
        *measures.finish(),
    )


def category_performance(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review measures per (primary, secondary) category pair, per primary category and
    overall, as one rollup over per-product sums."""
    joined = _catalogue_with_sums(products, reviews, "primary_category", "secondary_category")
    rolled = joined.rollup("primary_category", "secondary_category").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_products"),
        *measures.resum(),
    )
    level = (
        F.when(F.col("gid") == 0, "pair").when(F.col("gid") == 1, "primary").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "primary_category",
        "secondary_category",
        "n_products",
        *measures.finish(helpful=False),
    )


def monthly_review_trend(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Monthly review volume, mean score and recommendation rate per primary category."""
    day = strict_date("submission_time")
    monthly = (
        reviews.where(day.isNotNull())
        .groupBy("product_id", F.trunc(day, "month").alias("month"))
        .agg(*measures.review_sums())
    )
    return (
        monthly.join(products.select("product_id", "primary_category"), "product_id")
        .groupBy("primary_category", "month")
        .agg(*measures.resum())
        .select("primary_category", "month", *measures.finish(helpful=False))
    )


def top_products_per_category(
    products: DataFrame, reviews: DataFrame, n: int = 10, min_reviews: int = 20
) -> DataFrame:
    """The ``n`` best-rated products per primary category among those with at least
    ``min_reviews`` reviews."""
    sums = product_sums(reviews).select(
        "product_id", *measures.finish(recommend=False, helpful=False)
    )
    eligible = sums.where((F.col("n_reviews") >= min_reviews) & F.col("avg_rating").isNotNull())
    ranked = eligible.join(products.select("product_id", "primary_category"), "product_id")
    return top_n_per_group(
        ranked,
        ["primary_category"],
        [F.col("avg_rating").desc(), F.col("n_reviews").desc(), F.col("product_id").asc()],
        n,
    ).select("primary_category", "rank", "product_id", "avg_rating", "n_reviews")


def price_band(column: str = "price_usd") -> F.Column:
    """Price band of a price rounded to cents: '0-10', '10-25', '25-50', '50-100',
    '100+', or 'unknown' for NULL and NaN."""
    raw = F.col(column).cast("double")
    p = cents(column)
    return (
        F.when(raw.isNull() | F.isnan(raw), "unknown")
        .when(p.isNull() & (raw > 0), "100+")
        .when(p.isNull(), "0-10")
        .when(p < 10, "0-10")
        .when(p < 25, "10-25")
        .when(p < 50, "25-50")
        .when(p < 100, "50-100")
        .otherwise("100+")
    )


def price_band_satisfaction(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review outcomes per catalogue price band."""
    joined = _catalogue_with_sums(products, reviews, "price_usd")
    return (
        joined.groupBy(price_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("n_products"), *measures.resum())
        .select("band", "n_products", *measures.finish())
    )


def catalogue_rating_drift(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored rating and review count of each product against the review rows."""
    joined = _catalogue_with_sums(products, reviews, "rating", "reviews")
    stored_rating = not_nan(F.col("rating").cast("double"))
    computed_rating = ratio(F.col("rating_sum"), F.col("rating_n"))
    computed_reviews = F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long")
    return joined.select(
        "product_id",
        stored_rating.alias("stored_rating"),
        F.col("reviews").alias("stored_reviews"),
        computed_rating.alias("computed_rating"),
        computed_reviews.alias("computed_reviews"),
        (computed_rating - stored_rating).alias("rating_gap"),
        (computed_reviews - F.col("reviews").cast("long")).alias("count_gap"),
    )


def flag_performance(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review outcomes of products per value (true, false, NULL) of each flag."""
    joined = _catalogue_with_sums(products, reviews, "loves_count", *PRODUCT_FLAGS)
    stacked = joined.select(
        "loves_count",
        *measures.SUM_COLUMNS,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("flag"), as_flag(c).alias("value"))
                    for c in PRODUCT_FLAGS
                ]
            )
        ),
    )
    return (
        stacked.groupBy("flag", "value")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.avg("loves_count").alias("avg_loves"),
            *measures.resum(),
        )
        .select("flag", "value", "n_products", "avg_loves", *measures.finish(helpful=False))
    )


def ingredients_of(column: str = "ingredients") -> F.Column:
    """Distinct ingredient names of a product's list: elements split on commas, pieces
    trimmed and lower-cased; empty pieces, headings ending in ':' and notes starting
    with '-' are ignored."""
    from rosewater.functions.expressions import strip_whitespace

    pieces = F.flatten(F.transform(parse_list(column), lambda e: F.split(e, ",", -1)))
    names = F.transform(pieces, lambda p: F.lower(strip_whitespace(p)))
    kept = F.filter(
        names,
        lambda x: (F.length(x) > 0) & ~x.endswith(":") & ~x.startswith("-"),
    )
    return F.array_distinct(kept)


def ingredient_frequency(products: DataFrame) -> DataFrame:
    """Products listing each ingredient, and their share of products with a list."""
    with_list = products.where(F.size(parse_list("ingredients")) > 0)
    total = with_list.agg(F.count(F.lit(1))).scalar()
    return (
        with_list.select(F.explode(ingredients_of()).alias("ingredient"))
        .groupBy("ingredient")
        .agg(F.count(F.lit(1)).alias("n_products"))
        .select("ingredient", "n_products", ratio(F.col("n_products"), total).alias("share"))
    )


def ingredient_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores of the products listing each ingredient."""
    per_product = products.select(
        "product_id", F.explode(ingredients_of()).alias("ingredient")
    ).join(product_sums(reviews), "product_id", "left")
    return (
        per_product.groupBy("ingredient")
        .agg(F.count(F.lit(1)).alias("n_products"), *measures.resum())
        .select("ingredient", "n_products", *measures.finish(helpful=False))
    )


def highlight_tag_performance(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Loves and review outcomes of the products carrying each highlight tag."""
    per_product = products.select(
        "product_id",
        "loves_count",
        F.explode(F.array_distinct(parse_list("highlights"))).alias("tag"),
    ).join(product_sums(reviews), "product_id", "left")
    return (
        per_product.groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.avg("loves_count").alias("avg_loves"),
            *measures.resum(),
        )
        .select("tag", "n_products", "avg_loves", *measures.finish(helpful=False))
    )


def out_of_stock_demand(
    products: DataFrame, reviews: DataFrame, n: int = 100, start: str = "2023-01-01", end: str = "2023-03-31"
) -> DataFrame:
    """The ``n`` most-loved out-of-stock products with their reviews dated in a window."""
    flagged = products.where(as_flag("is_out_of_stock"))
    order = [F.col("loves_count").desc(), F.col("product_id").asc()]
    top = flagged.select("product_id", "brand_name", "loves_count").orderBy(*order).limit(n)
    day = strict_date("submission_time")
    recent = (
        reviews.where((day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date")))
        .join(top.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_reviews_90d"))
    )
    return top.join(recent, "product_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "product_id",
        "brand_name",
        "loves_count",
        F.coalesce(F.col("n_reviews_90d"), F.lit(0)).cast("long").alias("n_reviews_90d"),
    )


def discount_depth(products: DataFrame) -> DataFrame:
    """Products on sale per primary category and the depth of their discounts."""
    price = F.col("price_usd").cast("double")
    sale = F.col("sale_price_usd").cast("double")
    on_sale = is_number(price) & is_number(sale) & (price > 0) & (sale < price)
    discount = F.when(on_sale, F.lit(1.0) - sale / price)
    return products.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(on_sale).alias("n_on_sale"),
        F.avg(discount).alias("avg_discount"),
        F.max(discount).alias("max_discount"),
    )


def is_number(c: F.Column) -> F.Column:
    """True for a number that is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def variation_price_spread(products: DataFrame) -> DataFrame:
    """Spread between the dearest and cheapest variation, per primary category."""
    counts = (
        (F.col("child_count") > 0)
        & F.col("child_max_price").isNotNull()
        & F.col("child_min_price").isNotNull()
    )
    spread = F.when(counts, F.col("child_max_price") - F.col("child_min_price"))
    return products.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(counts).alias("n_with_variations"),
        F.avg(F.when(counts, F.col("child_count"))).alias("avg_child_count"),
        F.avg(spread).alias("avg_spread"),
        F.max(spread).alias("max_spread"),
    )


def product_rank_within_brand(products: DataFrame) -> DataFrame:
    """Dense rank of each product's loves within its brand, and its share of them.

    The rank is computed over the brand's distinct loves counts rather than over its
    products, so a brand with very many products still sorts only distinct values.
    A NULL brand id is a brand of its own.
    """
    levels = products.select("brand_id", "loves_count").distinct()
    ranks = levels.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("brand_id").orderBy(F.col("loves_count").desc())),
    ).alias("r")
    totals = (
        products.groupBy("brand_id")
        .agg(F.sum(F.col("loves_count").cast("long")).alias("brand_loves"))
        .alias("t")
    )
    p = products.select("product_id", "brand_id", "loves_count").alias("p")
    joined = p.join(
        ranks,
        F.col("p.brand_id").eqNullSafe(F.col("r.brand_id"))
        & F.col("p.loves_count").eqNullSafe(F.col("r.loves_count")),
        "left",
    ).join(totals, F.col("p.brand_id").eqNullSafe(F.col("t.brand_id")), "left")
    return joined.select(
        F.col("p.product_id").alias("product_id"),
        F.col("p.brand_id").alias("brand_id"),
        F.col("p.loves_count").alias("loves_count"),
        F.col("r.rank").cast("int").alias("rank"),
        ratio(F.col("p.loves_count"), F.col("t.brand_loves")).alias("loves_share"),
    )


def price_per_ounce(products: DataFrame) -> DataFrame:
    """Unit prices per ounce, from the first '<number> oz' in the size text."""
    ounces = F.regexp_extract("size", r"(?i)([0-9]+(?:\.[0-9]*)?) *oz", 1)
    oz = F.when(ounces != "", ounces.try_cast("double"))
    price = F.col("price_usd").cast("double")
    counts = (oz > 0) & is_number(price) & (price > 0)
    unit = F.when(counts, price / oz)
    return products.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(counts).alias("n_sized"),
        F.min(unit).alias("min_unit_price"),
        F.avg(unit).alias("avg_unit_price"),
        F.max(unit).alias("max_unit_price"),
    )


def approx_price_quantiles(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per primary category; each is an actual price.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy`` of the group), so a category of any size is summarised in
    bounded memory.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    price = not_nan(F.col("price_usd").cast("double"))
    per_cat = (
        products.where(price.isNotNull())
        .groupBy("primary_category")
        .agg(
            F.percentile_approx(price, qs, accuracy).alias("prices"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_cat.select(
        "primary_category",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("prices").alias("price"))
        ),
        "n",
    ).select("primary_category", "q", "price", "n")


def segment_category_preference(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Which primary categories each skin type reviews, its share and mean score."""
    from rosewater.functions.expressions import normalise_profile

    per_product = reviews.groupBy(
        "product_id", normalise_profile("skin_type").alias("skin_type")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c"))
    joined = per_product.join(products.select("product_id", "primary_category"), "product_id")
    grouped = joined.groupBy("skin_type", "primary_category").agg(
        F.sum("n").alias("n_reviews"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    segment = Window.partitionBy("skin_type")
    return grouped.select(
        "skin_type",
        "primary_category",
        "n_reviews",
        ratio(F.col("n_reviews"), F.sum("n_reviews").over(segment)).alias("share_of_segment"),
        ratio(F.col("s"), F.col("c")).alias("avg_rating"),
    )


def top_products_per_skin_type(
    products: DataFrame, reviews: DataFrame, n: int = 5, min_reviews: int = 10
) -> DataFrame:
    """The ``n`` products best rated by each skin type, among pairs with enough reviews."""
    from rosewater.functions.expressions import normalise_profile

    known = reviews.join(products.select("product_id").distinct(), "product_id", "left_semi")
    pairs = (
        known.where(F.col("rating").isNotNull())
        .withColumn("skin_type", normalise_profile("skin_type"))
        .where(F.col("skin_type").isNotNull())
        .groupBy("skin_type", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
        .where(F.col("n") >= min_reviews)
    )
    return top_n_per_group(
        pairs,
        ["skin_type"],
        [F.col("avg_rating").desc(), F.col("n").desc(), F.col("product_id").asc()],
        n,
    ).select("skin_type", "rank", "product_id", "n", "avg_rating")


# Jobs over a data folder of raw tables.


def _with_reviews(fn, *columns: str):
    """A job over the catalogue and the current reviews. ``columns`` name what it reads of the
    catalogue: rows of one product are reduced to one as a whole, so Spark cannot tell by
    itself."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(catalogue(spark, data_dir, *columns), reviews_now(spark, data_dir))

    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


def _catalogue_only(fn, *columns: str):
    """A job over the catalogue, of which it reads ``columns``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(catalogue(spark, data_dir, *columns))

    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


value_distribution_job = _catalogue_only(
    value_distribution, "primary_category", "secondary_category", "tertiary_category", "variation_type", "highlights"
)
numeric_histogram_job = _catalogue_only(numeric_histogram, "price_usd")
brand_performance_job = _with_reviews(brand_performance, "brand_id", "brand_name")
category_performance_job = _with_reviews(category_performance, "primary_category", "secondary_category")
monthly_review_trend_job = _with_reviews(monthly_review_trend, "primary_category")
top_products_per_category_job = _with_reviews(top_products_per_category, "primary_category")
price_band_satisfaction_job = _with_reviews(price_band_satisfaction, "price_usd")
catalogue_rating_drift_job = _with_reviews(catalogue_rating_drift, "rating", "reviews")
flag_performance_job = _with_reviews(flag_performance, *PRODUCT_FLAGS)
ingredient_frequency_job = _catalogue_only(ingredient_frequency, "ingredients")
ingredient_rating_job = _with_reviews(ingredient_rating, "ingredients")
highlight_tag_performance_job = _with_reviews(highlight_tag_performance, "highlights")
out_of_stock_demand_job = _with_reviews(out_of_stock_demand, "brand_name", "is_out_of_stock")
discount_depth_job = _catalogue_only(discount_depth, "primary_category", "sale_price_usd")
variation_price_spread_job = _catalogue_only(
    variation_price_spread, "primary_category", "child_count", "child_max_price", "child_min_price"
)
product_rank_within_brand_job = _catalogue_only(product_rank_within_brand, "brand_id")
price_per_ounce_job = _catalogue_only(price_per_ounce, "primary_category", "size")
approx_price_quantiles_job = _catalogue_only(approx_price_quantiles, "primary_category")
segment_category_preference_job = _with_reviews(segment_category_preference, "primary_category")


def top_products_per_skin_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best products per skin type; reviews must match a catalogue id exactly."""
    from rosewater.plans.tables import raw_products

    return top_products_per_skin_type(raw_products(spark, data_dir), reviews_now(spark, data_dir))

