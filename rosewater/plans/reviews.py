"""Review-level analyses: reviewers, scores, texts and time.

Every function takes current reviews (or all landed rows where stated) and returns
a lazy DataFrame. Groupings by product or author rely on map-side partial
aggregation, so hot products and prolific authors are reduced before the shuffle;
top-k per group uses ``row_number`` limits, which Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosewater.functions.expressions import (
    WHITESPACE_CLASS,
    as_flag,
    ratio,
    strict_date,
    strip_whitespace,
    utc_date,
)
from rosewater.operators import measures
from rosewater.operators.sketches import distinct_estimate, heavy_hitters, quantiles_per_group
from rosewater.operators.topk import top_n_distinct_per_group, top_n_per_group
from rosewater.plans.tables import raw_reviews, reviews_now
from rosewater.schemas import PROFILE_COLUMNS

WORD_PATTERN = rf"[^{WHITESPACE_CLASS[1:-1]}]+"


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per author id (NULL one group): volume, products, scores, rates and active span."""
    day = strict_date("submission_time")
    return reviews.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        *measures.measures()[1:],
        F.min(day).alias("first_review"),
        F.max(day).alias("last_review"),
    )


def reviewer_segments(reviews: DataFrame) -> DataFrame:
    """Review measures per value of each reviewer profile column, in one pass."""
    stacked = reviews.select(
        "author_id",
        "rating",
        "is_recommended",
        "total_pos_feedback_count",
        "total_feedback_count",
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in PROFILE_COLUMNS]
            )
        ),
    )
    return stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("author_id").alias("n_authors"),
        *measures.measures()[1:],
    )


def rating_histogram_per_product(reviews: DataFrame) -> DataFrame:
    """Rows per (product id, star score) and their share of the product's rows."""
    counts = reviews.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_product = Window.partitionBy("product_id")
    return counts.select(
        "product_id", "rating", "n", ratio(F.col("n"), F.sum("n").over(per_product)).alias("share")
    )


def most_helpful_reviews(reviews: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` reviews per product with the most positive feedback.

    Exact repeats inside a landing tie on every order column (a file's rows are
    identified by ``source_file`` and ``review_id``) and are taken once.
    """
    order = [
        F.col("total_pos_feedback_count").desc(),
        F.col("total_neg_feedback_count").asc(),
        F.col("source_file").asc(),
        F.col("review_id").asc(),
    ]
    return top_n_distinct_per_group(reviews, ["product_id"], order, n).select(
        "product_id",
        F.col("rank").cast("int").alias("rank"),
        "source_file",
        "review_id",
        "total_pos_feedback_count",
        "total_neg_feedback_count",
        "review_title",
    )


def recommendation_by_rating(reviews: DataFrame) -> DataFrame:
    """How often reviewers recommend at each star score."""
    flag = as_flag("is_recommended")
    return (
        reviews.groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count(flag).alias("n_flagged"),
            F.count_if(flag).alias("n_recommended"),
        )
        .withColumn("recommend_rate", ratio(F.col("n_recommended"), F.col("n_flagged")))
    )


def text_length(column: str = "review_text") -> F.Column:
    """Length in Unicode code points."""
    return F.length(column).cast("long")


def word_count(column: str = "review_text") -> F.Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(F.col(column), F.lit(WORD_PATTERN)).cast("long")


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Characters and words of review texts per star score."""
    words = word_count()
    has_text = F.col("review_text").isNotNull() & (words > 0)
    chars = F.when(has_text, text_length())
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(has_text).alias("n_with_text"),
        F.avg(chars).alias("avg_chars"),
        F.avg(F.when(has_text, words)).alias("avg_words"),
        F.max(chars).alias("max_chars"),
    )


def letter_words(column: str = "review_text", min_letters: int = 3) -> F.Column:
    """Maximal runs of Unicode letters, lower-cased, of at least ``min_letters`` letters."""
    runs = F.regexp_extract_all(F.col(column), F.lit(r"\p{L}+"), 0)
    return F.transform(F.filter(runs, lambda w: F.length(w) >= min_letters), F.lower)


def review_term_frequency(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words per star score, with the rows holding them.

    Each row is exploded once into its words (counting occurrences) and its distinct
    words (counting rows), so a single scan feeds one partial aggregation.
    """
    words = letter_words()
    tokens = reviews.where(F.col("rating").isNotNull()).select(
        "rating",
        F.inline(
            F.concat(
                F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("rows"))),
                F.transform(
                    F.array_distinct(words),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("rows")),
                ),
            )
        ),
    )
    counts = tokens.groupBy("rating", "word").agg(
        F.sum("occ").cast("long").alias("n_occurrences"), F.sum("rows").cast("long").alias("n_reviews")
    )
    return top_n_per_group(
        counts, ["rating"], [F.col("n_occurrences").desc(), F.col("word").asc()], n
    ).select("rating", F.col("rank").cast("int").alias("rank"), "word", "n_occurrences", "n_reviews")


def mentions(term: str, column: str) -> F.Column:
    """True when ``term`` occurs in the column as a whole word, in any letter case."""
    quoted = term.replace("\\E", "\\E\\\\E\\Q")
    return F.coalesce(
        F.col(column).rlike(rf"(?iu)(?<!\p{{L}})\Q{quoted}\E(?!\p{{L}})"), F.lit(False)
    )


def review_keyword_search(reviews: DataFrame, term: str = "sticky") -> DataFrame:
    """Reviews per product mentioning ``term`` in the title or text, and their share."""
    hit = mentions(term, "review_title") | mentions(term, "review_text")
    counts = reviews.groupBy("product_id").agg(
        F.count_if(hit).alias("n_mentions"), F.count(F.lit(1)).alias("n_reviews")
    )
    return counts.where(F.col("n_mentions") > 0).withColumn(
        "share", ratio(F.col("n_mentions"), F.col("n_reviews"))
    )


def reviewer_profile_conflicts(reviews: DataFrame) -> DataFrame:
    """Authors whose normalised profile values differ between their reviews."""
    stacked = reviews.where(F.col("author_id").isNotNull()).select(
        "author_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.lower(strip_whitespace(c)).alias("value"))
                    for c in PROFILE_COLUMNS
                ]
            )
        ),
    )
    values = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("author_id", "attribute")
        .agg(F.collect_set("value").alias("values"))
    )
    return values.where(F.size("values") > 1).select(
        "author_id",
        "attribute",
        F.size("values").cast("long").alias("n_values"),
        F.sort_array("values").alias("values"),
    )


def _dated(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_date", strict_date("submission_time")).where(
        F.col("review_date").isNotNull()
    )


def repeat_reviewers_per_product(reviews: DataFrame) -> DataFrame:
    """Author-product pairs reviewed on two or more days, with the change in score."""
    daily = (
        _dated(reviews)
        .where(F.col("author_id").isNotNull())
        .groupBy("author_id", "product_id", "review_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            ratio(F.sum("rating"), F.count("rating")).alias("day_mean"),
        )
    )
    pairs = daily.groupBy("author_id", "product_id").agg(
        F.sum("n").cast("long").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.max_by("day_mean", "review_date").alias("last_mean"),
        F.min_by("day_mean", "review_date").alias("first_mean"),
    )
    return pairs.where(F.col("n_days") >= 2).select(
        "author_id",
        "product_id",
        "n_reviews",
        "n_days",
        "first_date",
        "last_date",
        (F.col("last_mean") - F.col("first_mean")).alias("rating_change"),
    )


def reviewer_cohort_retention(reviews: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly first-review cohorts and the share of each active k months later."""
    dated = _dated(reviews).where(F.col("author_id").isNotNull())
    months = dated.select("author_id", F.trunc("review_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("author_id").agg(F.min("month").alias("cohort_month"))
    last_month = months.agg(F.max("month")).scalar()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "author_id")
        .withColumn("k", F.months_between("month", "cohort_month").cast("int"))
        .where(F.col("k").between(0, horizon))
        .groupBy("cohort_month", "k")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k")
    ).where(F.add_months("cohort_month", F.col("k")) <= last_month)
    return grid.join(active, ["cohort_month", "k"], "left").select(
        "cohort_month",
        "k",
        "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
        ratio(F.coalesce(F.col("active"), F.lit(0)), F.col("cohort_size")).alias("retention"),
    )


def rolling_product_rating(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per product and review day: that day's count and the trailing window's count and
    mean score. Rows are first reduced to one per product and day, so the window
    sorts at most one row per day of a product's history."""
    daily = (
        _dated(reviews)
        .groupBy("product_id", F.col("review_date").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("n_day"),
            F.sum("rating").alias("s"),
            F.count("rating").alias("c"),
        )
    )
    w = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("d"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "product_id",
        "d",
        "n_day",
        F.sum("n_day").over(w).alias("n_30d"),
        ratio(F.sum("s").over(w), F.sum("c").over(w)).alias("avg_rating_30d"),
    )


def review_latency_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per whole-day delay between submission and landing, with the cumulative
    share. The cumulative window runs over distinct delays, a small domain."""
    lag = F.datediff(utc_date("landed_at"), F.col("review_date")).cast("int")
    counts = _dated(reviews).groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return counts.select(
        "lag_days",
        "n",
        ratio(F.sum("n").over(upto), F.sum("n").over(total)).alias("cumulative_share"),
    )


def trending_products(reviews: DataFrame, n: int = 50, min_recent: int = 10, days: int = 30) -> DataFrame:
    """Products whose reviews in the last ``days`` days grew most over the ``days`` before."""
    dated = _dated(reviews)
    latest = dated.agg(F.max("review_date")).scalar()
    age = F.datediff(latest, F.col("review_date"))
    counts = dated.groupBy("product_id").agg(
        F.count_if(age.between(0, days - 1)).alias("recent"),
        F.count_if(age.between(days, 2 * days - 1)).alias("previous"),
    )
    eligible = counts.where(F.col("recent") >= min_recent).withColumn(
        "growth", (F.col("recent") - F.col("previous")) / (F.col("previous") + F.lit(1)).cast("double")
    )
    order = [F.col("growth").desc(), F.col("recent").desc(), F.col("product_id").asc()]
    top = eligible.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "product_id",
        "recent",
        "previous",
        "growth",
    )


def heavy_hitter_authors(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Authors writing at least ``share`` of all current reviews, with their counts."""
    return heavy_hitters(reviews, "author_id", share).select(
        "author_id", F.col("count").alias("est_count"), F.col("share")
    )


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per product: exact row count and an estimate of its distinct authors."""
    return distinct_estimate(reviews, "product_id", "author_id").select(
        "product_id", "n_reviews", F.col("estimate").alias("est_authors")
    )


def approx_review_length_percentiles(reviews: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of text length per star score."""
    texts = reviews.where(F.col("review_text").isNotNull()).withColumn("length", text_length())
    return quantiles_per_group(texts, ["rating"], "length", [0.5, 0.95]).select(
        "rating", "q", F.col("value").cast("long").alias("length"), "n"
    )


def stratified_review_sample(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the rows of every star score, chosen at random.

    Selection hashes each row's identity and copy number with the seed, so it does not
    depend on partitioning or row order: the same seed always draws the same sample,
    also when a task is re-run after an executor loss. Exact repeats are drawn one by
    one. Every group is sampled at the same rate, so each contributes about
    ``fraction`` of its rows.
    """
    scale, identity = 1 << 40, ["source_file", "landed_at", "review_id"]
    u = F.pmod(F.xxhash64(F.lit(seed), *identity, "copy"), F.lit(scale))
    copies = reviews.groupBy(*identity).agg(F.count(F.lit(1)).cast("int").alias("n"))
    drawn = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).where(u < F.lit(int(fraction * scale)))
    taken = drawn.groupBy(*identity).agg(F.count(F.lit(1)).cast("int").alias("taken")).alias("t")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in identity]
    found = reviews.alias("r").join(taken, same).select("r.*", "taken").dropDuplicates(identity)
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "taken"))).select(*reviews.columns)


def _current(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(reviews_now(spark, data_dir))

    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


def _all_landings(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(raw_reviews(spark, data_dir))

    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


reviewer_activity_job = _current(reviewer_activity)
reviewer_segments_job = _current(reviewer_segments)
rating_histogram_per_product_job = _current(rating_histogram_per_product)
most_helpful_reviews_job = _current(most_helpful_reviews)
recommendation_by_rating_job = _current(recommendation_by_rating)
review_length_by_rating_job = _current(review_length_by_rating)
review_term_frequency_job = _current(review_term_frequency)
review_keyword_search_job = _current(review_keyword_search)
reviewer_profile_conflicts_job = _current(reviewer_profile_conflicts)
repeat_reviewers_per_product_job = _current(repeat_reviewers_per_product)
reviewer_cohort_retention_job = _current(reviewer_cohort_retention)
rolling_product_rating_job = _current(rolling_product_rating)
review_latency_distribution_job = _current(review_latency_distribution)
trending_products_job = _current(trending_products)
heavy_hitter_authors_job = _current(heavy_hitter_authors)
approx_distinct_reviewers_job = _all_landings(approx_distinct_reviewers)
approx_review_length_percentiles_job = _current(approx_review_length_percentiles)
stratified_review_sample_job = _current(stratified_review_sample)
