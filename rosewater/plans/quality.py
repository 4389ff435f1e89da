"""Data-quality jobs: profiles, audits, duplicates, validation and previews.

These read the raw tables (all rows, every landing) unless stated, because their
point is to show what the loaders receive before any reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rosewater.functions.expressions import (
    as_flag,
    helpfulness,
    not_nan,
    quote_wrap,
    strict_date,
    strip_whitespace,
)
from rosewater.functions.lists import parse_list
from rosewater.operators.cleaning import clean_products
from rosewater.operators.current import catalogue_rows, current_reviews, latest_landings, version_counts
from rosewater.operators.profiling import null_profile as profile_table
from rosewater.operators.profiling import preview
from rosewater.plans.tables import raw_products, raw_reviews, reviews_now
from rosewater.schemas import CLEAN_PRODUCT_COLUMNS, PRODUCT_FLAGS, REVIEW_SCHEMA
from rosewater.session import fresh_dir
from rosewater.sources.files import read_parquet
from rosewater.sources.sinks import write_parquet


def orphan_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review product ids matching no catalogue id, and whether trimming white space and
    upper-casing would match one."""
    ids = products.select("product_id").distinct()
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    orphans = counts.join(ids, "product_id", "left_anti")
    candidates = ids.select(F.col("product_id").alias("matched_id"))
    fixed = orphans.join(
        candidates, F.upper(strip_whitespace("product_id")) == F.col("matched_id"), "left"
    )
    return fixed.groupBy("product_id", "n_reviews").agg(F.min("matched_id").alias("matched_id")).select(
        "product_id",
        "n_reviews",
        F.col("matched_id").isNotNull().alias("fixable"),
        "matched_id",
    )


def duplicate_products(products: DataFrame) -> DataFrame:
    """Product ids on more than one catalogue row: exact repeats or conflicting versions."""
    price = not_nan(F.col("price_usd").cast("double"))
    per_id = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min("loves_count").alias("min_loves"),
        F.max("loves_count").alias("max_loves"),
    ).where(F.col("n_rows") > 1)
    return per_id.join(version_counts(products), "product_id").select(
        "product_id",
        "n_rows",
        F.col("n_versions").alias("n_distinct"),
        "min_price",
        "max_price",
        "min_loves",
        "max_loves",
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Per review file: landings, rows, exact repeats within a landing and rows that a
    re-sent landing changed.

    Copies inside a landing share ``(source_file, landed_at, review_id)``, so repeats
    are counted from that narrow key instead of by shuffling whole rows. Changed rows
    compare the latest landing with the earlier ones of files that landed more than
    once, by an anti-join on the file, the review id and a digest of every review column,
    so texts stay where they are.
    """
    per_file = reviews.groupBy("source_file").agg(
        F.count_distinct("landed_at").alias("n_landings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("landed_at", "review_id").alias("n_distinct"),
    )
    relanded = per_file.where(F.col("n_landings") > 1).select("source_file")
    latest = latest_landings(reviews).join(relanded, "source_file", "left_semi")
    # Adding zero makes a negative zero equal to zero, as it is for Spark.
    values = [F.col(f.name) + F.lit(0).cast("float") if f.dataType == FloatType() else F.col(f.name) for f in REVIEW_SCHEMA.fields]
    content = F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)])
    digest = F.unhex(F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)).alias("digest")
    multi = reviews.select("source_file", "landed_at", digest).join(relanded, "source_file", "left_semi")
    last = multi.join(latest, ["source_file", "landed_at"], "left_semi").alias("l")
    earlier = multi.join(latest, ["source_file", "landed_at"], "left_anti").alias("e")
    keys = ["source_file", "digest"]
    changed = (
        last.join(earlier, keys, "left_anti")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_changed"))
    )
    out = per_file.join(changed, "source_file", "left").select(
        "source_file",
        "n_landings",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
        F.coalesce(F.col("n_changed"), F.lit(0)).cast("long").alias("n_changed"),
    )
    return out.where((F.col("n_landings") > 1) | (F.col("n_exact_repeats") > 0))


def feedback_count_inconsistency(reviews: DataFrame) -> DataFrame:
    """Per landed file: rows whose feedback total is not the sum of its parts."""
    total = F.col("total_feedback_count").cast("long")
    pos = F.col("total_pos_feedback_count").cast("long")
    neg = F.col("total_neg_feedback_count").cast("long")
    bad = (total != pos + neg) | (total < 0) | (pos < 0) | (neg < 0)
    per_file = reviews.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad).alias("n_inconsistent"),
        F.max(F.abs(total - (pos + neg))).alias("max_gap"),
    )
    return per_file.where(F.col("n_inconsistent") > 0)


def brand_name_variants(products: DataFrame) -> DataFrame:
    """Brands spelled more than one way, with the usual spelling as canonical."""
    spellings = (
        products.where(F.col("brand_id").isNotNull())
        .groupBy("brand_id", "brand_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.struct(
        F.col("brand_name").isNull().alias("is_null"), (-F.col("n")).alias("n"), F.col("brand_name")
    )
    per_brand = spellings.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.min_by("brand_name", rank).alias("canonical"),
        F.collect_list(F.struct("brand_name")).alias("all"),
    )
    return per_brand.where(F.col("n_spellings") >= 2).select(
        "brand_id",
        "n_spellings",
        "canonical",
        F.sort_array(
            F.transform(
                F.filter("all", lambda s: ~s["brand_name"].eqNullSafe(F.col("canonical"))),
                lambda s: s["brand_name"],
            )
        ).alias("variants"),
    )


def flag_cast_audit(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every raw flag value of both tables with the boolean it is cleaned to."""
    def entries(table: str, cols: list[str]):
        return F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("raw_value"),
                    as_flag(c).alias("cleaned"),
                )
                for c in cols
            ]
        )

    stacked = products.select(F.inline(entries("product_info", PRODUCT_FLAGS))).unionByName(
        reviews.select(F.inline(entries("user_reviews", ["is_recommended"])))
    )
    return stacked.groupBy("table_name", "column_name", "raw_value", "cleaned").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def unparseable_dates(reviews: DataFrame) -> DataFrame:
    """Raw submission dates that are not strict ``yyyy-MM-dd`` real dates."""
    return (
        reviews.where(strict_date("submission_time").isNull())
        .groupBy(F.col("submission_time").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
    )


def quoted_product_names(products: DataFrame) -> DataFrame:
    """Each product name wrapped in double quotes, without escaping, for export."""
    return products.select("product_id", quote_wrap("product_name").alias("quoted_name"))


def helpfulness_recompute(reviews: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Stored helpfulness against positive over total feedback, per agreement status."""
    recomputed = helpfulness("total_pos_feedback_count", "total_feedback_count")
    stored = F.col("helpfulness").cast("double")
    diff = F.abs(stored - recomputed)
    status = (
        F.when(F.col("total_feedback_count") == 0, "no_feedback")
        .when(stored.isNull() | F.isnan(stored), "stored_missing")
        .when(diff <= tolerance, "match")
        .otherwise("mismatch")
    )
    with_status = reviews.select(status.alias("status"), diff.alias("diff"))
    return with_status.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(
            F.when(F.col("status").isin("match", "mismatch") & ~F.isnan("diff"), F.col("diff"))
        ).alias("max_abs_diff"),
    )


def list_column_parse(products: DataFrame) -> DataFrame:
    """One row per element of the highlights and ingredients lists of each product."""
    distinct = products.select("product_id", "highlights", "ingredients").distinct()
    stacked = distinct.select(
        "product_id",
        F.inline(
            F.array(
                F.struct(F.lit("highlights").alias("column_name"), parse_list("highlights").alias("items")),
                F.struct(F.lit("ingredients").alias("column_name"), parse_list("ingredients").alias("items")),
            )
        ),
    )
    return (
        stacked.select("product_id", "column_name", F.posexplode("items").alias("position", "element"))
        .select("product_id", "column_name", F.col("position").cast("int"), "element")
        .distinct()
    )


def null_profile(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Missing share of every column of both raw tables, one pass per table."""
    return profile_table(products, "product_info").unionByName(profile_table(reviews, "user_reviews"))


def sparse_column_drop(products: DataFrame, reviews: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Per column of both tables: its missing share and whether it is kept."""
    profile = null_profile(products, reviews)
    return profile.select(
        "table_name",
        "column_name",
        "missing_share",
        (F.col("missing_share").isNull() | (F.col("missing_share") <= threshold)).alias("kept"),
    )


PREVIEW_COLUMNS = [
    "product_id",
    "product_name",
    "brand_name",
    "loves_count",
    "price_usd",
    *PRODUCT_FLAGS,
    "primary_category",
]


def catalogue_preview(products: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` clean catalogue rows by product id, most loves and highest price."""
    order = [
        F.col("product_id").asc(),
        F.col("loves_count").desc(),
        F.col("price_usd").desc_nulls_last(),
    ]
    top = preview(clean_products(products).select(*PREVIEW_COLUMNS), n, order)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *PREVIEW_COLUMNS)


def current_catalogue(products: DataFrame) -> DataFrame:
    """One clean row per product id, the newest-looking version, with its version count."""
    best = clean_products(catalogue_rows(products))
    return best.join(version_counts(products), "product_id").select(*CLEAN_PRODUCT_COLUMNS, "n_versions")


CATALOGUE_RULES = [
    "null_product_id",
    "bad_price",
    "bad_rating",
    "bad_flag",
    "child_price_order",
    "duplicate_id",
    "exact_repeat",
]


def _rule_counts(rows: DataFrame, rules: list[str]) -> DataFrame:
    """How many rows have each rule in their array ``rules``."""
    counts = rows.agg(*[F.count_if(F.array_contains("rules", r)).alias(r) for r in rules])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows")) for r in rules]))
    )


def _with_broken(flagged: DataFrame, columns: list[str], rules: list[str]) -> DataFrame:
    """``columns`` and the names of the ``rules`` that a row breaks."""
    names = F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in rules])
    return flagged.select(*columns, F.array_compact(names).alias("rules"))


def _sort_out(rows: DataFrame, unfit: list[str], out_dir: str) -> DataFrame:
    """Writes rows that break an ``unfit`` rule to ``<out_dir>/outcome=quarantine`` and the
    others to ``<out_dir>/outcome=valid``, in one pass, and returns them as written."""
    is_unfit = F.arrays_overlap("rules", F.array(*[F.lit(r) for r in unfit]))
    write_parquet(rows.withColumn("outcome", F.when(is_unfit, "quarantine").otherwise("valid")), out_dir, by=["outcome"])
    return rows.sparkSession.read.schema(rows.schema).parquet(out_dir)


def flag_catalogue_rules(products: DataFrame) -> DataFrame:
    """Catalogue rows with one boolean column ``rule_<name>`` per validation rule."""
    cols = products.columns
    price = F.col("price_usd").cast("double")
    rating = F.col("rating").cast("double")
    bad_flag = F.lit(False)
    for c in PRODUCT_FLAGS:
        bad_flag = bad_flag | F.coalesce(~F.col(c).isin(0, 1), F.lit(False))
    by_id = Window.partitionBy("product_id")
    by_row = Window.partitionBy(*cols).orderBy(F.lit(1))
    return products.select(
        *cols,
        F.col("product_id").isNull().alias("rule_null_product_id"),
        (price.isNull() | F.isnan(price) | ~(price > 0)).alias("rule_bad_price"),
        F.coalesce(~F.isnan(rating) & ((rating < 1) | (rating > 5)), F.lit(False)).alias("rule_bad_rating"),
        bad_flag.alias("rule_bad_flag"),
        F.coalesce(F.col("child_min_price") > F.col("child_max_price"), F.lit(False)).alias(
            "rule_child_price_order"
        ),
        (F.count(F.lit(1)).over(by_id) > 1).alias("rule_duplicate_id"),
        (F.row_number().over(by_row) > 1).alias("rule_exact_repeat"),
    )


def catalogue_validation(products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Counts of catalogue rows breaking each rule; with ``out_dir``, rows breaking any
    rule but ``duplicate_id`` go to ``<out_dir>/outcome=quarantine`` and the rest to
    ``<out_dir>/outcome=valid``, all with the ``rules`` they break."""
    rows = _with_broken(flag_catalogue_rules(products), products.columns, CATALOGUE_RULES)
    if out_dir:
        rows = _sort_out(rows, [r for r in CATALOGUE_RULES if r != "duplicate_id"], out_dir)
    return _rule_counts(rows, CATALOGUE_RULES)


REVIEW_RULES = [
    "bad_rating",
    "bad_date",
    "unknown_product",
    "null_author",
    "feedback_mismatch",
    "blank_text",
    "exact_repeat",
]


def flag_review_rules(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows with one boolean column ``rule_<name>`` per row-level rule (every
    rule but ``exact_repeat``, which is a property of a group of rows)."""
    cols = reviews.columns
    ids = products.select(F.col("product_id").alias("known_id")).distinct()
    total = F.col("total_feedback_count").cast("long")
    parts = F.col("total_pos_feedback_count").cast("long") + F.col("total_neg_feedback_count").cast("long")
    joined = reviews.join(ids, F.col("product_id") == F.col("known_id"), "left")
    return joined.select(
        *cols,
        (F.col("rating").isNull() | ~F.col("rating").between(1, 5)).alias("rule_bad_rating"),
        strict_date("submission_time").isNull().alias("rule_bad_date"),
        F.col("known_id").isNull().alias("rule_unknown_product"),
        F.col("author_id").isNull().alias("rule_null_author"),
        F.coalesce(total != parts, F.lit(True)).alias("rule_feedback_mismatch"),
        (F.col("review_text").isNull() | (F.length(strip_whitespace("review_text")) == 0)).alias(
            "rule_blank_text"
        ),
    )


def review_validation(reviews: DataFrame, products: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Counts of current review rows breaking each rule; with ``out_dir``, rows with a
    bad rating, bad date or unknown product go to ``<out_dir>/outcome=quarantine`` and the
    rest to ``<out_dir>/outcome=valid``, all with the ``rules`` they break.

    Copies inside a landing share ``(source_file, landed_at, review_id)``, so the
    exact repeats (all but one of each group of copies) are counted as rows minus
    distinct keys, a narrow aggregate that never moves whole rows; the other rules
    are row-level flags.
    """
    row_rules = [r for r in REVIEW_RULES if r != "exact_repeat"]
    rows = _with_broken(flag_review_rules(reviews, products), reviews.columns, row_rules)
    if out_dir:
        rows = _sort_out(rows, ["bad_rating", "bad_date", "unknown_product"], out_dir)
    repeats = reviews.agg(
        (F.count(F.lit(1)) - F.count_distinct("source_file", "landed_at", "review_id")).alias("n_rows")
    ).select(F.lit("exact_repeat").alias("rule"), "n_rows")
    return _rule_counts(rows, row_rules).unionByName(repeats)


# Jobs over a data folder of raw tables.


def orphan_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned review product ids (current reviews against every catalogue id)."""
    return orphan_reviews(raw_products(spark, data_dir), reviews_now(spark, data_dir))


def duplicate_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated catalogue product ids."""
    return duplicate_products(raw_products(spark, data_dir))


def duplicate_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and re-sent review rows per file, over every landing."""
    return duplicate_reviews(raw_reviews(spark, data_dir))


def feedback_count_inconsistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inconsistent feedback counts per file, over current reviews."""
    return feedback_count_inconsistency(reviews_now(spark, data_dir))


def brand_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings over all catalogue rows."""
    return brand_name_variants(raw_products(spark, data_dir))


def flag_cast_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flag values and their booleans over all rows of both tables."""
    return flag_cast_audit(raw_products(spark, data_dir), raw_reviews(spark, data_dir))


def unparseable_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable submission dates over every landing."""
    return unparseable_dates(raw_reviews(spark, data_dir))


def quoted_product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted names of all catalogue rows."""
    return quoted_product_names(raw_products(spark, data_dir))


def helpfulness_recompute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness agreement over every landing."""
    return helpfulness_recompute(raw_reviews(spark, data_dir))


def list_column_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List elements of the catalogue's list columns."""
    return list_column_parse(raw_products(spark, data_dir))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of both raw tables."""
    return null_profile(raw_products(spark, data_dir), raw_reviews(spark, data_dir))


def sparse_column_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop decisions for both raw tables. The clean catalogue published alongside
    drops exactly the columns decided here, with no hand-written list."""
    from rosewater.operators.profiling import drop_sparse

    products = raw_products(spark, data_dir)
    decided = drop_sparse(products.transform(lambda d: clean_products(d, drop=[])))
    write_parquet(decided, fresh_dir(spark, "sparse-drop"))
    return sparse_column_drop(products, raw_reviews(spark, data_dir))


def catalogue_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the clean catalogue."""
    return catalogue_preview(raw_products(spark, data_dir))


def current_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current catalogue table and returns it as read back."""
    out = fresh_dir(spark, "current-catalogue")
    write_parquet(current_catalogue(raw_products(spark, data_dir)), out)
    return read_parquet(spark, out)


def catalogue_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates all catalogue rows, writing quarantined and valid rows apart."""
    return catalogue_validation(raw_products(spark, data_dir), fresh_dir(spark, "catalogue-validation"))


def review_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates current review rows, writing quarantined and valid rows apart."""
    return review_validation(
        current_reviews(raw_reviews(spark, data_dir)),
        raw_products(spark, data_dir),
        fresh_dir(spark, "review-validation"),
    )
