"""Declared schemas of the raw catalogue and review files.

Fields bind by position: a CSV header is skipped and its names are ignored, so a file
whose header is spelled differently still loads into these names and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The catalogue file's 27 columns, in file order.
PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("brand_id", IntegerType()),
        StructField("brand_name", StringType()),
        StructField("loves_count", IntegerType()),
        StructField("rating", FloatType()),
        StructField("reviews", IntegerType()),
        StructField("size", StringType()),
        StructField("variation_type", StringType()),
        StructField("variation_value", StringType()),
        StructField("variation_desc", StringType()),
        StructField("ingredients", StringType()),
        StructField("price_usd", FloatType()),
        StructField("value_price_usd", FloatType()),
        StructField("sale_price_usd", FloatType()),
        StructField("is_limited_edition", IntegerType()),
        StructField("is_new", IntegerType()),
        StructField("is_out_of_stock", IntegerType()),
        StructField("is_online_only", IntegerType()),
        StructField("is_exclusive", IntegerType()),
        StructField("highlights", StringType()),
        StructField("primary_category", StringType()),
        StructField("secondary_category", StringType()),
        StructField("tertiary_category", StringType()),
        StructField("child_count", IntegerType()),
        StructField("child_max_price", DoubleType()),
        StructField("child_min_price", DoubleType()),
    ]
)

# The review file's 19 columns, in file order.
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", IntegerType()),
        StructField("author_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("is_recommended", FloatType()),
        StructField("helpfulness", FloatType()),
        StructField("total_feedback_count", IntegerType()),
        StructField("total_neg_feedback_count", IntegerType()),
        StructField("total_pos_feedback_count", IntegerType()),
        StructField("submission_time", StringType()),
        StructField("review_text", StringType()),
        StructField("review_title", StringType()),
        StructField("skin_tone", StringType()),
        StructField("eye_color", StringType()),
        StructField("skin_type", StringType()),
        StructField("hair_color", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("brand_name", StringType()),
        StructField("price_usd", FloatType()),
    ]
)

# Columns a landed review row carries besides the file's own: which file it came
# from and when that file landed.
LANDING_FIELDS = [
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
]

LANDED_REVIEW_SCHEMA = StructType(REVIEW_SCHEMA.fields + LANDING_FIELDS)

# The integer 0/1 flags of the catalogue.
PRODUCT_FLAGS = [
    "is_limited_edition",
    "is_new",
    "is_out_of_stock",
    "is_online_only",
    "is_exclusive",
]

# Catalogue columns the clean table leaves out because they are mostly empty.
SPARSE_PRODUCT_COLUMNS = ["variation_desc", "value_price_usd", "sale_price_usd"]

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]
LANDED_REVIEW_COLUMNS = [f.name for f in LANDED_REVIEW_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]
CLEAN_PRODUCT_COLUMNS = [c for c in PRODUCT_COLUMNS if c not in SPARSE_PRODUCT_COLUMNS]

# Reviewer profile columns.
PROFILE_COLUMNS = ["skin_tone", "eye_color", "skin_type", "hair_color"]


def clean_product_schema() -> StructType:
    """Schema of the clean catalogue: flags as booleans, sparse columns dropped."""
    fields = []
    for f in PRODUCT_SCHEMA.fields:
        if f.name in SPARSE_PRODUCT_COLUMNS:
            continue
        if f.name in PRODUCT_FLAGS:
            fields.append(StructField(f.name, BooleanType()))
        else:
            fields.append(f)
    return StructType(fields)


def clean_review_schema(with_landing: bool = False) -> StructType:
    """Schema of the clean reviews: boolean recommendation, timestamp submission."""
    fields = []
    for f in REVIEW_SCHEMA.fields:
        if f.name == "is_recommended":
            fields.append(StructField(f.name, BooleanType()))
        elif f.name == "submission_time":
            fields.append(StructField(f.name, TimestampType()))
        else:
            fields.append(f)
    if with_landing:
        fields.extend(LANDING_FIELDS)
    return StructType(fields)
