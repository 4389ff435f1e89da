"""Oracle SQL (DuckDB dialect) for the basic operator jobs."""

from __future__ import annotations

from rosewater.plans.landing_sql import REVIEW_INCREMENTAL_LOAD
from rosewater.plans.quality_sql import _CLEAN_SELECT, _missing
from rosewater.schemas import PRODUCT_SCHEMA

ROW_COUNT = """SELECT 'product_info' AS table_name, count(*) AS n_rows FROM product_info
UNION ALL SELECT 'user_reviews', count(*) FROM user_reviews"""

MISSING_COUNTS = "SELECT count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {_missing(f.name, f.dataType.simpleString())}) AS {f.name}" for f in PRODUCT_SCHEMA.fields
) + " FROM product_info"

CLEAN_PRODUCTS = f"SELECT {_CLEAN_SELECT} FROM product_info"

CLEAN_REVIEWS = REVIEW_INCREMENTAL_LOAD

PARQUET_SINGLE_FILE = f"""WITH c AS ({REVIEW_INCREMENTAL_LOAD})
SELECT count(*) AS n_rows, 1::BIGINT AS n_files FROM c"""

TABLE_TRUNCATE_LOAD = CLEAN_PRODUCTS
