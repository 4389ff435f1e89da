"""Oracle SQL (DuckDB dialect) stating what the data-quality jobs return."""

from __future__ import annotations

from rosewater.plans.catalogue_sql import CATALOGUE_CTE, CURRENT_CTE, STRICT_DATE, parsed_list, rate
from rosewater.schemas import (
    CLEAN_PRODUCT_COLUMNS,
    LANDED_REVIEW_SCHEMA,
    PRODUCT_FLAGS,
    PRODUCT_SCHEMA,
    REVIEW_COLUMNS,
)

STRIP = "regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

ORPHAN_REVIEWS = f"""WITH {CURRENT_CTE},
ids AS (SELECT DISTINCT product_id FROM product_info),
c AS (SELECT product_id, count(*) AS n_reviews FROM current_reviews GROUP BY product_id),
o AS (SELECT * FROM c WHERE product_id NOT IN (SELECT product_id FROM ids WHERE product_id IS NOT NULL))
SELECT o.product_id, o.n_reviews, min(i.product_id) IS NOT NULL AS fixable, min(i.product_id) AS matched_id
FROM o LEFT JOIN ids i ON upper({STRIP.format('o.product_id')}) = i.product_id
GROUP BY o.product_id, o.n_reviews"""

_ALL_PRODUCT = ", ".join(f.name for f in PRODUCT_SCHEMA.fields)

DUPLICATE_PRODUCTS = f"""WITH d AS (SELECT product_id, count(*) AS n_distinct FROM (SELECT DISTINCT {_ALL_PRODUCT} FROM product_info) GROUP BY product_id)
SELECT p.product_id, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct,
       min(CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd::DOUBLE END) AS min_price,
       max(CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd::DOUBLE END) AS max_price,
       min(loves_count) AS min_loves, max(loves_count) AS max_loves
FROM product_info p JOIN d ON p.product_id = d.product_id
GROUP BY p.product_id HAVING count(*) > 1"""

_SAME_REVIEW = " AND ".join(f"l.{c} IS NOT DISTINCT FROM e.{c}" for c in REVIEW_COLUMNS)
_ALL_REVIEW = ", ".join(f.name for f in LANDED_REVIEW_SCHEMA.fields)

DUPLICATE_REVIEWS = f"""WITH
f AS (SELECT source_file, count(DISTINCT landed_at) AS n_landings, count(*) AS n_rows,
             max(landed_at) AS last_landed FROM user_reviews GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT {_ALL_REVIEW} FROM user_reviews) GROUP BY source_file),
l AS (SELECT r.* FROM user_reviews r JOIN f USING (source_file) WHERE r.landed_at = f.last_landed AND f.n_landings > 1),
e AS (SELECT r.* FROM user_reviews r JOIN f USING (source_file) WHERE r.landed_at < f.last_landed),
ch AS (SELECT l.source_file, count(*) AS n_changed FROM l
       WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.source_file = l.source_file AND {_SAME_REVIEW})
       GROUP BY l.source_file)
SELECT f.source_file, f.n_landings, f.n_rows, f.n_rows - d.n_distinct AS n_exact_repeats,
       coalesce(ch.n_changed, 0)::BIGINT AS n_changed
FROM f JOIN d USING (source_file) LEFT JOIN ch USING (source_file)
WHERE f.n_landings > 1 OR f.n_rows - d.n_distinct > 0"""

FEEDBACK_COUNT_INCONSISTENCY = f"""WITH {CURRENT_CTE},
c AS (SELECT source_file, count(*) AS n_rows,
             count(*) FILTER (WHERE total_feedback_count <> total_pos_feedback_count + total_neg_feedback_count
                              OR total_feedback_count < 0 OR total_pos_feedback_count < 0
                              OR total_neg_feedback_count < 0) AS n_inconsistent,
             max(abs(total_feedback_count::BIGINT - total_pos_feedback_count - total_neg_feedback_count)) AS max_gap
      FROM current_reviews GROUP BY source_file)
SELECT * FROM c WHERE n_inconsistent > 0"""

BRAND_NAME_VARIANTS = """WITH s AS (SELECT brand_id, brand_name, count(*) AS n FROM product_info
           WHERE brand_id IS NOT NULL GROUP BY brand_id, brand_name),
c AS (SELECT brand_id, brand_name AS canonical FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_id
            ORDER BY brand_name IS NULL, n DESC, brand_name ASC) AS rn FROM s) WHERE rn = 1)
SELECT s.brand_id, count(*) AS n_spellings, any_value(c.canonical) AS canonical,
       list_sort(list(s.brand_name) FILTER (WHERE s.brand_name IS DISTINCT FROM c.canonical), 'ASC', 'NULLS FIRST') AS variants
FROM s JOIN c USING (brand_id) GROUP BY s.brand_id HAVING count(*) >= 2"""

_FLAG_ROWS = " UNION ALL ".join(
    f"SELECT 'product_info' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS raw_value, "
    f"{c} <> 0 AS cleaned FROM product_info"
    for c in PRODUCT_FLAGS
)

FLAG_CAST_AUDIT = f"""WITH f AS ({_FLAG_ROWS}
    UNION ALL SELECT 'user_reviews', 'is_recommended',
        CASE WHEN isnan(is_recommended) THEN 'NaN' ELSE CAST(is_recommended AS VARCHAR) END,
        is_recommended <> 0 FROM user_reviews)
SELECT table_name, column_name, raw_value, cleaned, count(*) AS n_rows FROM f
GROUP BY table_name, column_name, raw_value, cleaned"""

UNPARSEABLE_DATES = f"""SELECT submission_time AS raw_value, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM user_reviews WHERE ({STRICT_DATE}) IS NULL GROUP BY submission_time"""

QUOTED_PRODUCT_NAMES = """SELECT product_id, '"' || coalesce(product_name, '') || '"' AS quoted_name FROM product_info"""

HELPFULNESS_RECOMPUTE = """WITH h AS (
    SELECT total_feedback_count AS t, helpfulness::DOUBLE AS stored,
           CASE WHEN total_feedback_count = 0 THEN NULL
                ELSE total_pos_feedback_count::DOUBLE / total_feedback_count END AS recomputed
    FROM user_reviews),
s AS (SELECT CASE WHEN t = 0 THEN 'no_feedback'
                  WHEN stored IS NULL OR isnan(stored) THEN 'stored_missing'
                  WHEN abs(stored - recomputed) <= 1e-6 THEN 'match' ELSE 'mismatch' END AS status,
             abs(stored - recomputed) AS diff FROM h)
SELECT status, count(*) AS n_rows,
       max(CASE WHEN status IN ('match', 'mismatch') THEN diff END) AS max_abs_diff
FROM s GROUP BY status"""

LIST_COLUMN_PARSE = f"""WITH d AS (SELECT DISTINCT product_id, highlights, ingredients FROM product_info),
s AS (SELECT product_id, 'highlights' AS column_name, {parsed_list('highlights')} AS l FROM d
      UNION ALL SELECT product_id, 'ingredients', {parsed_list('ingredients')} FROM d),
e AS (SELECT product_id, column_name, generate_subscripts(l, 1) - 1 AS position, unnest(l) AS element
      FROM s WHERE l IS NOT NULL)
SELECT DISTINCT product_id, column_name, position::INTEGER AS position, element FROM e"""


def _missing(name: str, dtype: str) -> str:
    if dtype in ("float", "double"):
        return f"{name} IS NULL OR isnan({name})"
    if dtype == "string":
        return f"{name} IS NULL OR regexp_full_match({name}, '\\s*nan\\s*', 'i')"
    return f"{name} IS NULL"


def _profile(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        cond = _missing(f.name, f.dataType.simpleString())
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {cond}) AS n_missing FROM {table}"
        )
    return " UNION ALL ".join(parts)


_PROFILES = f"""p AS ({_profile('product_info', PRODUCT_SCHEMA)}
    UNION ALL {_profile('user_reviews', LANDED_REVIEW_SCHEMA)})"""

NULL_PROFILE = f"""WITH {_PROFILES}
SELECT table_name, column_name, n_rows, n_missing, {rate('n_missing', 'n_rows')} AS missing_share FROM p"""

SPARSE_COLUMN_DROP = f"""WITH {_PROFILES},
s AS (SELECT table_name, column_name, {rate('n_missing', 'n_rows')} AS missing_share FROM p)
SELECT table_name, column_name, missing_share, missing_share IS NULL OR missing_share <= 0.85 AS kept FROM s"""

_FLAGS_BOOL = ", ".join(f"{c} <> 0 AS {c}" for c in PRODUCT_FLAGS)

CATALOGUE_PREVIEW = f"""SELECT row_number() OVER (ORDER BY product_id ASC, loves_count DESC, price_usd DESC NULLS LAST) AS rank,
       product_id, product_name, brand_name, loves_count, price_usd, {_FLAGS_BOOL}, primary_category
FROM product_info ORDER BY rank LIMIT 20"""

_CLEAN_SELECT = ", ".join(f"{c} <> 0 AS {c}" if c in PRODUCT_FLAGS else c for c in CLEAN_PRODUCT_COLUMNS)

CURRENT_CATALOGUE = f"""WITH {CATALOGUE_CTE},
v AS (SELECT product_id, count(*) AS n_versions FROM (SELECT DISTINCT {_ALL_PRODUCT} FROM product_info) GROUP BY product_id)
SELECT {_CLEAN_SELECT}, v.n_versions FROM catalogue JOIN v USING (product_id)"""

_BAD_FLAG = " OR ".join(f"coalesce({c} NOT IN (0, 1), false)" for c in PRODUCT_FLAGS)

CATALOGUE_VALIDATION = f"""WITH p AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS id_rows,
                  row_number() OVER (PARTITION BY {_ALL_PRODUCT}) AS copy_no FROM product_info)
SELECT 'null_product_id' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS n_rows FROM p
UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE price_usd IS NULL OR isnan(price_usd) OR NOT price_usd > 0) FROM p
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 1 OR rating > 5)) FROM p
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE {_BAD_FLAG}) FROM p
UNION ALL SELECT 'child_price_order', count(*) FILTER (WHERE child_min_price > child_max_price) FROM p
UNION ALL SELECT 'duplicate_id', count(*) FILTER (WHERE id_rows > 1) FROM p
UNION ALL SELECT 'exact_repeat', count(*) FILTER (WHERE copy_no > 1) FROM p"""

REVIEW_VALIDATION = f"""WITH {CURRENT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY {_ALL_REVIEW}) AS copy_no,
             product_id IN (SELECT product_id FROM product_info WHERE product_id IS NOT NULL) AS known
      FROM current_reviews)
SELECT 'bad_rating' AS rule, count(*) FILTER (WHERE rating IS NULL OR rating < 1 OR rating > 5) AS n_rows FROM r
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE ({STRICT_DATE}) IS NULL) FROM r
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE NOT coalesce(known, false)) FROM r
UNION ALL SELECT 'null_author', count(*) FILTER (WHERE author_id IS NULL) FROM r
UNION ALL SELECT 'feedback_mismatch', count(*) FILTER (WHERE total_feedback_count <> total_pos_feedback_count + total_neg_feedback_count) FROM r
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE review_text IS NULL OR length({STRIP.format('review_text')}) = 0) FROM r
UNION ALL SELECT 'exact_repeat', count(*) FILTER (WHERE copy_no > 1) FROM r"""
