"""Oracle SQL (DuckDB dialect) stating what the catalogue analyses return.

Each constant is a complete query over the raw tables registered as views under
their own names (``product_info``, ``user_reviews``). They are slow, obvious
statements of the result, used by the tests to check the Spark jobs row for row.
"""

from __future__ import annotations

# The catalogue: per product id the row with the most loves, then the highest price
# (NULL and NaN lowest).
CATALOGUE_CTE = """catalogue AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY loves_count DESC NULLS LAST,
                     CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END DESC NULLS LAST) AS rn
        FROM product_info)
    WHERE rn = 1)"""

# Current reviews: the rows of each source file's latest landing.
CURRENT_CTE = """current_reviews AS (
    SELECT r.* FROM user_reviews r
    JOIN (SELECT source_file, max(landed_at) AS last_landed FROM user_reviews GROUP BY source_file) l
      ON r.source_file = l.source_file AND r.landed_at = l.last_landed)"""

# Additive review sums per product id.
SUMS_CTE = """sums AS (
    SELECT product_id,
           count(*) AS n_reviews,
           sum(rating) AS rating_sum,
           count(rating) AS rating_n,
           count(*) FILTER (WHERE is_recommended <> 0) AS rec_true,
           count(is_recommended) AS rec_n,
           sum(total_pos_feedback_count) AS pos_sum,
           sum(total_feedback_count) AS total_sum
    FROM current_reviews GROUP BY product_id)"""

# Strict yyyy-MM-dd review dates.
STRICT_DATE = (
    "CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(submission_time, '%Y-%m-%d')::DATE END"
)


def rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE ({num})::DOUBLE / ({den}) END"


MEASURES = f"""coalesce(n_reviews, 0)::BIGINT AS n_reviews,
       {rate('rating_sum', 'rating_n')} AS avg_rating,
       {rate('rec_true', 'rec_n')} AS recommend_rate,
       {rate('pos_sum', 'total_sum')} AS helpful_rate"""

RESUM = """sum(n_reviews) AS n_reviews, sum(rating_sum) AS rating_sum, sum(rating_n) AS rating_n,
       sum(rec_true) AS rec_true, sum(rec_n) AS rec_n, sum(pos_sum) AS pos_sum,
       sum(total_sum) AS total_sum"""

# Elements of a list text; the tables only use the \xa0 escape.
LIST_PATTERN = r"""\[(?:(?:'[^']*'|"[^"]*")(?: *, *(?:'[^']*'|"[^"]*"))*)?\]"""


def parsed_list(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{LIST_PATTERN.replace(chr(39), chr(39) * 2)}') "
        f"THEN list_transform(regexp_extract_all({column}, '''[^'']*''|\"[^\"]*\"'), "
        f"lambda x: replace(x[2:-2], '\\xa0', chr(160))) END"
    )


PRODUCT_PERFORMANCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE}
SELECT c.product_id, c.product_name, c.brand_name, c.primary_category, c.loves_count,
       {MEASURES}
FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id"""

VALUE_DISTRIBUTION = f"""WITH {CATALOGUE_CTE},
total AS (SELECT count(*) AS n FROM catalogue),
vals AS (
    SELECT 'primary_category' AS column_name, primary_category AS value FROM catalogue
    UNION ALL SELECT 'secondary_category', secondary_category FROM catalogue
    UNION ALL SELECT 'tertiary_category', tertiary_category FROM catalogue
    UNION ALL SELECT 'variation_type', variation_type FROM catalogue
    UNION ALL SELECT 'highlights', unnest(list_distinct(l)) FROM
        (SELECT {parsed_list('highlights')} AS l FROM catalogue) WHERE l IS NOT NULL)
SELECT column_name, value, count(*) AS n, count(*)::DOUBLE / (SELECT n FROM total) AS share
FROM vals GROUP BY column_name, value"""

NUMERIC_HISTOGRAM = f"""WITH {CATALOGUE_CTE}
SELECT (10 * floor(CAST(price_usd AS DECIMAL(14,2)) / 10))::DOUBLE AS bin_start, count(*) AS n
FROM catalogue
WHERE price_usd IS NOT NULL AND NOT isnan(price_usd) AND NOT isinf(price_usd)
GROUP BY 1"""

BRAND_PERFORMANCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
names AS (
    SELECT brand_id, brand_name FROM (
        SELECT brand_id, brand_name, row_number() OVER (
            PARTITION BY brand_id ORDER BY count(*) DESC, brand_name ASC) AS rn
        FROM catalogue GROUP BY brand_id, brand_name)
    WHERE rn = 1),
per_brand AS (
    SELECT c.brand_id, count(*) AS n_products, sum(c.loves_count)::BIGINT AS total_loves, {RESUM}
    FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id
    GROUP BY c.brand_id)
SELECT b.brand_id, n.brand_name, b.n_products, b.total_loves, {MEASURES}
FROM per_brand b LEFT JOIN names n ON b.brand_id IS NOT DISTINCT FROM n.brand_id"""

CATEGORY_PERFORMANCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
j AS (SELECT c.primary_category, c.secondary_category, s.* EXCLUDE (product_id)
      FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id)
SELECT CASE grouping(primary_category, secondary_category)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'primary' ELSE 'all' END AS level,
       primary_category, secondary_category, count(*) AS n_products,
       coalesce(sum(n_reviews), 0)::BIGINT AS n_reviews,
       {rate('sum(rating_sum)', 'sum(rating_n)')} AS avg_rating,
       {rate('sum(rec_true)', 'sum(rec_n)')} AS recommend_rate
FROM j GROUP BY ROLLUP (primary_category, secondary_category)"""

MONTHLY_REVIEW_TREND = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}
SELECT c.primary_category, date_trunc('month', {STRICT_DATE.replace('submission_time', 'r.submission_time')})::DATE AS month,
       count(*) AS n_reviews, avg(r.rating) AS avg_rating,
       {rate('count(*) FILTER (WHERE r.is_recommended <> 0)', 'count(r.is_recommended)')} AS recommend_rate
FROM current_reviews r JOIN catalogue c ON r.product_id = c.product_id
WHERE {STRICT_DATE.replace('submission_time', 'r.submission_time')} IS NOT NULL
GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE},
p AS (SELECT product_id, count(*) AS n_reviews, avg(rating) AS avg_rating
      FROM current_reviews GROUP BY product_id),
e AS (SELECT c.primary_category, p.* FROM p JOIN catalogue c ON p.product_id = c.product_id
      WHERE p.n_reviews >= 20 AND p.avg_rating IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY primary_category
        ORDER BY avg_rating DESC, n_reviews DESC, product_id ASC) AS rank FROM e)
SELECT primary_category, rank::INTEGER AS rank, product_id, avg_rating, n_reviews
FROM r WHERE rank <= 10"""

PRICE_BAND_SATISFACTION = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
b AS (SELECT CASE WHEN price_usd IS NULL OR isnan(price_usd) THEN 'unknown'
                  WHEN isinf(price_usd) AND price_usd > 0 THEN '100+'
                  WHEN CAST(price_usd AS DECIMAL(14,2)) < 10 THEN '0-10'
                  WHEN CAST(price_usd AS DECIMAL(14,2)) < 25 THEN '10-25'
                  WHEN CAST(price_usd AS DECIMAL(14,2)) < 50 THEN '25-50'
                  WHEN CAST(price_usd AS DECIMAL(14,2)) < 100 THEN '50-100'
                  ELSE '100+' END AS band, s.* EXCLUDE (product_id)
      FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id)
SELECT band, count(*) AS n_products, coalesce(sum(n_reviews), 0)::BIGINT AS n_reviews,
       {rate('sum(rating_sum)', 'sum(rating_n)')} AS avg_rating,
       {rate('sum(rec_true)', 'sum(rec_n)')} AS recommend_rate,
       {rate('sum(pos_sum)', 'sum(total_sum)')} AS helpful_rate
FROM b GROUP BY band"""

CATALOGUE_RATING_DRIFT = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
j AS (SELECT c.product_id,
             CASE WHEN isnan(c.rating) THEN NULL ELSE c.rating::DOUBLE END AS stored_rating,
             c.reviews AS stored_reviews,
             {rate('s.rating_sum', 's.rating_n')} AS computed_rating,
             coalesce(s.n_reviews, 0)::BIGINT AS computed_reviews
      FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id)
SELECT *, computed_rating - stored_rating AS rating_gap,
       computed_reviews - stored_reviews::BIGINT AS count_gap
FROM j"""

FLAG_PERFORMANCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
j AS (SELECT c.*, s.* EXCLUDE (product_id) FROM catalogue c LEFT JOIN sums s ON c.product_id = s.product_id),
f AS (
    SELECT 'is_limited_edition' AS flag, is_limited_edition <> 0 AS value, * FROM j
    UNION ALL SELECT 'is_new', is_new <> 0, * FROM j
    UNION ALL SELECT 'is_out_of_stock', is_out_of_stock <> 0, * FROM j
    UNION ALL SELECT 'is_online_only', is_online_only <> 0, * FROM j
    UNION ALL SELECT 'is_exclusive', is_exclusive <> 0, * FROM j)
SELECT flag, value, count(*) AS n_products, avg(loves_count) AS avg_loves,
       coalesce(sum(n_reviews), 0)::BIGINT AS n_reviews,
       {rate('sum(rating_sum)', 'sum(rating_n)')} AS avg_rating,
       {rate('sum(rec_true)', 'sum(rec_n)')} AS recommend_rate
FROM f GROUP BY flag, value"""

INGREDIENTS_CTE = f"""ingr AS (
    SELECT DISTINCT product_id, lower(regexp_replace(piece, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')) AS ingredient
    FROM (SELECT product_id, unnest(string_split(element, ',')) AS piece
          FROM (SELECT product_id, unnest(l) AS element
                FROM (SELECT product_id, {parsed_list('ingredients')} AS l FROM catalogue)
                WHERE l IS NOT NULL))
),
ingredients AS (
    SELECT * FROM ingr WHERE length(ingredient) > 0 AND NOT ends_with(ingredient, ':')
      AND NOT starts_with(ingredient, '-'))"""

INGREDIENT_FREQUENCY = f"""WITH {CATALOGUE_CTE}, {INGREDIENTS_CTE},
listed AS (SELECT count(*) AS n FROM catalogue WHERE len({parsed_list('ingredients')}) > 0)
SELECT ingredient, count(*) AS n_products, count(*)::DOUBLE / (SELECT n FROM listed) AS share
FROM ingredients GROUP BY ingredient"""

INGREDIENT_RATING = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE}, {INGREDIENTS_CTE}
SELECT i.ingredient, count(*) AS n_products, coalesce(sum(s.n_reviews), 0)::BIGINT AS n_reviews,
       {rate('sum(s.rating_sum)', 'sum(s.rating_n)')} AS avg_rating,
       {rate('sum(s.rec_true)', 'sum(s.rec_n)')} AS recommend_rate
FROM ingredients i LEFT JOIN sums s ON i.product_id = s.product_id
GROUP BY i.ingredient"""

HIGHLIGHT_TAG_PERFORMANCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE}, {SUMS_CTE},
tags AS (SELECT DISTINCT product_id, loves_count, unnest(l) AS tag
         FROM (SELECT product_id, loves_count, {parsed_list('highlights')} AS l FROM catalogue)
         WHERE l IS NOT NULL)
SELECT t.tag, count(*) AS n_products, avg(t.loves_count) AS avg_loves,
       coalesce(sum(s.n_reviews), 0)::BIGINT AS n_reviews,
       {rate('sum(s.rating_sum)', 'sum(s.rating_n)')} AS avg_rating,
       {rate('sum(s.rec_true)', 'sum(s.rec_n)')} AS recommend_rate
FROM tags t LEFT JOIN sums s ON t.product_id = s.product_id
GROUP BY t.tag"""

OUT_OF_STOCK_DEMAND = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE},
top AS (SELECT product_id, brand_name, loves_count,
               row_number() OVER (ORDER BY loves_count DESC, product_id ASC) AS rank
        FROM catalogue WHERE is_out_of_stock IS NOT NULL AND is_out_of_stock <> 0),
recent AS (SELECT product_id, count(*) AS n FROM current_reviews
           WHERE {STRICT_DATE} BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
           GROUP BY product_id)
SELECT t.rank::INTEGER AS rank, t.product_id, t.brand_name, t.loves_count,
       coalesce(r.n, 0)::BIGINT AS n_reviews_90d
FROM top t LEFT JOIN recent r ON t.product_id = r.product_id
WHERE t.rank <= 100"""

DISCOUNT_DEPTH = f"""WITH {CATALOGUE_CTE},
d AS (SELECT primary_category,
             CASE WHEN sale_price_usd IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(sale_price_usd)
                       AND NOT isnan(price_usd) AND price_usd > 0 AND sale_price_usd < price_usd
                  THEN 1 - sale_price_usd::DOUBLE / price_usd::DOUBLE END AS discount
      FROM catalogue)
SELECT primary_category, count(*) AS n_products, count(discount) AS n_on_sale,
       avg(discount) AS avg_discount, max(discount) AS max_discount
FROM d GROUP BY primary_category"""

VARIATION_PRICE_SPREAD = f"""WITH {CATALOGUE_CTE},
v AS (SELECT primary_category,
             child_count > 0 AND child_max_price IS NOT NULL AND child_min_price IS NOT NULL AS counts,
             child_count, child_max_price - child_min_price AS spread
      FROM catalogue)
SELECT primary_category, count(*) AS n_products, count(*) FILTER (WHERE counts) AS n_with_variations,
       avg(child_count) FILTER (WHERE counts) AS avg_child_count,
       avg(spread) FILTER (WHERE counts) AS avg_spread,
       max(spread) FILTER (WHERE counts) AS max_spread
FROM v GROUP BY primary_category"""

PRODUCT_RANK_WITHIN_BRAND = f"""WITH {CATALOGUE_CTE}
SELECT product_id, brand_id, loves_count,
       dense_rank() OVER (PARTITION BY brand_id ORDER BY loves_count DESC)::INTEGER AS rank,
       {rate('loves_count', 'sum(loves_count) OVER (PARTITION BY brand_id)')} AS loves_share
FROM catalogue"""

PRICE_PER_OUNCE = f"""WITH {CATALOGUE_CTE},
o AS (SELECT primary_category,
             TRY_CAST(nullif(regexp_extract(size, '([0-9]+(?:\\.[0-9]*)?) *[oO][zZ]', 1), '') AS DOUBLE) AS oz,
             price_usd::DOUBLE AS price
      FROM catalogue),
u AS (SELECT primary_category,
             CASE WHEN oz > 0 AND price IS NOT NULL AND NOT isnan(price) AND price > 0 THEN price / oz END AS unit
      FROM o)
SELECT primary_category, count(*) AS n_products, count(unit) AS n_sized,
       min(unit) AS min_unit_price, avg(unit) AS avg_unit_price, max(unit) AS max_unit_price
FROM u GROUP BY primary_category"""

SEGMENT_CATEGORY_PREFERENCE = f"""WITH {CATALOGUE_CTE}, {CURRENT_CTE},
j AS (SELECT lower(trim(r.skin_type)) AS skin_type, c.primary_category, r.rating
      FROM current_reviews r JOIN catalogue c ON r.product_id = c.product_id),
g AS (SELECT skin_type, primary_category, count(*) AS n_reviews, avg(rating) AS avg_rating
      FROM j GROUP BY skin_type, primary_category)
SELECT skin_type, primary_category, n_reviews,
       n_reviews::DOUBLE / sum(n_reviews) OVER (PARTITION BY skin_type) AS share_of_segment,
       avg_rating
FROM g"""

TOP_PRODUCTS_PER_SKIN_TYPE = f"""WITH {CURRENT_CTE},
j AS (SELECT lower(trim(skin_type)) AS skin_type, product_id, rating FROM current_reviews
      WHERE product_id IN (SELECT product_id FROM product_info) AND rating IS NOT NULL),
g AS (SELECT skin_type, product_id, count(*) AS n, avg(rating) AS avg_rating
      FROM j WHERE skin_type IS NOT NULL GROUP BY skin_type, product_id HAVING count(*) >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY skin_type
        ORDER BY avg_rating DESC, n DESC, product_id ASC) AS rank FROM g)
SELECT skin_type, rank::INTEGER AS rank, product_id, n, avg_rating FROM r WHERE rank <= 5"""
