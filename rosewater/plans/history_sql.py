"""Oracle SQL (DuckDB dialect) stating what the jobs over catalogue editions return."""

from __future__ import annotations

from rosewater.plans.catalogue_sql import CURRENT_CTE, MEASURES, RESUM, STRICT_DATE, SUMS_CTE

BRAND_CANONICAL_ROLLUP = f"""WITH {CURRENT_CTE}, {SUMS_CTE},
canonical AS (
    SELECT brand_id, brand_name AS brand FROM (
        SELECT brand_id, brand_name, row_number() OVER (
            PARTITION BY brand_id ORDER BY brand_name IS NULL, count(*) DESC, brand_name) AS place
        FROM catalogue_history WHERE brand_id IS NOT NULL GROUP BY brand_id, brand_name)
    WHERE place = 1),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) AS place FROM catalogue_history)
    WHERE place = 1),
brands AS (
    SELECT coalesce(c.brand, l.brand_name) AS brand_name, count(*) AS n_products, sum(loves_count) AS total_loves, {RESUM}
    FROM latest l LEFT JOIN canonical c USING (brand_id) LEFT JOIN sums s ON s.product_id = l.product_id
    GROUP BY 1)
SELECT brand_name,
       coalesce((SELECT list(brand_id ORDER BY brand_id) FROM canonical c
                 WHERE c.brand IS NOT DISTINCT FROM b.brand_name), []) AS brand_ids,
       n_products, total_loves, {MEASURES}
FROM brands b"""

REVIEW_LANDING_FRESHNESS = """WITH files AS (
    SELECT source_file, landed_at FROM user_reviews UNION ALL SELECT source_file, landed_at FROM catalogue_history),
firsts AS (
    SELECT source_file, min(landed_at) AS first_landed_at,
           regexp_extract(source_file, '(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1) AS digits
    FROM files WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT source_file, try_strptime(digits, '%Y%m%d')::DATE AS file_date, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(try_strptime(digits, '%Y%m%d')::DATE::TIMESTAMP)) / 3.6e9 AS delay_hours
FROM firsts"""

PRODUCT_REVIEW_VELOCITY = f"""WITH {CURRENT_CTE},
listed AS (
    SELECT product_id, CAST(min(landed_at) AT TIME ZONE 'UTC' AS DATE) AS first_listed
    FROM catalogue_history GROUP BY product_id),
dated AS (
    SELECT DISTINCT product_id, source_file, landed_at, review_id, {STRICT_DATE} AS day FROM current_reviews),
numbered AS (
    SELECT product_id, day, row_number() OVER (PARTITION BY product_id ORDER BY day) AS place
    FROM dated WHERE day IS NOT NULL)
SELECT l.product_id, l.first_listed, count(n.place) AS n_reviews,
       max(n.day) FILTER (WHERE place = 10) - l.first_listed AS days_to_10,
       max(n.day) FILTER (WHERE place = 50) - l.first_listed AS days_to_50,
       max(n.day) FILTER (WHERE place = 100) - l.first_listed AS days_to_100
FROM listed l LEFT JOIN numbered n ON n.product_id = l.product_id
GROUP BY l.product_id, l.first_listed"""

PRICE_CHANGE_RESPONSE = f"""WITH {CURRENT_CTE},
prices AS (
    SELECT DISTINCT product_id, landed_at, price_usd FROM catalogue_history
    WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)),
steps AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY product_id ORDER BY landed_at) AS old_price FROM prices),
changes AS (
    SELECT product_id, landed_at AS changed_at, old_price, price_usd AS new_price,
           CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS changed_on
    FROM steps WHERE old_price <> price_usd),
dated AS (SELECT product_id, rating, {STRICT_DATE} AS day FROM current_reviews)
SELECT c.product_id, changed_at, old_price, new_price,
       count(*) FILTER (WHERE day < changed_on) AS n_before,
       count(*) FILTER (WHERE day >= changed_on) AS n_after,
       avg(rating) FILTER (WHERE day < changed_on) AS avg_rating_before,
       avg(rating) FILTER (WHERE day >= changed_on) AS avg_rating_after
FROM changes c LEFT JOIN dated d
  ON d.product_id = c.product_id AND d.day BETWEEN c.changed_on - 30 AND c.changed_on + 29
GROUP BY c.product_id, changed_at, old_price, new_price"""
