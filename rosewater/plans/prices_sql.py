"""Oracle SQL (DuckDB) of the prices in force."""

REVIEW_PRICE_AS_OF = """WITH now AS (
  SELECT *, CASE WHEN regexp_full_match(submission_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_cast(submission_time AS DATE) END AS review_date
  FROM user_reviews QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file)),
prices AS (SELECT DISTINCT product_id, landed_at, price_usd FROM catalogue_history WHERE price_usd IS NOT NULL AND NOT isnan(price_usd))
SELECT source_file, review_id, r.product_id, review_date,
  CASE WHEN NOT isnan(r.price_usd) THEN r.price_usd END AS review_price,
  p.price_usd AS catalogue_price, p.landed_at AS priced_at,
  CASE WHEN NOT isnan(r.price_usd) THEN r.price_usd::DOUBLE - p.price_usd::DOUBLE END AS price_gap
FROM now r ASOF LEFT JOIN prices p
  ON r.product_id = p.product_id AND (r.review_date + INTERVAL 1 DAY)::TIMESTAMPTZ > p.landed_at"""
