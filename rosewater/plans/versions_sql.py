"""Oracle SQL (DuckDB) of the product versions."""

PRODUCT_VERSION_HISTORY = """WITH editions AS (
  SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS edition FROM (SELECT DISTINCT landed_at FROM catalogue_history)),
listed AS (
  SELECT DISTINCT product_id, product_name, brand_id, brand_name, primary_category, price_usd, is_out_of_stock, landed_at
  FROM catalogue_history),
runs AS (
  SELECT *, edition - row_number() OVER (
    PARTITION BY product_id, product_name, brand_id, brand_name, primary_category, price_usd, is_out_of_stock
    ORDER BY edition) AS run
  FROM listed JOIN editions USING (landed_at)),
versions AS (
  SELECT product_id, product_name, brand_id, brand_name, primary_category, price_usd, is_out_of_stock,
    min(landed_at) AS valid_from, max(edition) AS last, count(*) AS n_editions
  FROM runs
  GROUP BY product_id, product_name, brand_id, brand_name, primary_category, price_usd, is_out_of_stock, run)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS version, product_name, brand_id,
  brand_name, primary_category, price_usd, is_out_of_stock, valid_from, e.landed_at AS valid_to, n_editions
FROM versions LEFT JOIN editions e ON e.edition = last + 1"""
