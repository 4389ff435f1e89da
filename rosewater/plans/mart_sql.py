"""Oracle SQL (DuckDB) of the daily product figures."""

#: ``{until}`` is the last instant whose landings count.
DAILY_FIGURES = """WITH seen AS (SELECT * FROM user_reviews WHERE landed_at <= {until}),
now AS (SELECT * FROM seen QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file))
SELECT product_id,
  CASE WHEN regexp_full_match(submission_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN try_cast(submission_time AS DATE) END AS review_date,
  count(*) AS n_reviews, count(rating) AS n_rated, coalesce(sum(rating), 0)::BIGINT AS rating_sum,
  count(is_recommended) AS n_flagged,
  count(*) FILTER (WHERE is_recommended IS NOT NULL AND is_recommended != 0) AS n_recommended,
  sum(total_pos_feedback_count)::BIGINT AS positive_feedback, sum(total_feedback_count)::BIGINT AS total_feedback
FROM now GROUP BY ALL"""

DAILY_PRODUCT_MART = DAILY_FIGURES.format(until="'9999-01-01'::TIMESTAMPTZ")
