"""Oracle SQL (DuckDB dialect) stating what the review analyses return."""

from __future__ import annotations

from rosewater.plans.catalogue_sql import CURRENT_CTE, STRICT_DATE, rate

# White space as Python's str.split sees it, and words as runs of anything else.
WORD = r"[^\s\p{Z}\x{85}\x{1c}-\x{1f}]+"

REVIEW_MEASURES = f"""avg(rating) AS avg_rating,
       {rate('count(*) FILTER (WHERE is_recommended <> 0)', 'count(is_recommended)')} AS recommend_rate,
       {rate('sum(total_pos_feedback_count)', 'sum(total_feedback_count)')} AS helpful_rate"""

REVIEWER_ACTIVITY = f"""WITH {CURRENT_CTE}
SELECT author_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       {REVIEW_MEASURES},
       min({STRICT_DATE}) AS first_review, max({STRICT_DATE}) AS last_review
FROM current_reviews GROUP BY author_id"""

REVIEWER_SEGMENTS = f"""WITH {CURRENT_CTE},
s AS (SELECT 'skin_tone' AS dimension, skin_tone AS value, * FROM current_reviews
      UNION ALL SELECT 'eye_color', eye_color, * FROM current_reviews
      UNION ALL SELECT 'skin_type', skin_type, * FROM current_reviews
      UNION ALL SELECT 'hair_color', hair_color, * FROM current_reviews)
SELECT dimension, value, count(*) AS n_reviews, count(DISTINCT author_id) AS n_authors,
       {REVIEW_MEASURES}
FROM s GROUP BY dimension, value"""

RATING_HISTOGRAM_PER_PRODUCT = f"""WITH {CURRENT_CTE},
c AS (SELECT product_id, rating, count(*) AS n FROM current_reviews GROUP BY product_id, rating)
SELECT product_id, rating, n, n::DOUBLE / sum(n) OVER (PARTITION BY product_id) AS share FROM c"""

MOST_HELPFUL_REVIEWS = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT * FROM current_reviews),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY total_pos_feedback_count DESC,
        total_neg_feedback_count ASC, source_file ASC, review_id ASC) AS rank FROM d)
SELECT product_id, rank::INTEGER AS rank, source_file, review_id, total_pos_feedback_count,
       total_neg_feedback_count, review_title
FROM r WHERE rank <= 3"""

RECOMMENDATION_BY_RATING = f"""WITH {CURRENT_CTE}
SELECT rating, count(*) AS n_reviews, count(is_recommended) AS n_flagged,
       count(*) FILTER (WHERE is_recommended <> 0) AS n_recommended,
       {rate('count(*) FILTER (WHERE is_recommended <> 0)', 'count(is_recommended)')} AS recommend_rate
FROM current_reviews GROUP BY rating"""

REVIEW_LENGTH_BY_RATING = f"""WITH {CURRENT_CTE},
t AS (SELECT rating, review_text IS NOT NULL AND len(regexp_extract_all(review_text, '{WORD}')) > 0 AS has_text,
             length(review_text)::BIGINT AS chars, len(regexp_extract_all(review_text, '{WORD}'))::BIGINT AS words
      FROM current_reviews)
SELECT rating, count(*) AS n_reviews, count(*) FILTER (WHERE has_text) AS n_with_text,
       avg(chars) FILTER (WHERE has_text) AS avg_chars, avg(words) FILTER (WHERE has_text) AS avg_words,
       max(chars) FILTER (WHERE has_text) AS max_chars
FROM t GROUP BY rating"""

REVIEW_TERM_FREQUENCY = f"""WITH {CURRENT_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, rating,
                 list_transform(list_filter(regexp_extract_all(review_text, '\\p{{L}}+'), lambda w: length(w) >= 3),
                                lambda w: lower(w)) AS words
          FROM current_reviews WHERE rating IS NOT NULL),
w AS (SELECT rid, rating, unnest(words) AS word FROM rows_),
c AS (SELECT rating, word, count(*) AS n_occurrences, count(DISTINCT rid) AS n_reviews
      FROM w GROUP BY rating, word),
r AS (SELECT *, row_number() OVER (PARTITION BY rating ORDER BY n_occurrences DESC, word ASC) AS rank FROM c)
SELECT rating, rank::INTEGER AS rank, word, n_occurrences, n_reviews FROM r WHERE rank <= 20"""

REVIEW_KEYWORD_SEARCH = f"""WITH {CURRENT_CTE},
m AS (SELECT product_id,
             coalesce(regexp_matches(lower(review_title), '(^|[^\\p{{L}}])sticky([^\\p{{L}}]|$)'), false)
             OR coalesce(regexp_matches(lower(review_text), '(^|[^\\p{{L}}])sticky([^\\p{{L}}]|$)'), false) AS hit
      FROM current_reviews)
SELECT product_id, count(*) FILTER (WHERE hit) AS n_mentions, count(*) AS n_reviews,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS share
FROM m GROUP BY product_id HAVING count(*) FILTER (WHERE hit) > 0"""

REVIEWER_PROFILE_CONFLICTS = f"""WITH {CURRENT_CTE},
s AS (SELECT author_id, 'skin_tone' AS attribute, skin_tone AS v FROM current_reviews
      UNION ALL SELECT author_id, 'eye_color', eye_color FROM current_reviews
      UNION ALL SELECT author_id, 'skin_type', skin_type FROM current_reviews
      UNION ALL SELECT author_id, 'hair_color', hair_color FROM current_reviews),
n AS (SELECT DISTINCT author_id, attribute,
             lower(regexp_replace(v, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS value
      FROM s WHERE author_id IS NOT NULL AND v IS NOT NULL)
SELECT author_id, attribute, count(*) AS n_values, list_sort(list(value)) AS values
FROM n GROUP BY author_id, attribute HAVING count(*) > 1"""

REPEAT_REVIEWERS_PER_PRODUCT = f"""WITH {CURRENT_CTE},
d AS (SELECT author_id, product_id, {STRICT_DATE} AS day, rating FROM current_reviews),
v AS (SELECT * FROM d WHERE author_id IS NOT NULL AND day IS NOT NULL),
p AS (SELECT author_id, product_id, count(*) AS n_reviews, count(DISTINCT day) AS n_days,
             min(day) AS first_date, max(day) AS last_date FROM v GROUP BY author_id, product_id),
m AS (SELECT author_id, product_id, day, avg(rating) AS mean FROM v GROUP BY author_id, product_id, day)
SELECT p.author_id, p.product_id, p.n_reviews, p.n_days, p.first_date, p.last_date,
       l.mean - f.mean AS rating_change
FROM p
JOIN m f ON f.author_id = p.author_id AND f.product_id = p.product_id AND f.day = p.first_date
JOIN m l ON l.author_id = p.author_id AND l.product_id = p.product_id AND l.day = p.last_date
WHERE p.n_days >= 2"""

REVIEWER_COHORT_RETENTION = f"""WITH {CURRENT_CTE},
v AS (SELECT author_id, date_trunc('month', {STRICT_DATE})::DATE AS month FROM current_reviews
      WHERE author_id IS NOT NULL AND {STRICT_DATE} IS NOT NULL),
a AS (SELECT DISTINCT author_id, month FROM v),
c AS (SELECT author_id, min(month) AS cohort_month FROM a GROUP BY author_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
act AS (SELECT c.cohort_month, datediff('month', c.cohort_month, a.month) AS k, count(*) AS active
        FROM a JOIN c USING (author_id) GROUP BY 1, 2),
grid AS (SELECT s.cohort_month, s.cohort_size, k.k FROM sizes s, range(0, 13) k(k)
         WHERE s.cohort_month + to_months(k.k::INTEGER) <= (SELECT max(month) FROM a))
SELECT g.cohort_month, g.k::INTEGER AS k, g.cohort_size, coalesce(act.active, 0)::BIGINT AS active,
       coalesce(act.active, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act ON g.cohort_month = act.cohort_month AND g.k = act.k"""

ROLLING_PRODUCT_RATING = f"""WITH {CURRENT_CTE},
v AS (SELECT product_id, {STRICT_DATE} AS d, rating FROM current_reviews),
days AS (SELECT product_id, d, count(*) AS n_day FROM v WHERE d IS NOT NULL GROUP BY product_id, d)
SELECT days.product_id, days.d, days.n_day,
       (SELECT count(*) FROM v WHERE v.product_id = days.product_id AND v.d BETWEEN days.d - 29 AND days.d) AS n_30d,
       (SELECT avg(rating) FROM v WHERE v.product_id = days.product_id AND v.d BETWEEN days.d - 29 AND days.d) AS avg_rating_30d
FROM days"""

REVIEW_LATENCY_DISTRIBUTION = f"""WITH {CURRENT_CTE},
v AS (SELECT (CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - {STRICT_DATE})::INTEGER AS lag_days
      FROM current_reviews WHERE {STRICT_DATE} IS NOT NULL),
c AS (SELECT lag_days, count(*) AS n FROM v GROUP BY lag_days)
SELECT lag_days, n, sum(n) OVER (ORDER BY lag_days)::DOUBLE / sum(n) OVER () AS cumulative_share FROM c"""

TRENDING_PRODUCTS = f"""WITH {CURRENT_CTE},
v AS (SELECT product_id, {STRICT_DATE} AS d FROM current_reviews),
dd AS (SELECT * FROM v WHERE d IS NOT NULL),
mx AS (SELECT max(d) AS top FROM dd),
c AS (SELECT product_id,
             count(*) FILTER (WHERE d BETWEEN (SELECT top FROM mx) - 29 AND (SELECT top FROM mx)) AS recent,
             count(*) FILTER (WHERE d BETWEEN (SELECT top FROM mx) - 59 AND (SELECT top FROM mx) - 30) AS previous
      FROM dd GROUP BY product_id),
g AS (SELECT *, (recent - previous)::DOUBLE / (previous + 1) AS growth FROM c WHERE recent >= 10),
r AS (SELECT *, row_number() OVER (ORDER BY growth DESC, recent DESC, product_id ASC) AS rank FROM g)
SELECT rank::INTEGER AS rank, product_id, recent, previous, growth FROM r WHERE rank <= 50"""

HEAVY_HITTER_AUTHORS = f"""WITH {CURRENT_CTE},
n AS (SELECT count(*) AS total FROM current_reviews),
c AS (SELECT author_id, count(*) AS est_count FROM current_reviews WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT author_id, est_count, est_count::DOUBLE / (SELECT total FROM n) AS share
FROM c WHERE est_count >= 0.001 * (SELECT total FROM n)"""
