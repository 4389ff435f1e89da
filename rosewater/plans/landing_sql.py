"""Oracle SQL (DuckDB dialect) stating what the landing jobs return."""

from __future__ import annotations

from rosewater.plans.catalogue_sql import CURRENT_CTE, STRICT_DATE
from rosewater.schemas import REVIEW_COLUMNS

LANDING_DAY = "CAST(landed_at AT TIME ZONE 'UTC' AS DATE)"

DAILY_LANDING_VOLUME = f"""SELECT {LANDING_DAY} AS landing_day, count(DISTINCT source_file) AS n_files,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {LANDING_DAY} - ({STRICT_DATE}) > 2) AS n_late,
       count(*) FILTER (WHERE ({STRICT_DATE}) IS NULL) AS n_undated,
       (count(*) FILTER (WHERE {LANDING_DAY} - ({STRICT_DATE}) > 2))::DOUBLE / count(*) AS late_share
FROM user_reviews GROUP BY 1"""

LANDING_RECONCILIATION = """WITH l AS (
    SELECT file_name, landed_at, max(size_bytes) AS size_bytes FROM landed_files
    WHERE starts_with(file_name, 'reviews_') AND ends_with(file_name, '.csv')
      AND path = 'raw_data/' || file_name AND NOT contains(file_name, '/')
    GROUP BY file_name, landed_at),
r AS (SELECT source_file AS file_name, landed_at, count(*) AS n_rows FROM user_reviews GROUP BY 1, 2)
SELECT coalesce(l.file_name, r.file_name) AS file_name, coalesce(l.landed_at, r.landed_at) AS landed_at,
       l.file_name IS NOT NULL AS in_listing, r.file_name IS NOT NULL AS in_rows,
       coalesce(r.n_rows, 0)::BIGINT AS n_rows, l.size_bytes,
       CASE WHEN l.file_name IS NOT NULL AND r.file_name IS NOT NULL THEN 'ok'
            WHEN l.file_name IS NOT NULL THEN 'missing_rows' ELSE 'unlisted' END AS status
FROM l FULL OUTER JOIN r ON l.file_name = r.file_name AND l.landed_at = r.landed_at"""

RAW_FOLDER_LISTING = """WITH c AS (
    SELECT path, arg_max(file_name, landed_at) AS file_name, arg_max(size_bytes, landed_at) AS size_bytes,
           max(landed_at) AS landed_at, count(*) AS n_landings
    FROM landed_files GROUP BY path)
SELECT path, file_name, size_bytes, landed_at, n_landings FROM c
WHERE path = 'raw_data/' || file_name AND NOT contains(file_name, '/')
  AND starts_with(file_name, 'reviews') AND ends_with(file_name, '.csv')
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND size_bytes > 0"""

RAW_REVIEW_LANDING = f"""WITH {CURRENT_CTE} SELECT * FROM current_reviews"""

_CLEAN = ", ".join(
    "is_recommended <> 0 AS is_recommended"
    if c == "is_recommended"
    else f"CAST(({STRICT_DATE}) AS TIMESTAMP) AS submission_time"
    if c == "submission_time"
    else c
    for c in REVIEW_COLUMNS
)

REVIEW_INCREMENTAL_LOAD = f"""WITH {CURRENT_CTE} SELECT {_CLEAN}, source_file, landed_at FROM current_reviews"""
