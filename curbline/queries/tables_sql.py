"""SQL equivalents of the queries in :mod:`curbline.queries.tables`."""

from curbline.queries.shared_sql import (
    CURRENT_TRIPS,
    FILE_MONTH,
    HOURLY_SUMMARY,
    IN_FILE_MONTH,
    IN_MONTH_TRIPS,
    YELLOW_TRIPS,
)

ONE_RAW_MONTH = f"""
SELECT * EXCLUDE (file_year, file_month), file_year AS year, file_month AS month
FROM yellow_trips WHERE {FILE_MONTH} = 202112
"""

ANALYTICAL_TABLE = f"SELECT {HOURLY_SUMMARY} FROM {IN_MONTH_TRIPS} GROUP BY ALL"

LAST_WRITE_WINS_SUMMARY = f"""
SELECT {HOURLY_SUMMARY}
FROM (
    SELECT * FROM {YELLOW_TRIPS}
    QUALIFY {FILE_MONTH} = max({FILE_MONTH}) OVER (PARTITION BY year(pickup), month(pickup))
)
GROUP BY ALL
"""

ONE_DELIVERY_SUMMARY = f"""
SELECT {HOURLY_SUMMARY} FROM {YELLOW_TRIPS} WHERE {FILE_MONTH} = 202201 GROUP BY ALL
"""

SCHEDULED_MONTHS_SUMMARY = f"""
SELECT {HOURLY_SUMMARY} FROM {IN_MONTH_TRIPS}
WHERE {FILE_MONTH} IN (202110, 202112, 202201) GROUP BY ALL
"""

BACKFILLED_SUMMARY = f"""
SELECT {HOURLY_SUMMARY}, {FILE_MONTH} NOT IN (202111, 202201) AS backfilled
FROM {IN_MONTH_TRIPS} WHERE {FILE_MONTH} BETWEEN 201012 AND 202202 GROUP BY ALL
"""

LATEST_REVISIONS = f"""
SELECT * EXCLUDE (file_year, file_month, pickup, dropoff), file_year AS year, file_month AS month
FROM {CURRENT_TRIPS}
"""

LATEST_REVISIONS_SUMMARY = f"""
SELECT {HOURLY_SUMMARY}, revision FROM {CURRENT_TRIPS} WHERE {IN_FILE_MONTH} GROUP BY ALL
"""

SUMMARY_WITH_OUT_OF_MONTH_TRIPS = f"""
SELECT {HOURLY_SUMMARY}, count(*) FILTER (NOT {IN_FILE_MONTH}) AS stray_rows
FROM {YELLOW_TRIPS} WHERE pickup IS NOT NULL GROUP BY ALL
"""

SUMMARY_AUDIT = f"""
WITH stored AS ({ANALYTICAL_TABLE}), fresh AS ({LATEST_REVISIONS_SUMMARY})
SELECT coalesce(s.year, f.year) AS year, coalesce(s.month, f.month) AS month,
    count(s.qty) AS stored_rows, count(f.qty) AS current_rows,
    coalesce(sum(s.qty), 0)::BIGINT AS stored_qty, coalesce(sum(f.qty), 0)::BIGINT AS current_qty,
    count(*) FILTER (s.qty IS DISTINCT FROM f.qty) AS differing_rows,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN differing_rows > 0 THEN 'stale' ELSE 'ok' END
        AS status
FROM stored s FULL JOIN fresh f
    ON s.year = f.year AND s.month = f.month AND s.day = f.day AND s.hour = f.hour
    AND s.pulocationid IS NOT DISTINCT FROM f.pulocationid
    AND s.dolocationid IS NOT DISTINCT FROM f.dolocationid
GROUP BY 1, 2
"""

REVISION_COVERAGE_RESULTS = """
WITH editions AS (
    SELECT file_year, file_month, revision, count(*) AS row_count,
        (count(DISTINCT pickup::DATE) FILTER (
            year(pickup) = file_year AND month(pickup) = file_month
        ))::INT AS covered_days
    FROM (
        SELECT file_year, file_month, 0 AS revision, tpep_pickup_datetime AS pickup
        FROM yellow_trips
        UNION ALL
        SELECT file_year, file_month, revision, tpep_pickup_datetime FROM yellow_reissues
    )
    GROUP BY ALL
), judged AS (
    SELECT *,
        10 * covered_days >= 9 * day(last_day(make_date(file_year, file_month, 1))) AS accepted
    FROM editions
)
SELECT *, max(revision) FILTER (accepted) OVER so_far AS served_revision,
    coalesce(arg_max(row_count, revision) FILTER (accepted) OVER so_far, 0) AS served_rows
FROM judged
WINDOW so_far AS (PARTITION BY file_year, file_month ORDER BY revision)
"""

MONTHLY_ROW_COUNTS = f"""
SELECT file_year AS year, file_month AS month,
    count(DISTINCT (date_trunc('hour', pickup), pulocationid, dolocationid))
        FILTER ({IN_FILE_MONTH}) AS rows_written,
    count(*) FILTER ({IN_FILE_MONTH} IS NOT TRUE) AS trips_left_out
FROM {YELLOW_TRIPS} GROUP BY ALL
"""
