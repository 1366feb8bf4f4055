"""SQL reference queries for :mod:`curbline.queries.quality`."""

from curbline.feeds import FEEDS
from curbline.queries.shared_sql import (
    ALL_TRIPS,
    CURRENT_TRIPS,
    HOURLY_SUMMARY,
    IN_FILE_MONTH,
    IN_MONTH_TRIPS,
    YELLOW_TRIPS,
)

_EXPECTED_MONTHS = """(
    SELECT dataset, year(first_day)::INT AS year, month(first_day)::INT AS month
    FROM (
        SELECT dataset,
            unnest(generate_series(since, DATE '2022-03-01', INTERVAL 1 MONTH)) AS first_day
        FROM (VALUES ('yellow', DATE '2010-11-01'), ('green', DATE '2013-11-01'),
            ('fhv', DATE '2018-12-01'), ('fhvhv', DATE '2018-12-01')) feeds(dataset, since)
    )
)"""

MONTH_COVERAGE = f"""
SELECT e.dataset, year, month, count(t.dataset) AS row_count, row_count > 0 AS present
FROM {_EXPECTED_MONTHS} e
LEFT JOIN {ALL_TRIPS} t ON t.dataset = e.dataset AND file_year = year AND file_month = month
GROUP BY 1, 2, 3
"""

FILE_AVAILABILITY = f"""
WITH files AS (
    SELECT *, printf('%s_tripdata_%d-%02d.%s', dataset, year, month,
        CASE WHEN year <= 2010 THEN 'csv' ELSE 'parquet' END) AS file_name
    FROM {_EXPECTED_MONTHS}
), landed AS (
    SELECT dataset, file_year AS year, file_month AS month FROM {ALL_TRIPS} WHERE file_year > 2010
    UNION SELECT 'yellow', file_year, file_month FROM yellow_early_trips WHERE file_year > 2010
    UNION SELECT 'yellow', file_year, file_month FROM yellow_csv_lines WHERE file_year <= 2010
), latest AS (
    SELECT file_name, http_status, count(*) OVER (PARTITION BY file_name) AS probes
    FROM feed_probes
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY probed_at DESC, probe_id DESC) = 1
)
SELECT dataset, year, month, file_name, coalesce(probes, 0) AS probes, http_status,
    CASE WHEN is_landed THEN 'landed' WHEN http_status < 400 THEN 'to_fetch' ELSE 'unavailable' END
        AS state
FROM files
LEFT JOIN (SELECT *, true AS is_landed FROM landed) USING (dataset, year, month)
LEFT JOIN latest USING (file_name)
"""

DELIVERY_QUALITY_ISSUES = f"""
SELECT file_year, file_month, count(*) AS row_count,
    count(*) FILTER (pickup IS NULL) AS null_pickups,
    count(*) FILTER (dropoff IS NULL) AS null_dropoffs,
    count(*) FILTER (NOT {IN_FILE_MONTH}) AS stray_pickups,
    count(*) FILTER (dropoff < pickup) AS reversed_times,
    count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS null_zones,
    count(*) FILTER (
        pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT locationid FROM taxi_zones)
        OR dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT locationid FROM taxi_zones)
    ) AS unknown_zones,
    count(*) FILTER (fare_amount = 0) AS zero_fares,
    count(*) FILTER (fare_amount < 0) AS negative_fares,
    count(*) - any_value(distinct_rows) AS repeated_rows
FROM {YELLOW_TRIPS}
JOIN (
    SELECT file_year, file_month, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL
) USING (file_year, file_month)
GROUP BY file_year, file_month
"""

DELIVERY_LATENESS = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY dataset, file_year, file_month) AS share
FROM (
    SELECT dataset, file_year, file_month,
        ((file_year - year(pickup)) * 12 + file_month - month(pickup))::INT AS months_late,
        count(*) AS trips
    FROM {ALL_TRIPS} GROUP BY ALL
)
"""

_UNPIVOTED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS dataset, *
    FROM (
        SELECT file_year, file_month, COLUMNS(* EXCLUDE (file_year, file_month))::VARCHAR
        FROM {feed.name}_trips
    ) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (file_year, file_month))))"""
    for feed in FEEDS
)

COLUMN_PROFILE = f"""
SELECT *, lag(null_share) OVER (PARTITION BY dataset, column_name ORDER BY file_year, file_month)
    AS previous_null_share
FROM (
    SELECT dataset, file_year, file_month, lower(name) AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
        null_count / row_count AS null_share
    FROM ({_UNPIVOTED_COLUMNS}) GROUP BY 1, 2, 3, 4
)
"""

DUPLICATE_TRIPS = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    count(*) AS copies, count(*) FILTER (fare_amount < 0) AS refund_rows,
    count(DISTINCT file) AS files, min(file) AS first_file, max(file) AS last_file
FROM (SELECT *, make_date(file_year, file_month, 1) AS file FROM yellow_trips)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL HAVING copies > 1
"""

REISSUED_COUNT_CHANGES = f"""
WITH reissued AS (SELECT DISTINCT file_year, file_month FROM yellow_reissues),
before AS (
    SELECT {HOURLY_SUMMARY} FROM {IN_MONTH_TRIPS} JOIN reissued USING (file_year, file_month)
    GROUP BY ALL
), after AS (
    SELECT {HOURLY_SUMMARY} FROM {CURRENT_TRIPS} WHERE revision > 0 AND {IN_FILE_MONTH} GROUP BY ALL
)
SELECT coalesce(o.year, n.year) AS year, coalesce(o.month, n.month) AS month,
    coalesce(o.day, n.day) AS day, coalesce(o.hour, n.hour) AS hour,
    coalesce(o.pulocationid, n.pulocationid) AS pulocationid,
    coalesce(o.dolocationid, n.dolocationid) AS dolocationid,
    o.qty AS old_qty, n.qty AS new_qty,
    CASE WHEN o.qty IS NULL THEN 'added' WHEN n.qty IS NULL THEN 'removed' ELSE 'changed' END
        AS change
FROM before o FULL JOIN after n
    ON o.year = n.year AND o.month = n.month AND o.day = n.day AND o.hour = n.hour
    AND o.pulocationid IS NOT DISTINCT FROM n.pulocationid
    AND o.dolocationid IS NOT DISTINCT FROM n.dolocationid
WHERE o.qty IS DISTINCT FROM n.qty
"""

PICKUP_GAPS = f"""
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT lag(pickup) OVER (ORDER BY pickup) AS gap_start, pickup AS gap_end FROM {IN_MONTH_TRIPS}
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
"""
