"""SQL equivalents of the queries in :mod:`curbline.queries.summaries`."""

from curbline.queries.shared_sql import (
    ALL_TRIPS,
    METRIC_AGGREGATES,
    HOURLY_SUMMARY,
    IN_FILE_MONTH,
    IN_MONTH_TRIPS,
    YELLOW_TRIPS,
    strict_timestamp_sql,
)

HOURLY_METRICS = f"SELECT {HOURLY_SUMMARY} FROM {YELLOW_TRIPS} GROUP BY ALL"

HOURLY_METRICS_FROM_TEXT = f"""
SELECT {HOURLY_SUMMARY}
FROM (
    SELECT *, {strict_timestamp_sql("tpep_pickup_datetime")} AS pickup, tpep_dropoff_datetime AS dropoff
    FROM yellow_early_trips
)
GROUP BY ALL
"""

HOURLY_METRICS_BY_FEED = f"""
SELECT dataset, {HOURLY_SUMMARY} FROM {ALL_TRIPS} WHERE {IN_FILE_MONTH} GROUP BY ALL
"""

ZONE_METRICS_BY_GRAIN = f"""
WITH trips AS {IN_MONTH_TRIPS}
SELECT 'day' AS grain, file_year AS year, file_month AS month, day(pickup)::INT AS day,
    pulocationid, {METRIC_AGGREGATES}
FROM trips GROUP BY ALL
UNION ALL
SELECT 'month', file_year, file_month, NULL, pulocationid, {METRIC_AGGREGATES} FROM trips GROUP BY ALL
UNION ALL
SELECT 'year', file_year, NULL, NULL, pulocationid, {METRIC_AGGREGATES} FROM trips GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, NULL, pulocationid, {METRIC_AGGREGATES} FROM trips GROUP BY ALL
"""

TIPS_BY_PAYMENT_AND_HOUR = f"""
SELECT payment_type, hour(pickup)::INT AS hour, count(*) AS trips,
    avg((tip_amount > 0)::INT) AS tipped_share,
    avg(tip_amount / fare_amount) AS mean_ratio,
    median(tip_amount / fare_amount) AS median_ratio,
    sum(tip_amount) / sum(fare_amount) AS pooled_ratio
FROM {IN_MONTH_TRIPS}
WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount)
GROUP BY ALL
"""

DAILY_REVENUE = """
WITH records AS (
    SELECT *, coalesce(fare_amount < 0, false) AS is_refund,
        (total_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT AS cents
    FROM (
        SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM yellow_trips
        WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(total_amount)
    )
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, fare_amount
    ) AS nth
    FROM records
), paired AS (
    SELECT *, count(*) OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, abs(fare_amount), nth
    ) = 2 AS has_partner
    FROM numbered
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid,
    count(*) FILTER (NOT is_refund) AS charges, count(*) FILTER (is_refund) AS refunds,
    count(*) FILTER (NOT is_refund AND NOT has_partner) AS net_trips,
    count(*) FILTER (is_refund AND NOT has_partner) AS unmatched_refunds,
    coalesce(sum(cents) FILTER (NOT is_refund), 0)::BIGINT AS charged_cents,
    coalesce(sum(cents) FILTER (is_refund), 0)::BIGINT AS refund_cents,
    sum(cents)::BIGINT AS net_cents
FROM paired GROUP BY ALL
"""

WAIT_AND_PAY_METRICS = """
WITH rides AS (
    SELECT *, floor(date_diff('microsecond', request_datetime, pickup_datetime) / 1e6) AS wait,
        isfinite(driver_pay) AND driver_pay > 0 AND isfinite(base_passenger_fare)
            AND base_passenger_fare > 0 AND trip_time > 0 AS paid
    FROM fhvhv_trips
    WHERE year(pickup_datetime) = file_year AND month(pickup_datetime) = file_month
), companies AS (
    SELECT file_year AS year, file_month AS month, hvfhs_license_num, pulocationid,
        count(*) AS trips, count(*) FILTER (wait >= 0) AS waits,
        list(wait::BIGINT ORDER BY wait) FILTER (wait >= 0) AS in_order,
        count(*) FILTER (paid) AS paid_trips, sum(driver_pay) FILTER (paid) AS pay,
        sum(trip_time) FILTER (paid) AS seconds, sum(base_passenger_fare) FILTER (paid) AS fares
    FROM rides GROUP BY ALL
)
SELECT year, month, hvfhs_license_num, pulocationid, trips, waits,
    in_order[ceil(waits / 2)::BIGINT] AS p50_wait_seconds,
    in_order[ceil(9 * waits / 10)::BIGINT] AS p90_wait_seconds,
    paid_trips, 3600 * pay / seconds AS pay_per_hour, pay / fares AS driver_share
FROM companies
"""
