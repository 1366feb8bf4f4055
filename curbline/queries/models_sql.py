"""SQL reference queries for the :mod:`curbline.queries.models` reports that need no fitted model."""

from curbline.queries.shared_sql import IN_MONTH_TRIPS, PICKUP_PARTS

MODEL_ROWS = f"""
SELECT {PICKUP_PARTS}, pulocationid, dolocationid, count(dropoff) AS qty
FROM {IN_MONTH_TRIPS} WHERE pulocationid IS NOT NULL GROUP BY ALL
"""

TRAINING_COLUMNS = f"SELECT pulocationid, hour, dow, qty FROM ({MODEL_ROWS})"

FEATURE_VECTORS = f"""
SELECT * EXCLUDE (qty), pulocationid::DOUBLE AS feature_0, hour::DOUBLE AS feature_1,
    dow::DOUBLE AS feature_2, qty
FROM ({MODEL_ROWS})
"""

BASELINE_ERRORS = f"""
WITH marked AS (
    SELECT *, year * 12 + month = max(year * 12 + month) OVER () AS is_test FROM ({MODEL_ROWS})
), means AS (
    SELECT *, avg(qty) FILTER (NOT is_test) OVER () AS overall,
        avg(qty) FILTER (NOT is_test) OVER (PARTITION BY pulocationid) AS by_zone,
        avg(qty) FILTER (NOT is_test) OVER (PARTITION BY pulocationid, hour, dow) AS by_cell
    FROM marked
), test AS (SELECT * FROM means WHERE is_test AND overall IS NOT NULL)
SELECT baseline, count(*) AS test_rows, count(*) FILTER (fell_back) AS fallback_rows,
    avg(abs(qty - guess)) AS mae, sqrt(avg((qty - guess) ** 2)) AS rmse
FROM (
    SELECT 'overall' AS baseline, qty, overall AS guess, false AS fell_back FROM test
    UNION ALL SELECT 'zone', qty, coalesce(by_zone, overall), by_zone IS NULL FROM test
    UNION ALL
    SELECT 'zone_hour_dow', qty, coalesce(by_cell, by_zone, overall), by_cell IS NULL FROM test
)
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH counts AS (
    SELECT year * 12 + month AS period, feature, value, count(*) AS n
    FROM (SELECT year, month, pulocationid, hour::BIGINT AS hour, dow::BIGINT AS dow, qty
        FROM ({MODEL_ROWS}))
    UNPIVOT (value FOR feature IN (pulocationid, hour, dow, qty))
    GROUP BY ALL
), sides AS (
    SELECT m.year, m.month, feature, value,
        coalesce(sum(n) FILTER (period = m.year * 12 + m.month), 0) AS now,
        coalesce(sum(n) FILTER (period < m.year * 12 + m.month), 0) AS before
    FROM (SELECT DISTINCT year, month FROM ({MODEL_ROWS})) m, counts
    GROUP BY ALL
), shares AS (
    SELECT *, sum(now) OVER whole AS month_rows, sum(before) OVER whole AS history_rows
    FROM sides WINDOW whole AS (PARTITION BY year, month, feature)
)
SELECT year, month, feature, month_rows::BIGINT AS month_rows, history_rows::BIGINT AS history_rows,
    count(*) FILTER (now > 0 AND before = 0) AS new_values,
    sum(abs(now / month_rows - before / history_rows)) / 2 AS drift
FROM shares WHERE history_rows > 0 GROUP BY ALL
"""

VALID_DURATION_TEST_TRIPS = """
WITH timed AS (
    SELECT *, file_year * 12 + file_month AS delivery,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
    FROM yellow_trips
    WHERE year(tpep_pickup_datetime) = file_year AND month(tpep_pickup_datetime) = file_month
        AND seconds BETWEEN 1 AND 21600
), latest AS (SELECT max(delivery) AS delivery FROM timed)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, seconds AS duration_seconds,
    (SELECT quantile_disc(seconds, 0.5) FROM timed ANTI JOIN latest USING (delivery))
        AS baseline_seconds
FROM timed SEMI JOIN latest USING (delivery)
"""
