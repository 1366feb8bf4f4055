"""SQL reference queries for :mod:`curbline.queries.demand`."""

from curbline.queries.shared_sql import (
    ALL_TRIPS,
    COVERED_DAYS,
    IN_FILE_MONTH,
    IN_MONTH_TRIPS,
    SERVED_TRIPS,
    VALID_DURATION_TRIPS,
)

_ZONE_DATE_GRID = f"(SELECT * FROM (SELECT DISTINCT pulocationid FROM {SERVED_TRIPS}), {COVERED_DAYS})"

DAILY_ZONE_DEMAND = f"""
SELECT pulocationid, date AS pickup_date, coalesce(trips, 0) AS qty
FROM {_ZONE_DATE_GRID}
LEFT JOIN (
    SELECT pulocationid, pickup::DATE AS date, count(*) AS trips FROM {SERVED_TRIPS} GROUP BY ALL
) USING (pulocationid, date)
"""

HOURLY_ZONE_DEMAND = f"""
SELECT pulocationid, hour_start, count(pickup) AS qty, count(DISTINCT dolocationid) AS destinations
FROM (SELECT pulocationid, date + to_hours(unnest(range(24))) AS hour_start FROM {_ZONE_DATE_GRID})
LEFT JOIN (SELECT *, date_trunc('hour', pickup) AS hour_start FROM {SERVED_TRIPS})
    USING (pulocationid, hour_start)
GROUP BY ALL
"""

WEEKLY_PROFILE = f"""
SELECT pulocationid, dow, hour, qty, days, qty / days AS mean_qty,
    qty / sum(qty) OVER (PARTITION BY pulocationid) AS share,
    row_number() OVER (PARTITION BY pulocationid ORDER BY qty / days DESC, dow, hour) = 1 AS is_peak
FROM (
    SELECT pulocationid, (dayofweek(pickup) + 1)::INT AS dow, hour(pickup)::INT AS hour,
        count(*) AS qty
    FROM {SERVED_TRIPS} GROUP BY ALL
)
JOIN (SELECT dayofweek(date) + 1 AS dow, count(*) AS days FROM {COVERED_DAYS} GROUP BY ALL)
    USING (dow)
"""

MONTHLY_GROWTH = f"""
WITH monthly AS (
    SELECT date_trunc('month', pickup_date) AS first_day, pulocationid, sum(qty)::BIGINT AS qty,
        avg(qty) AS daily_qty
    FROM ({DAILY_ZONE_DEMAND}) GROUP BY ALL
)
SELECT year(m.first_day)::INT AS year, month(m.first_day)::INT AS month, m.pulocationid, m.qty,
    m.daily_qty, (rank() OVER (PARTITION BY m.first_day ORDER BY m.qty DESC))::INT AS zone_rank,
    p.qty AS previous_qty, m.daily_qty / nullif(p.daily_qty, 0) AS growth_factor
FROM monthly m
LEFT JOIN monthly p
    ON p.pulocationid = m.pulocationid AND p.first_day = m.first_day - INTERVAL 1 MONTH
"""

DAILY_TREND = f"""
WITH daily AS ({DAILY_ZONE_DEMAND})
SELECT d.pulocationid, d.pickup_date, d.qty,
    (count(*) FILTER (e.pickup_date > d.pickup_date - 7))::INT AS days_in_week,
    avg(e.qty) FILTER (e.pickup_date > d.pickup_date - 7) AS mean_7d,
    max(e.qty) FILTER (e.pickup_date = d.pickup_date - 7) AS week_ago_qty
FROM daily d
JOIN daily e
    ON e.pulocationid = d.pulocationid AND e.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date
GROUP BY 1, 2, 3
"""

DAILY_ANOMALIES = f"""
WITH usual AS (
    SELECT *, median(qty) OVER (PARTITION BY pulocationid, dayofweek(pickup_date)) AS usual_qty
    FROM ({DAILY_ZONE_DEMAND})
), scattered AS (
    SELECT *, greatest(
        median(abs(qty - usual_qty)) OVER (PARTITION BY pulocationid, dayofweek(pickup_date)), 1
    ) AS spread
    FROM usual
)
SELECT *, (qty - usual_qty) / spread AS score,
    CASE WHEN qty > usual_qty THEN 'surge' ELSE 'drop' END AS direction
FROM scattered WHERE abs(score) >= 4
"""

FEED_SHARES = f"""
SELECT *, qty / sum(qty) OVER (PARTITION BY year, month, pulocationid) AS share,
    row_number() OVER (PARTITION BY year, month, pulocationid ORDER BY qty DESC, dataset) = 1
        AS is_leader
FROM (
    SELECT file_year AS year, file_month AS month, pulocationid, dataset, count(*) AS qty
    FROM {ALL_TRIPS} WHERE {IN_FILE_MONTH} AND dropoff IS NOT NULL GROUP BY ALL
)
"""

PEAK_CONCURRENCY = f"""
WITH trips AS (
    SELECT pickup, dropoff FROM {IN_MONTH_TRIPS}
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 6 HOUR
), hours AS (
    SELECT hour_start, count(*) AS active_trips
    FROM (
        SELECT unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR)) AS hour_start
        FROM trips
    ) GROUP BY ALL
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT pickup AS instant, 1 AS change FROM trips
        UNION ALL SELECT dropoff, -1 FROM trips
        UNION ALL SELECT hour_start, 0 FROM hours
    ) GROUP BY instant
)
SELECT hour_start, active_trips, under_way::BIGINT AS peak_trips, instant AS peak_time
FROM hours JOIN levels ON date_trunc('hour', instant) = hour_start
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1
"""

NET_FLOW = f"""
SELECT *, arrivals - departures AS net,
    (sum(arrivals - departures) OVER day)::BIGINT AS day_net
FROM (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM (
        SELECT pulocationid AS locationid, pickup AS moment, false AS arrives FROM {VALID_DURATION_TRIPS}
        UNION ALL SELECT dolocationid, dropoff, true FROM {VALID_DURATION_TRIPS}
    ) GROUP BY ALL
)
WINDOW day AS (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)
"""
