"""SQL reference queries for :mod:`curbline.queries.routes`."""

from curbline.queries.shared_sql import (
    ALL_TRIPS,
    IN_MONTH_TRIPS,
    ROUTED_TRIPS,
    VALID_DURATION_TRIPS,
    TIP_RATIO,
)

TOP_ROUTES = f"""
SELECT year, month, route_rank::INT AS route_rank, pulocationid, dolocationid,
    o.zone_name AS origin_name, d.zone_name AS destination_name, qty, share
FROM (
    SELECT *, qty / sum(qty) OVER (PARTITION BY year, month) AS share,
        row_number() OVER (PARTITION BY year, month ORDER BY qty DESC, pulocationid, dolocationid)
            AS route_rank
    FROM (
        SELECT file_year AS year, file_month AS month, pulocationid, dolocationid, count(*) AS qty
        FROM {ROUTED_TRIPS} GROUP BY ALL
    )
)
LEFT JOIN taxi_zones o ON o.locationid = pulocationid
LEFT JOIN taxi_zones d ON d.locationid = dolocationid
WHERE route_rank <= 20
"""

BOROUGH_FLOWS = f"""
SELECT file_year AS year, file_month AS month, o.borough AS origin_borough,
    d.borough AS destination_borough, count(dropoff) AS qty,
    avg(trip_distance) AS avg_trip_distance, avg({TIP_RATIO}) AS avg_tip_perc
FROM {IN_MONTH_TRIPS}
LEFT JOIN taxi_zones o ON o.locationid = pulocationid
LEFT JOIN taxi_zones d ON d.locationid = dolocationid
GROUP BY ALL
"""

TRAVEL_TIMES = f"""
SELECT pulocationid, dolocationid, hour(pickup)::INT AS hour, count(*) AS trips,
    avg(seconds) AS mean_seconds,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS p50_seconds,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM {VALID_DURATION_TRIPS} GROUP BY 1, 2, 3
"""

# Direct edges only; the tests compute shortest paths from them with Dijkstra's algorithm.
ROUTE_EDGES = f"""
SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2] AS seconds
FROM {VALID_DURATION_TRIPS} WHERE pulocationid <> dolocationid GROUP BY 1, 2 HAVING count(*) >= 3
"""

FLOW_REGIONS = f"""
WITH RECURSIVE trips AS {ROUTED_TRIPS},
zones AS (SELECT pulocationid AS zone FROM trips UNION SELECT dolocationid FROM trips),
main AS (
    SELECT pulocationid AS zone, dolocationid AS destination
    FROM trips WHERE pulocationid <> dolocationid GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1
),
ties AS (SELECT zone AS a, destination AS b FROM main UNION SELECT destination, zone FROM main),
reach AS (
    SELECT zone, zone AS other FROM zones
    UNION SELECT zone, b FROM reach JOIN ties ON a = other
)
SELECT zone AS locationid, destination AS main_destination, min(other) AS region_id,
    count(*) AS region_zones
FROM reach LEFT JOIN main USING (zone) GROUP BY 1, 2
"""

FREQUENT_ROUTES = f"""
SELECT dataset, pulocationid, dolocationid, count(*) AS estimated_trips,
    (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS total_trips
FROM {ALL_TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY estimated_trips * 500 >= total_trips
"""
