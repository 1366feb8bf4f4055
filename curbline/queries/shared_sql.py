"""SQL fragments shared by the ``_sql`` modules.

Each ``..._TRIPS`` constant is a subquery with the columns ``pickup``, ``dropoff``, the zone IDs,
the four measures and the file month.
"""

_MEASURES = "passenger_count, trip_distance, fare_amount, tip_amount"
_NULL_MEASURES = """NULL::DOUBLE AS passenger_count, NULL::DOUBLE AS trip_distance,
    NULL::DOUBLE AS fare_amount, NULL::DOUBLE AS tip_amount"""

YELLOW_TRIPS = """(
    SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
)"""

ALL_TRIPS = f"""(
    SELECT 'yellow' AS dataset, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        pulocationid, dolocationid, {_MEASURES}, NULL::VARCHAR AS base, file_year, file_month
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
        {_MEASURES}, NULL, file_year, file_month
    FROM green_trips
    UNION ALL
    SELECT 'fhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        {_NULL_MEASURES}, dispatching_base_num, file_year, file_month
    FROM fhv_trips
    UNION ALL
    SELECT 'fhvhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        NULL, trip_miles, base_passenger_fare, tips, dispatching_base_num, file_year, file_month
    FROM fhvhv_trips
)"""

IN_FILE_MONTH = "(year(pickup) = file_year AND month(pickup) = file_month)"

IN_MONTH_TRIPS = f"(SELECT * FROM {YELLOW_TRIPS} WHERE {IN_FILE_MONTH})"

SERVED_TRIPS = f"""(
    SELECT * FROM {IN_MONTH_TRIPS} WHERE dropoff IS NOT NULL AND pulocationid IS NOT NULL
)"""

ROUTED_TRIPS = f"(SELECT * FROM {SERVED_TRIPS} WHERE dolocationid IS NOT NULL)"

VALID_DURATION_TRIPS = f"""(
    SELECT *, (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS seconds
    FROM {ROUTED_TRIPS} WHERE seconds BETWEEN 1 AND 21600
)"""

# All yellow rows from each month's latest revision, including the revision number.
CURRENT_TRIPS = """(
    SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM (
        SELECT *, 0 AS revision FROM yellow_trips
        UNION ALL BY NAME
        SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM yellow_reissues
    )
    QUALIFY revision = max(revision) OVER (PARTITION BY file_year, file_month)
)"""

TIP_RATIO = "tip_amount / nullif(fare_amount, 0)"

PICKUP_PARTS = """year(pickup)::INT AS year, month(pickup)::INT AS month, day(pickup)::INT AS day,
    hour(pickup)::INT AS hour, (dayofweek(pickup) + 1)::INT AS dow"""

METRIC_AGGREGATES = f"""count(dropoff) AS qty, avg(passenger_count) AS avg_passenger_count,
    avg(trip_distance) AS avg_trip_distance, avg({TIP_RATIO}) AS avg_tip_perc"""

# Select list for a SELECT ... FROM ... GROUP BY ALL query.
HOURLY_SUMMARY = f"{PICKUP_PARTS}, pulocationid, dolocationid, {METRIC_AGGREGATES}"

FILE_MONTH = "(file_year * 100 + file_month)"

COVERED_DAYS = """(
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT make_date(file_year, file_month, 1) AS first_day FROM yellow_trips)
)"""


def strict_timestamp_sql(expr: str) -> str:
    """Build SQL that strictly parses ``expr`` as a timestamp, yielding null for invalid input."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""
