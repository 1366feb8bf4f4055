"""SQL equivalents of the queries in :mod:`curbline.queries.trips`."""

from curbline.queries.shared_sql import (
    ALL_TRIPS,
    FILE_MONTH,
    IN_FILE_MONTH,
    PICKUP_PARTS,
    TIP_RATIO,
    YELLOW_TRIPS,
    strict_timestamp_sql,
)

_CORE_COLUMNS = """tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, trip_distance, fare_amount, tip_amount, file_year, file_month"""

ENRICHED_TRIPS = f"SELECT {_CORE_COLUMNS}, {PICKUP_PARTS}, {TIP_RATIO} AS tip_perc FROM {YELLOW_TRIPS}"

PARSED_PICKUPS = f"""
SELECT tpep_pickup_datetime AS pickup_text, {strict_timestamp_sql("tpep_pickup_datetime")} AS pickup_time,
    file_year, file_month
FROM yellow_early_trips
"""

PICKUP_CALENDAR = (
    f"SELECT dataset, pickup AS pickup_time, {PICKUP_PARTS} FROM {ALL_TRIPS}"
)

TIP_RATIOS = f"""
SELECT dataset, fare_amount, tip_amount, {TIP_RATIO} AS tip_perc
FROM {ALL_TRIPS} WHERE dataset <> 'fhv'
"""

DUE_DELIVERY = f"SELECT * FROM yellow_trips WHERE {FILE_MONTH} = 202203"

UNIFIED_TRIPS = f"""
SELECT dataset, pickup AS pickup_time, dropoff AS dropoff_time, pulocationid, dolocationid,
    passenger_count, trip_distance, fare_amount, tip_amount,
    nullif(
        translate(trim(base, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''
    ) AS base_number,
    file_year, file_month
FROM {ALL_TRIPS}
"""

SCREENED_TRIPS = f"""
SELECT {_CORE_COLUMNS},
    CASE WHEN pickup IS NULL THEN 'no_pickup'
        WHEN NOT {IN_FILE_MONTH} THEN 'other_month'
        WHEN pulocationid IS NULL THEN 'no_origin'
        WHEN pulocationid NOT IN (SELECT locationid FROM taxi_zones) THEN 'unknown_origin'
    END AS reason
FROM {YELLOW_TRIPS}
"""
