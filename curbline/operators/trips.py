"""The common trip schema and the trip filters shared across analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_date, trunc, width_bucket
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from curbline.feeds import MEASURES, YELLOW, Feed
from curbline.frames import quoted
from curbline.functions.clock import calendar_parts, period_start, seconds_between
from curbline.functions.parsing import parse_or_cast
from curbline.functions.values import base_number, tip_ratio
from curbline.months import Month

DELIVERY_KEYS = ("file_year", "file_month")
ROUTE_KEYS = ("pulocationid", "dolocationid")

# Longer durations indicate a meter left running rather than a real trip.
MAX_TRIP_SECONDS = 6 * 3600


def cast_column_or_null(
    df: DataFrame, name: str | None, target_type: DataType
) -> Column:
    """Cast the named column (case-insensitive) to ``target_type``, or return null if it is missing."""
    for field in df.schema:
        if name is not None and field.name.lower() == name.lower():
            return parse_or_cast(col(quoted(field.name)), field.dataType, target_type)
    return lit(None).cast(target_type)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing ones with null."""
    return df.select(
        *(cast_column_or_null(df, f.name, f.dataType).alias(f.name) for f in schema)
    )


def normalize_trips(
    deliveries: DataFrame, feed: Feed = YELLOW, *extra_columns: str | Column
) -> DataFrame:
    """Map a feed's rows one-to-one to the common trip schema.

    The columns are ``pickup_time``, ``dropoff_time``, ``completed``, the two zone ids, the four
    measures, ``file_year`` and ``file_month``, then any ``extra_columns``. ``completed`` is true
    if a drop-off was recorded, even as an unparseable string. Measures that a feed lacks are null;
    a delivery missing the feed's time or zone columns raises ``ValueError``.
    """
    present = {name.lower() for name in deliveries.columns}
    required = (feed.pickup, feed.dropoff, feed.origin, feed.destination)
    if missing := [name for name in required if name.lower() not in present]:
        raise ValueError(f"not a {feed.name} delivery: it lacks {', '.join(missing)}")
    return deliveries.select(
        cast_column_or_null(deliveries, feed.pickup, TimestampNTZType()).alias(
            "pickup_time"
        ),
        cast_column_or_null(deliveries, feed.dropoff, TimestampNTZType()).alias(
            "dropoff_time"
        ),
        col(feed.dropoff).isNotNull().alias("completed"),
        cast_column_or_null(deliveries, feed.origin, LongType()).alias("pulocationid"),
        cast_column_or_null(deliveries, feed.destination, LongType()).alias(
            "dolocationid"
        ),
        *(
            cast_column_or_null(deliveries, feed.measures.get(m), DoubleType()).alias(m)
            for m in MEASURES
        ),
        *DELIVERY_KEYS,
        *extra_columns,
    )


def to_unified_schema(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's rows to the unified schema for all feeds, including the dispatching base."""
    base = base_number(col(feed.base)) if feed.base else lit(None).cast("string")
    return normalize_trips(deliveries, feed, base.alias("base_number")).select(
        lit(feed.name).alias("dataset"),
        *(
            "pickup_time",
            "dropoff_time",
            *ROUTE_KEYS,
            *MEASURES,
            "base_number",
            *DELIVERY_KEYS,
        ),
    )


def add_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the pickup's calendar fields and ``tip_perc``, the tip as a fraction of the fare."""
    return trips.withColumns(
        {**calendar_parts(col("pickup_time")), "tip_perc": tip_ratio()}
    )


def pickup_date() -> Column:
    return col("pickup_time").cast("date")


def pickup_hour() -> Column:
    return period_start("pickup_time").alias("hour_start")


def delivery_month_start() -> Column:
    """Return the first day of a row's delivery month."""
    return make_date(*DELIVERY_KEYS, lit(1))


def is_in_delivery_month(pickup: Column | None = None) -> Column:
    """Return whether the pickup falls in the delivery month, or null if the pickup time is null."""
    day = pickup_date() if pickup is None else pickup.cast("date")
    return trunc(day, "month") == delivery_month_start()


def filter_in_month_trips(trips: DataFrame) -> DataFrame:
    """Keep trips picked up in their delivery month."""
    return trips.filter(is_in_delivery_month())


def filter_served_trips(trips: DataFrame) -> DataFrame:
    """Keep trips that count as demand: in-month, completed, and with a non-null pickup zone."""
    return filter_in_month_trips(trips).filter(
        col("completed") & col("pulocationid").isNotNull()
    )


def filter_routed_trips(trips: DataFrame) -> DataFrame:
    """Keep trips that have both zone ids."""
    return trips.filter(
        col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    )


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Keep in-month trips with a route and a valid duration, which is added as ``seconds``."""
    seconds = seconds_between(col("pickup_time"), col("dropoff_time"))
    # Equivalent to between(), but evaluates the duration once instead of twice.
    is_valid_duration = width_bucket(seconds, lit(1), lit(MAX_TRIP_SECONDS + 1), 1) == 1
    return (
        filter_routed_trips(filter_in_month_trips(trips))
        .filter(is_valid_duration)
        .withColumn("seconds", seconds)
    )


def get_delivery_months(deliveries: DataFrame) -> list[Month]:
    """Return the distinct delivery months in chronological order. Collects one row per month."""
    return sorted(
        Month(*row) for row in deliveries.select(*DELIVERY_KEYS).distinct().collect()
    )


def to_raw_partition_columns(deliveries: DataFrame) -> DataFrame:
    """Rename the delivery month columns to match the raw table's partition columns."""
    return deliveries.withColumnsRenamed({"file_year": "year", "file_month": "month"})


def to_delivery_columns(raw: DataFrame) -> DataFrame:
    """Rename a raw table's partition columns to distinguish them from the pickup year and month."""
    return raw.withColumnsRenamed({"year": "file_year", "month": "file_month"})
