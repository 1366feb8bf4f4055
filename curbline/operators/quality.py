"""Data quality checks on deliveries. Ingestion does not validate content, so issues surface here."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    month,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from curbline.feeds import YELLOW, Feed
from curbline.functions.clock import month_number, month_start, seconds_between
from curbline.functions.values import is_blank
from curbline.operators.membership import might_contain, build_bloom_filter
from curbline.operators.trips import (
    DELIVERY_KEYS,
    ROUTE_KEYS,
    cast_column_or_null,
    normalize_trips,
    is_in_delivery_month,
    pickup_hour,
    filter_in_month_trips,
)
from curbline.operators.zones import join_zone_lookup


def count_quality_issues(
    deliveries: DataFrame, zones: DataFrame, feed: Feed = YELLOW
) -> DataFrame:
    """Count, per delivery, the rows with each issue that distorts metrics or breaks training.

    Issues are counted map-side, and only duplicate candidates are shuffled as full rows.
    """
    trips = join_zone_lookup(
        normalize_trips(deliveries, feed),
        zones,
        "pulocationid",
        origin_listed=lit(True),
    )
    trips = join_zone_lookup(trips, zones, "dolocationid", destination_listed=lit(True))

    def is_unknown_zone(zone_col: str, match_col: str) -> Column:
        return col(zone_col).isNotNull() & col(match_col).isNull()

    checks = {
        "null_pickups": col("pickup_time").isNull(),
        "null_dropoffs": col("dropoff_time").isNull(),
        "stray_pickups": ~is_in_delivery_month(),
        "reversed_times": col("dropoff_time") < col("pickup_time"),
        "null_zones": col("pulocationid").isNull() | col("dolocationid").isNull(),
        "unknown_zones": is_unknown_zone("pulocationid", "origin_listed")
        | is_unknown_zone("dolocationid", "destination_listed"),
        "zero_fares": col("fare_amount") == 0,
        "negative_fares": col("fare_amount") < 0,
    }
    issue_counts = trips.groupBy(*DELIVERY_KEYS).agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    candidate_counts = (
        find_duplicate_candidates(deliveries)
        .groupBy(deliveries.columns)
        .agg(count("*").alias("n"))
    )
    duplicate_counts = candidate_counts.groupBy(*DELIVERY_KEYS).agg(
        F.sum(col("n") - 1).alias("repeated_rows")
    )
    return issue_counts.join(duplicate_counts, list(DELIVERY_KEYS), "left").fillna(
        0, "repeated_rows"
    )


def find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return all duplicate rows, plus a few false positives. Only 8-byte hashes are shuffled."""
    row_hash = xxhash64(*(df[f"`{name}`"] for name in df.columns))
    duplicate_hashes = (
        df.groupBy(row_hash.alias("fingerprint")).count().filter("count > 1")
    )
    return df.join(
        build_bloom_filter(duplicate_hashes, col("fingerprint")),
        might_contain(row_hash),
        "left_semi",
    )


def compute_delivery_lateness(trips: DataFrame) -> DataFrame:
    """Count each delivery's trips by the months from pickup to delivery (negative if early)."""
    pickup_month = month_number(year("pickup_time"), month("pickup_time"))
    months_late = (
        (month_number(*DELIVERY_KEYS) - pickup_month).cast("int").alias("months_late")
    )
    counts = trips.groupBy("dataset", *DELIVERY_KEYS, months_late).agg(
        count("*").alias("trips")
    )
    delivery_total = F.sum("trips").over(Window.partitionBy("dataset", *DELIVERY_KEYS))
    return counts.withColumn("share", col("trips") / delivery_total)


def compute_column_profile(deliveries: DataFrame) -> DataFrame:
    """Count nulls and blanks per delivery and column, with the previous delivery's null share.

    All columns are counted in one aggregation, and only the totals are unpivoted into rows.
    """

    def build_column_stats(field: StructField) -> Column:
        column = deliveries[f"`{field.name}`"]
        is_string = isinstance(field.dataType, StringType)
        return struct(
            lit(field.name.lower()).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            (count_if(is_blank(column)) if is_string else lit(0).cast("bigint")).alias(
                "blank_count"
            ),
        )

    fields = [field for field in deliveries.schema if field.name not in DELIVERY_KEYS]
    history_window = Window.partitionBy("column_name").orderBy(*DELIVERY_KEYS)
    return (
        deliveries.groupBy(*DELIVERY_KEYS)
        .agg(array(*map(build_column_stats, fields)).alias("columns"))
        .select(*DELIVERY_KEYS, inline("columns"))
        .withColumn("null_share", col("null_count") / col("row_count"))
        .withColumn("previous_null_share", lag("null_share").over(history_window))
    )


def add_rejection_reason(
    deliveries: DataFrame, zones: DataFrame, feed: Feed = YELLOW
) -> DataFrame:
    """Add ``reason``: why a row is excluded from the analytical table and model, or null if valid.

    Missing drop-offs, missing destinations and unusual fares are harmless there and are accepted.
    """
    joined = join_zone_lookup(deliveries, zones, feed.origin, origin_listed=lit(True))
    pickup = cast_column_or_null(deliveries, feed.pickup, TimestampNTZType())
    reason = (
        when(pickup.isNull(), "no_pickup")
        .when(~is_in_delivery_month(pickup), "other_month")
        .when(col(feed.origin).isNull(), "no_origin")
        .when(col("origin_listed").isNull(), "unknown_origin")
    )
    return joined.select(*deliveries.columns, reason.alias("reason"))


def find_duplicates(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Find trips with multiple rows, whether re-sent or refunded, within or across deliveries.

    Rows belong to the same trip if their timestamps, zones and ``extra_keys`` columns match. The
    deliveries containing a trip are tracked in a bitmap with 64 months per word. Unlike a set or a
    distinct count, this needs only a single plain hash aggregation.
    """
    delivery_month = month_number(*DELIVERY_KEYS)
    word_index = shiftright(delivery_month, 6)
    month_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(delivery_month, 64).cast("int")
    )
    word_indices = [index for (index,) in trips.select(word_index).distinct().collect()]
    masks = (
        bit_or(when(word_index == index, month_bit).otherwise(0))
        for index in word_indices
    )
    file_count = sum(map(bit_count, masks), lit(0))
    return (
        trips.filter(col("pickup_time").isNotNull())
        .groupBy(*extra_keys, "pickup_time", "dropoff_time", *ROUTE_KEYS)
        .agg(
            count("*").alias("copies"),
            count_if(col("fare_amount") < 0).alias("refund_rows"),
            file_count.cast("bigint").alias("files"),
            month_start(F.min(delivery_month)).alias("first_file"),
            month_start(F.max(delivery_month)).alias("last_file"),
        )
        .filter(col("copies") > 1)
    )


def detect_pickup_gaps(
    trips: DataFrame, gap_threshold: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps between consecutive pickups that are longer than ``gap_threshold``.

    Individual pickups are never sorted. A gap of more than an hour cannot fall within one clock
    hour, so only each hour's first and last pickup are needed. Consecutive hours are compared
    within each month, then consecutive months are compared with each other.
    """
    if gap_threshold < timedelta(hours=1):
        raise ValueError(
            "outages shorter than an hour cannot be told from hourly bounds"
        )

    def add_gap_start(bounds: DataFrame, window: WindowSpec) -> DataFrame:
        return bounds.withColumn("gap_start", lag("last").over(window))

    hourly_bounds = (
        filter_in_month_trips(trips)
        .groupBy(month_number(*DELIVERY_KEYS).alias("month"), pickup_hour())
        .agg(F.min("pickup_time").alias("first"), F.max("pickup_time").alias("last"))
    )
    hourly_bounds = add_gap_start(
        hourly_bounds, Window.partitionBy("month").orderBy("first")
    )
    is_gap = col("first") - col("gap_start") > lit(gap_threshold)
    gap = struct("gap_start", col("first").alias("gap_end"))
    monthly_bounds = hourly_bounds.groupBy("month").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        collect_list(when(is_gap, gap)).alias("inside"),
    )
    # This is the only unpartitioned window; it processes just twelve rows per year.
    monthly_bounds = add_gap_start(monthly_bounds, Window.orderBy("month"))
    gaps = when(is_gap, array_append("inside", gap)).otherwise(col("inside"))
    return monthly_bounds.select(inline(gaps)).withColumn(
        "gap_seconds", seconds_between(col("gap_start"), col("gap_end"))
    )
