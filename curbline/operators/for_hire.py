"""Rider wait time and driver pay metrics for the high-volume for-hire companies."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from curbline.functions.clock import seconds_between
from curbline.functions.values import is_finite
from curbline.operators.quantiles import (
    range_partition_histogram,
    compute_partitioned_percentiles,
)
from curbline.operators.trips import to_raw_partition_columns, filter_in_month_trips

# Feed columns that :func:`compute_wait_and_pay_metrics` needs beyond the common trip schema.
FOR_HIRE_COLUMNS = ("hvfhs_license_num", "request_datetime", "driver_pay", "trip_time")

_GROUP_KEYS = ("year", "month", "hvfhs_license_num", "pulocationid")
_EARNINGS_COLUMNS = ("driver_pay", "fare_amount", "trip_time")
_WAIT_PERCENTILES = {"p50_wait_seconds": 50, "p90_wait_seconds": 90}


def compute_wait_and_pay_metrics(trips: DataFrame) -> DataFrame:
    """Compute wait times and driver pay per month, company and pickup zone, keeping null keys.

    Wait time is the whole seconds from request to pickup, or null if the request is missing or
    after the pickup. Its percentiles are exact and not interpolated. A trip counts as paid if its
    pay, fare and duration are all finite and positive. ``pay_per_hour`` and ``driver_share`` are
    ratios of sums over paid trips, so that short trips don't distort them.

    A single pass reduces the trips to a wait time histogram that also holds the sums. Bad
    timestamps make the number of distinct wait times unbounded, so the histogram is
    range-partitioned rather than sorted by group.
    """
    request_time = col("request_datetime").cast("timestamp_ntz")
    pickup_time = col("pickup_time")
    wait_seconds = when(
        pickup_time >= request_time, seconds_between(request_time, pickup_time)
    ).alias("wait")
    amounts = {name: col(name).cast("double") for name in _EARNINGS_COLUMNS}
    is_paid = reduce(
        and_, (is_finite(amount) & (amount > 0) for amount in amounts.values())
    )
    histogram = (
        to_raw_partition_columns(filter_in_month_trips(trips))
        .groupBy(*_GROUP_KEYS, wait_seconds)
        .agg(
            count("*").alias("copies"),
            count_if(is_paid).alias("paid_trips"),
            *(
                F.sum(when(is_paid, amount)).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )
    partitioned = range_partition_histogram(histogram, _GROUP_KEYS, "wait")
    has_wait = col("wait").isNotNull()
    percentiles = compute_partitioned_percentiles(
        partitioned.filter(has_wait), _GROUP_KEYS, "wait", _WAIT_PERCENTILES
    )
    total_pay = F.sum("driver_pay")
    return (
        partitioned.unionByName(percentiles, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("copies").alias("trips"),
            F.sum(when(has_wait, col("copies")).otherwise(0)).alias("waits"),
            *(F.max(name).alias(name) for name in _WAIT_PERCENTILES),
            F.sum("paid_trips").alias("paid_trips"),
            (3600 * total_pay / F.sum("trip_time")).alias("pay_per_hour"),
            (total_pay / F.sum("fare_amount")).alias("driver_share"),
        )
    )
