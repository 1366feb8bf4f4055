"""Approximate aggregations using sketches, whose size doesn't grow with the number of trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    when,
    xxhash64,
)

from curbline.functions.clock import period_start
from curbline.functions.values import is_finite, tip_ratio
from curbline.operators.trips import (
    ROUTE_KEYS,
    pickup_hour,
    to_raw_partition_columns,
    filter_routed_trips,
    filter_in_month_trips,
)

# 2**14 registers give a standard error of 0.8% and use 8 kB.
_HLL_PRECISION = 14


def estimate_measure_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate distance and tip ratio percentiles per month and pickup zone.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    Both measures are sketched in one aggregation to avoid duplicating trip rows.
    """
    measures = {"trip_distance": col("trip_distance"), "tip_perc": tip_ratio()}
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregates = []
    for name, value in measures.items():
        finite_value = when(is_finite(value), value)
        aggregates.append(
            struct(
                lit(name).alias("measure"),
                count(finite_value).alias("value_count"),
                percentile_approx(finite_value, probabilities, accuracy).alias(
                    "estimates"
                ),
            )
        )
    keys = ("year", "month", "pulocationid")
    return (
        to_raw_partition_columns(filter_in_month_trips(trips))
        .groupBy(*keys)
        .agg(array(*aggregates).alias("measures"))
        .select(*keys, inline("measures"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", lit(list(percentiles))[col("position")])
        .select(*keys, "measure", "percentile", "value_count", "estimate")
    )


def estimate_route_cardinality(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes and route-hours per feed at ``day``, ``month`` and ``all`` grains.

    Trips are sketched once, at the daily grain. Coarser grains merge the daily route sketches and
    sum the route-hours, since each hour belongs to exactly one day.
    """
    route_hour_hash = xxhash64(*ROUTE_KEYS, "hour_start")
    daily_sketches = (
        filter_routed_trips(filter_in_month_trips(trips))
        .select("*", pickup_hour())
        .groupBy("dataset", period_start("pickup_time", "1 day").alias("midnight"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS), _HLL_PRECISION).alias("routes"),
            hll_sketch_estimate(hll_sketch_agg(route_hour_hash, _HLL_PRECISION)).alias(
                "route_hours"
            ),
        )
    )
    date = col("midnight").cast("date")
    period_starts = {"day": date, "month": trunc(date, "month"), "all": lit(None)}
    periods = array(
        *(
            struct(lit(grain).alias("grain"), start.cast("date").alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("dataset", "grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("routes"),
            F.sum("route_hours").alias("route_hours"),
        )
    )
