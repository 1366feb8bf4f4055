"""Tip statistics that supplement the mean tip ratio, which a few very small fares can skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, struct

from curbline.functions.values import is_finite, tip_ratio
from curbline.operators.quantiles import (
    range_partition_histogram,
    compute_partitioned_median,
)
from curbline.operators.trips import filter_in_month_trips


def compute_tip_breakdown(trips: DataFrame, by: str = "payment_type") -> DataFrame:
    """Compute the mean, exact median and pooled tip ratio of paid trips per ``by`` and hour of day.

    Trips are scanned once and aggregated per distinct ratio. All metrics derive from those totals.
    """
    fare = col("fare_amount")
    tip = col("tip_amount")
    keys = [by, "hour"]
    histogram = (
        filter_in_month_trips(trips)
        .filter((fare > 0) & is_finite(fare) & is_finite(tip))
        .groupBy(by, hour("pickup_time").alias("hour"), tip_ratio().alias("ratio"))
        .agg(
            count("*").alias("copies"),
            count_if(tip > 0).alias("tipped"),
            F.sum(tip).alias("tips"),
            F.sum(fare).alias("fares"),
        )
    )
    partitioned = range_partition_histogram(histogram, keys, "ratio")
    totals = partitioned.groupBy(*keys).agg(
        F.sum("copies").alias("trips"),
        (F.sum("tipped") / F.sum("copies")).alias("tipped_share"),
        (F.sum(col("ratio") * col("copies")) / F.sum("copies")).alias("mean_ratio"),
        (F.sum("tips") / F.sum("fares")).alias("pooled_ratio"),
    )
    medians = compute_partitioned_median(partitioned, keys, "ratio", "median_ratio")
    # Null struct fields compare equal, so a struct key makes the join null-safe.
    join_key = struct(*keys).alias("group")
    return (
        totals.select("*", join_key)
        .join(medians.select(join_key, "median_ratio"), "group")
        .select(
            *keys, "trips", "tipped_share", "mean_ratio", "median_ratio", "pooled_ratio"
        )
    )
