"""Demand per pickup zone over time.

Demand is the number of trips that pass :func:`~curbline.operators.trips.filter_served_trips`.
``months`` lists the delivered months: within them, a period without trips counts as zero demand;
outside them, demand is unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofmonth,
    dayofweek,
    desc,
    element_at,
    greatest,
    hour,
    last_day,
    lit,
    median,
    rank,
    row_number,
    try_divide,
    unix_date,
    when,
)

from curbline.functions.clock import (
    explode_days,
    explode_hours,
    explode_months,
    month_number,
    month_parts,
    period_start,
    add_hours,
)
from curbline.months import Month
from curbline.operators.trips import (
    delivery_month_start,
    pickup_hour,
    filter_served_trips,
    filter_in_month_trips,
)
from curbline.sources.scratch import materialize

ZONE = "pulocationid"


def count_weekday_occurrences(months: Sequence[Month]) -> Column:
    """Return the number of times each row's ``dow`` occurs in ``months``."""
    days = (
        month.first_day + timedelta(offset)
        for month in months
        for offset in range(month.days)
    )
    weekday_counts = Counter(day.isoweekday() % 7 for day in days)
    counts_from_sunday = lit([weekday_counts[weekday] for weekday in range(7)])
    return element_at(counts_from_sunday, col("dow")).cast("bigint")


def _build_zone_month_grid(counts: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return the cross product of the zones in ``counts`` and each month's ``first_day``."""
    return (
        counts.select(ZONE)
        .distinct()
        .select(ZONE, explode_months(months).alias("first_day"))
    )


def _build_zone_date_grid(counts: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return the cross product of the zones in ``counts`` and each ``pickup_date`` in ``months``.

    The small zone-month grid is repartitioned before the explode to parallelize the work. The
    partition count is explicit, or adaptive query execution would coalesce the small partitions.
    """
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    zone_months = _build_zone_month_grid(counts, months).repartition(
        num_partitions, ZONE, "first_day"
    )
    return zone_months.select(ZONE, explode_days(col("first_day")).alias("pickup_date"))


def _fill_missing_counts(grid: DataFrame, counts: DataFrame) -> DataFrame:
    metric_cols = [name for name in counts.columns if name not in grid.columns]
    return grid.join(counts, grid.columns, "left").fillna(0, metric_cols)


def compute_hourly_demand(trips: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return zero-filled hourly demand and distinct destination counts for each zone."""
    counts = materialize(
        filter_served_trips(trips)
        .groupBy(ZONE, pickup_hour())
        .agg(
            count("*").alias("qty"),
            count_distinct("dolocationid").alias("destinations"),
        )
    )
    zone_hours = _build_zone_date_grid(counts, months).select(
        "*", explode_hours().alias("hour")
    )
    hour_start = add_hours(col("pickup_date"), col("hour")).alias("hour_start")
    return _fill_missing_counts(zone_hours.select(ZONE, hour_start), counts)


def compute_daily_demand(trips: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return zero-filled daily demand for each zone."""
    counts = materialize(
        filter_served_trips(trips)
        .groupBy(ZONE, period_start("pickup_time", "1 day").alias("midnight"))
        .agg(count("*").alias("qty"))
        .select(ZONE, col("midnight").cast("date").alias("pickup_date"), "qty")
    )
    return _fill_missing_counts(_build_zone_date_grid(counts, months), counts)


def count_by_weekday_and_hour(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Count served trips per ``group_cols``, zone, weekday and hour, omitting empty groups."""
    slot_cols = (
        dayofweek("pickup_time").alias("dow"),
        hour("pickup_time").alias("hour"),
    )
    return (
        filter_served_trips(trips)
        .groupBy(*group_cols, ZONE, *slot_cols)
        .agg(count("*").alias("qty"))
    )


def compute_weekly_profile(trips: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return mean demand per zone, weekday and hour, flagging one peak hour for each zone."""
    zone_window = Window.partitionBy(ZONE)
    rank_window = zone_window.orderBy(desc("mean_qty"), "dow", "hour")
    return (
        count_by_weekday_and_hour(trips)
        .withColumn("days", count_weekday_occurrences(months))
        .withColumn("mean_qty", col("qty") / col("days"))
        .withColumn("share", col("qty") / F.sum("qty").over(zone_window))
        .withColumn("is_peak", row_number().over(rank_window) == 1)
    )


def compute_monthly_growth(trips: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return each zone's monthly rank and month-over-month growth in average daily demand.

    Growth is null if the previous month is missing; it never falls back to an older month.
    """
    first_day = delivery_month_start().alias("first_day")
    counts = materialize(
        filter_served_trips(trips).groupBy(ZONE, first_day).agg(count("*").alias("qty"))
    )
    prev_month_window = (
        Window.partitionBy(ZONE)
        .orderBy(month_number("year", "month"))
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("first_day").orderBy(desc("qty"))
    return (
        _fill_missing_counts(_build_zone_month_grid(counts, months), counts)
        .withColumns(month_parts(col("first_day")))
        .withColumn("daily_qty", col("qty") / dayofmonth(last_day("first_day")))
        .select(
            *("year", "month", ZONE, "qty", "daily_qty"),
            rank().over(rank_window).alias("zone_rank"),
            F.max("qty").over(prev_month_window).alias("previous_qty"),
            try_divide("daily_qty", F.max("daily_qty").over(prev_month_window)).alias(
                "growth_factor"
            ),
        )
    )


def build_trailing_window(start_days_ago: int, end_days_ago: int) -> WindowSpec:
    """Return a per-zone window from ``start_days_ago`` to ``end_days_ago``, inclusive."""
    date_window = Window.partitionBy(ZONE).orderBy(unix_date("pickup_date"))
    return date_window.rangeBetween(-start_days_ago, -end_days_ago)


def add_weekly_trend(daily_demand: DataFrame) -> DataFrame:
    """Add the trailing seven-day mean and the demand on the same day of the previous week."""
    return daily_demand.withColumns(
        {
            "days_in_week": count("*").over(build_trailing_window(6, 0)).cast("int"),
            "mean_7d": avg("qty").over(build_trailing_window(6, 0)),
            "week_ago_qty": F.max("qty").over(build_trailing_window(7, 7)),
        }
    )


def detect_daily_anomalies(
    daily_demand: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return the days whose demand is an outlier for their zone and weekday.

    Scores use the median and the median absolute deviation (MAD), so outliers don't skew the
    baseline. The MAD is floored at 1, or a single trip would count as a surge in a low-volume zone.
    """
    weekday_window = Window.partitionBy(ZONE, "dow")
    deviation = col("qty") - col("usual_qty")
    return (
        daily_demand.withColumn("dow", dayofweek("pickup_date"))
        .withColumn("usual_qty", median("qty").over(weekday_window))
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(weekday_window), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .filter(F.abs("score") >= threshold)
        .withColumn("direction", when(col("score") > 0, "surge").otherwise("drop"))
        .drop("dow")
    )


def compute_dataset_shares(trips: DataFrame) -> DataFrame:
    """Return each feed's share of completed trips per zone and month, flagging the top feed."""
    month_cols = (col("file_year").alias("year"), col("file_month").alias("month"))
    zone_month_window = Window.partitionBy("year", "month", ZONE)
    return (
        filter_in_month_trips(trips)
        .filter("completed")
        .groupBy(*month_cols, ZONE, "dataset")
        .agg(count("*").alias("qty"))
        .withColumn("share", col("qty") / F.sum("qty").over(zone_month_window))
        .withColumn(
            "is_leader",
            row_number().over(zone_month_window.orderBy(desc("qty"), "dataset")) == 1,
        )
    )
