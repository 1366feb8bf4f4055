"""Fleet activity metrics: concurrent trips and net vehicle flow per zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from curbline.functions.clock import period_start
from curbline.operators.trips import (
    MAX_TRIP_SECONDS,
    filter_valid_durations,
    filter_in_month_trips,
)


def _add_hour_bounds(trips: DataFrame) -> DataFrame:
    """Add ``first_hour`` and ``last_hour``: the pickup and drop-off times truncated to the hour."""
    with_first_hour = trips.withColumn("first_hour", period_start("pickup_time"))
    return with_first_hour.withColumn("last_hour", period_start("dropoff_time"))


def _build_traffic_deltas(trips: DataFrame) -> DataFrame:
    """Return the start event count (``enter``) and net ``change`` in active trips per timestamp.

    A trip emits a new start event at each hour boundary it crosses. This lets each hour be
    processed independently, at the cost of up to seven segments per trip.
    """
    pickup = col("pickup_time")
    dropoff = col("dropoff_time")
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    hour = col("hour")
    max_duration = lit(timedelta(seconds=MAX_TRIP_SECONDS))
    hours = when(first_hour == last_hour, array(first_hour)).otherwise(
        sequence(first_hour, last_hour, expr("INTERVAL 1 HOUR"))
    )
    events = array(
        struct(greatest(pickup, hour).alias("instant"), lit(1).alias("change")),
        struct(
            when(hour == last_hour, dropoff).alias("instant"), lit(-1).alias("change")
        ),
    )
    return (
        _add_hour_bounds(
            filter_in_month_trips(trips).filter(
                (dropoff > pickup) & (dropoff - pickup <= max_duration)
            )
        )
        .withColumn("hour", explode(hours))
        .filter(hour < dropoff)
        .select(inline(events))
        .filter(col("instant").isNotNull())
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("enter")
        )
    )


def _aggregate_deltas(deltas: DataFrame, period: str) -> DataFrame:
    """Roll up consecutive deltas into one row per ``period``.

    ``change`` is a row's net change in active trips, ``rise`` is its peak increase over the starting
    count, and ``instant`` is when that peak is first reached. The output has these columns too, so
    calls can be chained.
    """
    period_window = Window.partitionBy("period").orderBy("instant")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    level = F.sum("change").over(running_window) - col("change") + col("rise")
    peak = F.min(struct((-col("level")).alias("depth"), "instant"))
    return (
        deltas.withColumn("period", period_start("instant", period))
        .withColumn("level", level)
        .groupBy("period")
        .agg(
            peak["instant"].alias("instant"),
            F.sum("change").alias("change"),
            F.sum("enter").alias("enter"),
            (-peak["depth"]).alias("rise"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each hour's active trip count, peak concurrency and earliest peak time.

    The running count is computed within each second and then over an hour's 3,600 seconds, so no
    single task has to sort all the events of a busy hour.
    """
    deltas = _build_traffic_deltas(trips).withColumn("rise", col("change"))
    return _aggregate_deltas(_aggregate_deltas(deltas, "1 second"), "1 hour").select(
        col("period").alias("hour_start"),
        col("enter").alias("active_trips"),
        col("rise").alias("peak_trips"),
        col("instant").alias("peak_time"),
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per zone and hour, with a running total for each day."""

    def build_event(zone_col: str, hour_col: str, is_arrival: bool) -> Column:
        key_cols = (
            col(zone_col).alias("locationid"),
            col(hour_col).alias("hour_start"),
        )
        return struct(*key_cols, lit(is_arrival).alias("arrives"))

    events = array(
        build_event("pulocationid", "first_hour", False),
        build_event("dolocationid", "last_hour", True),
    )
    day_window = Window.partitionBy(
        "locationid", col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        _add_hour_bounds(filter_valid_durations(trips))
        .select(inline(events))
        .groupBy("locationid", "hour_start")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net", col("arrivals") - col("departures"))
        .withColumn("day_net", F.sum("net").over(day_window))
    )
