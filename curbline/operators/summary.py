"""Hourly origin-destination metrics: the analytical table and its partial aggregates.

``qty`` counts completed trips, so it can be 0. Each mean ignores its own nulls and covers all
of a group's trips, completed or not. Means therefore can't be rolled up by weighting them with
``qty``; metrics that must be merged later are stored as sums and counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    grouping,
    isnan,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, StructField

from curbline.frames import as_schema
from curbline.functions.clock import calendar_parts, period_start
from curbline.functions.values import tip_ratio
from curbline.operators.trips import (
    ROUTE_KEYS,
    cast_column_or_null,
    delivery_month_start,
    is_in_delivery_month,
    pickup_hour,
    filter_in_month_trips,
)

HOUR_ROUTE_KEYS = ("year", "month", "day", "hour", *ROUTE_KEYS)
SUMMARY_KEYS = ("year", "month", "day", "hour", "dow", *ROUTE_KEYS)
AVERAGED_MEASURES = ("passenger_count", "trip_distance", "tip_perc")

SUMMARY_SCHEMA = """
    year int, month int, day int, hour int, dow int, pulocationid bigint, dolocationid bigint,
    qty bigint, avg_passenger_count double, avg_trip_distance double, avg_tip_perc double
"""


def conform_summary(rows: DataFrame) -> DataFrame:
    """Conform an hourly summary written by any tool to ``SUMMARY_SCHEMA``.

    Names match case-insensitively. Missing mean columns are filled with null; a missing key or
    ``qty`` raises ``ValueError``. NaN is treated as null, since some tools use it for missing
    integers. A key or count that can't be cast losslessly to an integer fails the job with an
    error that names the month.
    """
    source_types = {field.name.lower(): field.dataType for field in rows.schema}
    if missing := [name for name in (*SUMMARY_KEYS, "qty") if name not in source_types]:
        raise ValueError(f"not an hourly summary: it lacks {', '.join(missing)}")

    def cast_field(field: StructField) -> Column:
        value = cast_column_or_null(rows, field.name, field.dataType)
        if (
            not isinstance(field.dataType, IntegralType)
            or source_types[field.name] == field.dataType
        ):
            return value
        source_value = cast_column_or_null(rows, field.name, source_types[field.name])
        double_value = cast_column_or_null(rows, field.name, DoubleType())
        is_lossless = (
            source_value.isNull()
            | isnan(double_value)
            | (value.cast("double") == double_value)
        )
        error_template = (
            f"%04d-%02d has {field.name} = %s, which is no {field.dataType.typeName()}"
        )
        cast_error = raise_error(
            format_string(error_template, "year", "month", source_value.cast("string"))
        )
        return when(is_lossless, value).otherwise(cast_error)

    return rows.select(
        *(cast_field(field).alias(field.name) for field in as_schema(SUMMARY_SCHEMA))
    )


def _get_measure_column(name: str) -> Column:
    return tip_ratio() if name == "tip_perc" else col(name)


def qty() -> Column:
    """Return an aggregate that counts completed trips."""
    return count_if("completed").alias("qty")


def build_metric_aggregates() -> list[Column]:
    """Build aggregates over trips: ``qty`` and the mean of each measure."""
    return [
        qty(),
        *(
            avg(_get_measure_column(name)).alias(f"avg_{name}")
            for name in AVERAGED_MEASURES
        ),
    ]


def build_partial_aggregates(
    measures: Sequence[str] = AVERAGED_MEASURES,
) -> list[Column]:
    """Build additive aggregates over trips: ``qty`` and the sum and count of each measure."""
    columns = [qty()]
    for name in measures:
        columns.append(F.sum(_get_measure_column(name)).alias(f"sum_{name}"))
        columns.append(count(_get_measure_column(name)).alias(f"count_{name}"))
    return columns


def build_final_aggregates(measures: Sequence[str] = AVERAGED_MEASURES) -> list[Column]:
    """Build aggregates that merge :func:`build_partial_aggregates` output into ``qty`` and means."""
    means = (
        try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in measures
    )
    return [F.sum("qty").alias("qty"), *means]


def aggregate_by_hour_and_route(
    trips: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips per pickup hour, origin and destination. Null keys form their own groups.

    Trips are grouped by the start of their hour. The five calendar columns are derived from it
    afterwards, once per group rather than once per trip, and stay out of the shuffle.
    """
    grouped = trips.groupBy(*by, pickup_hour(), *ROUTE_KEYS).agg(*aggregates)
    aggregate_names = grouped.columns[-len(aggregates) :]
    with_calendar = grouped.withColumns(calendar_parts(col("hour_start")))
    return with_calendar.select(*by, *SUMMARY_KEYS, *aggregate_names)


def summarize(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``trips`` into analytical table rows, with ``by`` as extra grouping columns."""
    return aggregate_by_hour_and_route(trips, *build_metric_aggregates(), by=by)


def summarize_with_out_of_month_counts(
    trips: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize in-month trips, and count out-of-month trips in one ``is_stray`` row per delivery.

    That row is dated in the delivery month and has a null route. Its ``qty`` counts every
    out-of-month trip, completed or not, including those without a pickup time.
    """
    is_out_of_month = col("is_stray")
    month_start = delivery_month_start().cast("timestamp_ntz")
    flagged = trips.withColumn(
        "is_stray", ~coalesce(is_in_delivery_month(), lit(False))
    )
    rekeyed = flagged.withColumns(
        {
            "pickup_time": when(is_out_of_month, month_start).otherwise(
                col("pickup_time")
            ),
            "completed": is_out_of_month | col("completed"),
            **{zone: when(~is_out_of_month, col(zone)) for zone in ROUTE_KEYS},
        }
    )
    return summarize(rekeyed, [*by, "is_stray"])


def build_partial_summary(trips: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Build a partial summary that :func:`combine_summaries` can merge with others."""
    return aggregate_by_hour_and_route(
        trips, *build_partial_aggregates(), *extra_aggregates
    )


def combine_summaries(partials: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge rows from :func:`build_partial_summary` into a final summary."""
    return partials.groupBy(*SUMMARY_KEYS).agg(
        *build_final_aggregates(), *extra_aggregates
    )


def compute_zone_rollup(trips: DataFrame) -> DataFrame:
    """Roll up each pickup zone's metrics to the ``day``, ``month``, ``year`` and ``all`` grains.

    Trips are pre-aggregated by zone and day, so only those rows are replicated per grain.
    """
    daily = (
        filter_in_month_trips(trips)
        .groupBy("pulocationid", period_start("pickup_time", "1 day").alias("midnight"))
        .agg(*build_partial_aggregates())
        .withColumns(calendar_parts(col("midnight")))
    )
    keys = ["pulocationid", "year", "month", "day"]
    grouping_sets = [keys[:depth] for depth in range(1, len(keys) + 1)]
    grain = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    rollup = daily.groupingSets(grouping_sets, *keys).agg(
        grain.alias("grain"), *build_final_aggregates()
    )
    means = (f"avg_{name}" for name in AVERAGED_MEASURES)
    return rollup.select("grain", "year", "month", "day", "pulocationid", "qty", *means)
