"""Incremental aggregates that stay correct for arbitrarily late trips.

No watermark covers unbounded lateness, and a state store would have to retain every group.
Instead, each micro-batch is reduced to partial aggregates and merged into an
:class:`~curbline.sources.ledger.IncrementalTable`, which rewrites only the affected days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, when, window

from curbline.feeds import YELLOW, YELLOW_REISSUE_COLUMNS, Feed
from curbline.frames import union_all
from curbline.functions.clock import month_parts
from curbline.models.features import drop_null_features
from curbline.months import Month
from curbline.operators.demand import ZONE
from curbline.operators.editions import add_initial_revision, compute_hourly_counts
from curbline.operators.summary import (
    SUMMARY_KEYS,
    combine_summaries,
    build_final_aggregates,
    build_partial_summary,
    build_partial_aggregates,
)
from curbline.operators.trips import (
    normalize_trips,
    is_in_delivery_month,
    pickup_date,
    filter_served_trips,
    to_raw_partition_columns,
)
from curbline.sources.ledger import IncrementalTable, make_sum_combiner
from curbline.sources.model_store import ModelStore
from curbline.sources.scratch import materialize
from curbline.sources.tables import DAY_KEYS, MONTH_KEYS, Transform
from curbline.streaming.files import Pace, read_file_stream, for_each_batch


@dataclass(frozen=True)
class UpdateReport:
    """Result of merging one micro-batch into an incremental table."""

    months_rewritten: list[Month]
    rows_without_pickup: int | None = None


def _trips(
    spark: SparkSession, inbox: str, feed: Feed, pace: Pace, *columns: str
) -> DataFrame:
    """Stream normalized trips. Select columns here, as a micro-batch can't be pruned later."""
    trips = normalize_trips(read_file_stream(spark, inbox, feed.columns, pace), feed)
    return trips.select(
        "pickup_time", "completed", ZONE, *columns, "file_year", "file_month"
    )


def _make_merge_handler(
    table: IncrementalTable, aggregate: Transform
) -> Callable[[DataFrame, int], UpdateReport]:
    return lambda batch_df, batch_id: UpdateReport(
        table.merge(batch_id, materialize(aggregate(batch_df)))
    )


def maintain_hourly_stats(
    spark: SparkSession,
    inbox: str,
    table_root: str,
    state_root: str,
    *,
    feed: Feed = YELLOW,
    pace: Pace = Pace(),
) -> list[UpdateReport]:
    """Maintain hourly origin-destination statistics, including each group's ``last_pickup``.

    Trips are grouped by pickup time. Those with a null pickup time are counted only in the reports.
    """
    max_pickup = F.max("last_pickup")
    table = IncrementalTable(
        spark,
        table_root,
        f"{state_root}/sums",
        make_sum_combiner(*SUMMARY_KEYS, last_pickup=max_pickup),
        lambda sums: combine_summaries(sums, max_pickup.alias("last_pickup")),
        DAY_KEYS,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> UpdateReport:
        extra_aggs = (
            F.max("pickup_time").alias("last_pickup"),
            count("*").alias("trips"),
        )
        partials = materialize(build_partial_summary(batch_df, *extra_aggs))
        (null_pickup_count,) = (
            partials.filter("year IS NULL").agg(F.sum("trips")).first()
        )
        return UpdateReport(table.merge(batch_id, partials), null_pickup_count or 0)

    trips = normalize_trips(
        read_file_stream(spark, inbox, feed.columns, pace), feed
    ).drop("dropoff_time")
    return for_each_batch(trips, state_root, pace, merge_batch)


def maintain_zone_windows(
    spark: SparkSession,
    inbox: str,
    table_root: str,
    state_root: str,
    *,
    feed: Feed = YELLOW,
    window_minutes: int = 60,
    step_minutes: int = 15,
    pace: Pace = Pace(),
) -> list[UpdateReport]:
    """Maintain sliding-window trip and passenger counts per zone, partitioned by window start.

    Trips are pre-aggregated per slide interval, so only those counts are expanded into windows.
    """
    if window_minutes % step_minutes:
        raise ValueError("the window must be a whole number of steps")
    window_duration = f"{window_minutes} minutes"
    slide_duration = f"{step_minutes} minutes"

    def aggregate_windows(batch_df: DataFrame) -> DataFrame:
        step_counts = batch_df.groupBy(ZONE, window("pickup_time", slide_duration)).agg(
            count("*").alias("qty"), F.sum("passenger_count").alias("passengers")
        )
        counts_by_start = step_counts.select(
            ZONE, col("window.start").alias("step"), "qty", "passengers"
        )
        start = col("window.start")
        end = col("window.end")
        return (
            counts_by_start.select("*", window("step", window_duration, slide_duration))
            .withColumns(
                {"window_start": start, "window_end": end, **month_parts(start)}
            )
            .withColumn("day", dayofmonth("window_start"))
            .drop("step", "window")
        )

    combiner = make_sum_combiner(*DAY_KEYS, ZONE, "window_start", "window_end")
    table = IncrementalTable(
        spark, table_root, f"{state_root}/sums", combiner, lambda sums: sums, DAY_KEYS
    )
    trips = filter_served_trips(_trips(spark, inbox, feed, pace, "passenger_count"))
    return for_each_batch(
        trips, state_root, pace, _make_merge_handler(table, aggregate_windows)
    )


def maintain_revision_counts(
    spark: SparkSession,
    inbox: str,
    reissue_inbox: str,
    table_root: str,
    state_root: str,
    *,
    pace: Pace = Pace(),
) -> list[UpdateReport]:
    """Maintain daily zone counts from each yellow month's latest revision, even if incomplete.

    Sums are stored for every revision, and the table exposes only the highest. Trips outside their
    delivery month go under a null date: they aren't counted, but show that their revision exists.
    """
    measures = ("trip_distance",)
    group_keys = ("pickup_date", ZONE, "revision")

    def aggregate_daily(batch_df: DataFrame) -> DataFrame:
        dated_trips = batch_df.withColumn(
            "pickup_date", when(is_in_delivery_month(), pickup_date())
        )
        return (
            to_raw_partition_columns(dated_trips)
            .groupBy(*MONTH_KEYS, *group_keys)
            .agg(*build_partial_aggregates(measures))
        )

    def finalize_latest_revision(daily_sums: DataFrame) -> DataFrame:
        max_revision = F.max("revision").over(Window.partitionBy(*MONTH_KEYS))
        return (
            daily_sums.groupBy(*MONTH_KEYS, *group_keys)
            .agg(*build_final_aggregates(measures))
            .withColumn("is_newest", col("revision") == max_revision)
            .filter(col("is_newest") & col("pickup_date").isNotNull())
            .drop("is_newest")
        )

    originals = add_initial_revision(
        read_file_stream(spark, inbox, YELLOW.columns, pace)
    )
    reissues = read_file_stream(spark, reissue_inbox, YELLOW_REISSUE_COLUMNS, pace)
    trips = union_all(
        normalize_trips(df, YELLOW, "revision") for df in (originals, reissues)
    )
    required_columns = (
        "pickup_time",
        "completed",
        ZONE,
        *measures,
        "revision",
        "file_year",
        "file_month",
    )
    # A newer revision supersedes the whole month, so this table is rewritten by month.
    combiner = make_sum_combiner(*MONTH_KEYS, *group_keys)
    table = IncrementalTable(
        spark, table_root, f"{state_root}/sums", combiner, finalize_latest_revision
    )
    return for_each_batch(
        trips.select(*required_columns),
        state_root,
        pace,
        _make_merge_handler(table, aggregate_daily),
    )


def maintain_scores(
    spark: SparkSession,
    inbox: str,
    table_root: str,
    state_root: str,
    artifacts_root: str,
    model_day: date | None = None,
    *,
    feed: Feed = YELLOW,
    pace: Pace = Pace(),
) -> list[UpdateReport]:
    """Maintain hourly trip counts with a saved model's prediction and absolute error.

    Uses the model for ``model_day``, defaulting to the current model. It is loaded only once.
    """
    store = ModelStore(spark, artifacts_root, feed.name)
    model = store.load(model_day or store.require_current())

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        return drop_null_features(compute_hourly_counts(batch_df))

    def add_predictions(totals: DataFrame) -> DataFrame:
        abs_error = F.abs(col("qty") - col("prediction"))
        return (
            model.transform(totals).drop("features").withColumn("abs_error", abs_error)
        )

    combiner = make_sum_combiner(*SUMMARY_KEYS)
    table = IncrementalTable(
        spark, table_root, f"{state_root}/sums", combiner, add_predictions, DAY_KEYS
    )
    trips = _trips(spark, inbox, feed, pace, "dolocationid")
    return for_each_batch(
        trips, state_root, pace, _make_merge_handler(table, aggregate_hourly)
    )
