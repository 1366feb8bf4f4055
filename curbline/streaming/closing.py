"""Publish final metrics for each hourly window exactly once, after the watermark passes it.

A window closes at the end of the batch that contains a pickup more than the watermark delay past
the window's end. Until then its partial sums are kept in the job's state. A single persisted
watermark determines both which windows are published and which trips are late. Trips that cannot
be aggregated are quarantined with a ``reason``:

``too_late``
    The trip's window had already closed.
``ahead_of_delivery``
    The pickup is more than the watermark delay past the end of the trip's delivery month.
    One meter set to the year 2088 would otherwise close every window until then.
``no_pickup``
    The pickup time is null, so the trip has no window.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    when,
)

from curbline.feeds import YELLOW, Feed
from curbline.frames import create_empty_df
from curbline.functions.clock import epoch, seconds_between
from curbline.operators.summary import (
    SUMMARY_KEYS,
    combine_summaries,
    build_partial_summary,
)
from curbline.operators.trips import (
    normalize_trips,
    delivery_month_start,
    to_raw_partition_columns,
)
from curbline.sources.files import FileSystemClient
from curbline.sources.ledger import SourcePartitionedTable, make_sum_combiner
from curbline.sources.scratch import materialize
from curbline.streaming.files import Pace, read_file_stream, for_each_batch

DEFAULT_WATERMARK_DELAY = timedelta(days=2)

TOO_LATE, AHEAD_OF_DELIVERY, NO_PICKUP = REASONS = (
    "too_late",
    "ahead_of_delivery",
    "no_pickup",
)

# Rejected trips are partitioned by delivery year and month.
REJECTED_TRIPS_SCHEMA = """
    pickup_time timestamp_ntz, dropoff_time timestamp_ntz, completed boolean, pulocationid bigint,
    dolocationid bigint, passenger_count double, trip_distance double, fare_amount double,
    tip_amount double, reason string, year int, month int
"""


@dataclass(frozen=True)
class WindowCloseReport:
    """Counts of trips published, rejected (by reason) and still pending after one micro-batch."""

    groups_published: int = 0
    trips_published: int = 0
    set_aside: dict[str, int] = field(default_factory=dict)
    trips_still_open: int = 0


@dataclass(frozen=True)
class _WatermarkState:
    """State after a batch. ``closed_until`` is the watermark, in wall-clock seconds since 1970."""

    wait_seconds: float
    batch: int = -1
    closed_until: int | None = None
    report: dict = field(default_factory=dict)

    @classmethod
    def load(
        cls, spark: SparkSession, state_root: str, wait: timedelta
    ) -> _WatermarkState:
        saved_state = FileSystemClient(spark).read_note(f"{state_root}/progress.json")
        return cls(**saved_state) if saved_state else cls(wait.total_seconds())

    def save(self, spark: SparkSession, state_root: str) -> None:
        FileSystemClient(spark).write_note(f"{state_root}/progress.json", asdict(self))

    def open_sums(self, state_root: str) -> str:
        """Return the open sums' path, which alternates so a retry can still read the prior sums."""
        return f"{state_root}/open/{self.batch % 2}"

    def has_closed(self, event_seconds: Column) -> Column:
        """Return whether the hourly window containing ``event_seconds`` is closed."""
        if self.closed_until is None:
            return lit(False)
        return (floor(event_seconds / 3600) + 1) * 3600 <= self.closed_until


def _classify_trips(trips_df: DataFrame, state: _WatermarkState) -> DataFrame:
    """Add ``clock`` (pickup time in seconds) and a rejection ``reason`` (null for valid trips)."""
    watermark_delay = lit(timedelta(seconds=state.wait_seconds))
    month_end = add_months(delivery_month_start(), 1).cast("timestamp_ntz")
    is_plausible = col("pickup_time") < month_end + watermark_delay
    reason = (
        when(col("pickup_time").isNull(), NO_PICKUP)
        .when(~coalesce(is_plausible, lit(False)), AHEAD_OF_DELIVERY)
        .when(state.has_closed(col("clock")), TOO_LATE)
    )
    event_time_df = trips_df.withColumn(
        "clock", seconds_between(epoch(), col("pickup_time"))
    )
    return event_time_df.withColumn("reason", reason)


def _aggregate_partial_sums(classified_df: DataFrame) -> DataFrame:
    valid_df = classified_df.filter(col("reason").isNull())
    return build_partial_summary(
        valid_df, count("*").alias("trips"), F.max("clock").alias("clock")
    )


def _finalize_metrics(sums_df: DataFrame) -> DataFrame:
    return combine_summaries(sums_df, F.sum("trips").alias("trips"))


def read_open_hours(spark: SparkSession, state_root: str) -> DataFrame:
    """Return provisional metrics and ``trips`` counts for the windows that are still open."""
    state = _WatermarkState.load(spark, state_root, DEFAULT_WATERMARK_DELAY)
    empty_df = normalize_trips(create_empty_df(spark, YELLOW.delivery_columns))
    return _finalize_metrics(
        _read_open_sums(
            spark,
            state_root,
            state,
            _aggregate_partial_sums(_classify_trips(empty_df, state)),
        )
    )


def _read_open_sums(
    spark: SparkSession, state_root: str, state: _WatermarkState, template_df: DataFrame
) -> DataFrame:
    if state.batch < 0:
        return create_empty_df(spark, template_df.schema)
    return spark.read.schema(template_df.schema).parquet(state.open_sums(state_root))


def publish_closed_hours(
    spark: SparkSession,
    inbox: str,
    table_root: str,
    rejected_root: str,
    state_root: str,
    *,
    wait: timedelta = DEFAULT_WATERMARK_DELAY,
    feed: Feed = YELLOW,
    pace: Pace = Pace(),
) -> list[WindowCloseReport]:
    """Append closed hourly windows to one table and rejected trips to another.

    Each is a :class:`~curbline.sources.ledger.SourcePartitionedTable`. Every trip is in exactly one
    of them or in :func:`read_open_hours`. ``wait`` is the watermark delay. It is persisted with the
    state, and resuming with a different value raises ``ValueError``.
    """
    published_table = SourcePartitionedTable(spark, table_root)
    rejected_table = SourcePartitionedTable(spark, rejected_root)
    initial_state = _WatermarkState.load(spark, state_root, wait)
    if initial_state.wait_seconds != wait.total_seconds():
        raise ValueError(
            f"{state_root} was started with a wait of {initial_state.wait_seconds} seconds"
        )
    initial_state.save(spark, state_root)
    combine_sums = make_sum_combiner(*SUMMARY_KEYS, clock=F.max("clock"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> WindowCloseReport:
        prev_state = _WatermarkState.load(spark, state_root, wait)
        if batch_id <= prev_state.batch:
            return WindowCloseReport(**prev_state.report)
        classified_df = _classify_trips(batch_df, prev_state)
        rejection_metrics = Observation()
        count_exprs = (
            count_if(col("reason") == reason).alias(reason) for reason in REASONS
        )
        rejected_df = (
            classified_df.observe(rejection_metrics, *count_exprs)
            .filter(col("reason").isNotNull())
            .drop("clock")
        )
        rejected_table.record(
            str(batch_id), to_raw_partition_columns(materialize(rejected_df))
        )

        batch_sums_df = _aggregate_partial_sums(classified_df)
        sums_df = materialize(
            combine_sums(
                _read_open_sums(
                    spark, state_root, prev_state, batch_sums_df
                ).unionByName(batch_sums_df)
            )
        )
        (max_event_time,) = sums_df.agg(F.max("clock")).first()
        candidates = (
            prev_state.closed_until,
            (
                None
                if max_event_time is None
                else max_event_time - int(prev_state.wait_seconds)
            ),
        )
        watermark = max((time for time in candidates if time is not None), default=None)
        next_state = replace(prev_state, batch=batch_id, closed_until=watermark)

        is_closed = next_state.has_closed(col("clock"))
        trips = col("trips")
        closed_groups, closed_trips, open_trips = sums_df.agg(
            count_if(is_closed),
            F.sum(when(is_closed, trips)),
            F.sum(when(~is_closed, trips)),
        ).first()
        if closed_groups:
            published_table.record(
                str(batch_id), _finalize_metrics(sums_df.filter(is_closed))
            )
        sums_df.filter(~is_closed).write.mode("overwrite").parquet(
            next_state.open_sums(state_root)
        )
        report = WindowCloseReport(
            closed_groups,
            closed_trips or 0,
            {k: n for k, n in rejection_metrics.get.items() if n},
            open_trips or 0,
        )
        replace(next_state, report=asdict(report)).save(spark, state_root)
        return report

    trips_df = normalize_trips(read_file_stream(spark, inbox, feed.columns, pace), feed)
    return for_each_batch(trips_df, state_root, pace, process_batch)
