"""Landing: ingest monthly deliveries into a feed's raw table.

A delivery is a file or directory located by a ``source`` template with ``dataset``, ``year``,
``month`` and ``file_format`` placeholders. It is written to
``table_root/dataset/NAME/year=Y/month=M``. Rows are not validated, cleaned or shuffled. If a
delivery's files have different schemas, they are merged losslessly, keeping all columns.

Months run concurrently, each as a separate job and commit. A month is staged first and committed
only if its source file has not changed in the meantime. Failures are retried; once retries are
exhausted, the month is left unchanged and reported with its cause, without affecting other months.
Each landed month records its source fingerprint so that later runs can detect a republished file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from curbline.concurrency import map_io_concurrently, run_concurrently
from curbline.feeds import YELLOW, YELLOW_CORE_COLUMNS, Feed, feed_named
from curbline.frames import as_schema, create_empty_df, create_small_df, union_all
from curbline.functions.clock import in_months
from curbline.months import Month, month_due
from curbline.operators.reconciling import union_with_schema_merge
from curbline.operators.trips import (
    DELIVERY_KEYS,
    get_delivery_months,
    align_to_schema,
    to_raw_partition_columns,
)
from curbline.retrying import (
    DEFAULT_RETRIES,
    RetryOutcome,
    run_with_retries,
    format_error,
)
from curbline.sources import csv_lines
from curbline.sources.journal import CommitMetadata
from curbline.sources.layout import Lake
from curbline.sources.publisher import Delivery, Publisher
from curbline.sources.raw import read_trips
from curbline.sources.tables import (
    MONTH_KEYS,
    MonthlyTable,
    open_table,
    read_consistent_snapshot,
    replace_month_in_tables,
)

log = logging.getLogger(__name__)

LANDED = "landed"
ALREADY_LANDED = "already_landed"
NOT_ON_OFFER = "not_offered"
SUPERSEDED, FAILED = "superseded", "failed"

DEFAULT_CONCURRENCY = 4

_DELIVERY_METADATA_KEY = "delivery"

# One or more path templates, or a publisher with its own logic for locating and reading deliveries.
Source = str | Sequence[str] | Publisher


@dataclass(frozen=True)
class LandingReport:
    """The outcome of landing one month.

    ``other_lines`` counts a CSV file's non-trip lines by kind, and ``attempts`` counts the copy
    attempts started. ``error`` is a one-line summary of the failure's ``cause``.
    """

    dataset: str
    month: Month
    status: str
    rows: int = 0
    other_lines: dict[str, int] = field(default_factory=dict)
    attempts: int = 0
    error: str | None = None
    cause: Exception | None = field(default=None, repr=False, compare=False)


class DeliveryNotFound(FileNotFoundError):
    """The publisher has no file for the month."""


class DeliveryChanged(OSError):
    """The publisher replaced a month's file while it was being copied."""


class LandingFailed(OSError):
    """Some months failed to land. ``reports`` covers all months, not just the failed ones."""

    def __init__(self, reports: Sequence[LandingReport]):
        failed = (report for report in reports if report.status == FAILED)
        super().__init__(
            "; ".join(f"{r.dataset} {r.month} failed: {r.error}" for r in failed)
        )
        self.reports = list(reports)


def raise_on_failure(reports: list[LandingReport]) -> list[LandingReport]:
    """Raise :class:`LandingFailed` if any month failed; otherwise return the reports."""
    for report in reports:
        if report.status == FAILED:
            raise LandingFailed(reports) from report.cause
    return reports


class FeedLoader:
    """Loads a feed's monthly deliveries into its raw table.

    Months up to ``last_csv_year`` are fetched as CSV and stored as typed rows. If ``columns`` is
    given, every month is aligned to that schema and gets a ``file_format`` column, so all years can
    be read as one table despite schema drift. A month's availability check and copy are each
    retried up to ``retries`` times, with an initial delay of ``retry_pause`` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: str | Feed,
        source: Source,
        table_root: str,
        *,
        last_csv_year: int | None = None,
        columns: StructType | str | None = None,
        retries: int = DEFAULT_RETRIES,
        retry_pause: float = 0.0,
    ):
        self.spark = spark
        self.feed = feed_named(dataset)
        self.raw = open_table(spark, Lake(table_root).raw(self.feed.name))
        self.broken_lines = MonthlyTable(
            spark, Lake(table_root).broken_lines(self.feed.name)
        )
        is_publisher = isinstance(source, Publisher)
        self._publisher = (
            source if is_publisher else Publisher(spark, source, last_csv_year)
        )
        self._columns = None if columns is None else as_schema(columns)
        self._patience = (retries, retry_pause)

    def land(self, month: Month) -> LandingReport:
        """Land or overwrite one month, raising the underlying error on failure.

        A failed copy leaves the table unchanged. A month that holds a later revision is skipped.
        """
        (report,) = self.settle([month], replace=True)
        if report.status == NOT_ON_OFFER:
            raise DeliveryNotFound(f"{self.feed.name} {month} is not on offer")
        if report.status == FAILED:
            report.cause.add_note(f"while landing {self.feed.name} {month}")
            raise report.cause
        return report

    def catch_up(
        self,
        months: Iterable[Month],
        *,
        replace: bool = False,
        refresh: bool = False,
        at_once: int = DEFAULT_CONCURRENCY,
    ) -> list[LandingReport]:
        """Like :meth:`settle`, but raises :class:`LandingFailed` at the end if a month failed."""
        reports = self.settle(months, replace=replace, refresh=refresh, at_once=at_once)
        return raise_on_failure(reports)

    def settle(
        self,
        months: Iterable[Month],
        *,
        replace: bool = False,
        refresh: bool = False,
        at_once: int = DEFAULT_CONCURRENCY,
    ) -> list[LandingReport]:
        """Land the months that are available at the source and not yet in the table.

        ``replace`` also reloads existing months, and ``refresh`` reloads those whose source file
        has changed. Returns one report per month in chronological order, regardless of outcome.
        Completed months stay committed if the run is interrupted.
        """
        months, feed_name = sorted(set(months)), self.feed.name
        landed_months = (
            set() if replace else set(months).intersection(self.raw.months())
        )
        metadata = self.raw.notes(landed_months) if refresh else {}
        revisions = self.raw.revisions(
            m for m in months if refresh or m not in landed_months
        )
        candidates = (month for month, revision in revisions.items() if not revision)
        checks = map_io_concurrently(
            lambda m: self._check(m, metadata.get(m, {}).get(_DELIVERY_METADATA_KEY)),
            candidates,
        )
        deliveries = [check.result for check in checks.values() if check.result]
        copy_reports = {
            r.month: r
            for r in run_concurrently(self.spark, self._land, deliveries, at_once)
        }

        def build_report(month: Month) -> LandingReport:
            if month in copy_reports:
                return copy_reports[month]
            if month in checks and checks[month].failure:
                return self._failed(month, checks[month].failure, copies=0)
            if month in landed_months:
                return LandingReport(feed_name, month, ALREADY_LANDED)
            return _log_report(
                LandingReport(
                    feed_name, month, NOT_ON_OFFER if month in checks else SUPERSEDED
                )
            )

        return list(map(build_report, months))

    def read_with_broken_lines(
        self, months: Iterable[Month]
    ) -> tuple[DataFrame, DataFrame]:
        """Read a consistent snapshot of trips and quarantined lines for months landed from CSV."""
        trips, broken_lines = read_consistent_snapshot(
            [self.raw, self.broken_lines], months
        )
        return trips, broken_lines

    def account_for_lines(self, reports: Sequence[LandingReport]) -> DataFrame:
        """Count ``trips`` and each kind of non-trip line for the CSV months that a run landed.

        Trips and malformed lines are counted from their tables. Blank lines and headers are not
        stored, so their counts come from the reports. The counts sum to the file's line count.
        """
        non_trip_counts = {
            report.month: report.other_lines
            for report in reports
            if report.status == LANDED
        }
        dropped_kinds = (csv_lines.BLANK, csv_lines.HEADER)
        rows = [
            (*month, kind, non_trip_counts[month].get(kind, 0))
            for month in non_trip_counts
            for kind in dropped_kinds
        ]
        dfs = [
            create_small_df(
                self.spark, rows, "year int, month int, kind string, lines long"
            )
        ]
        stored_dfs = (
            self.read_with_broken_lines(non_trip_counts) if non_trip_counts else ()
        )
        for kind, df in zip(
            (csv_lines.TRIP, csv_lines.BROKEN), stored_dfs, strict=False
        ):
            dfs.append(df.select(*MONTH_KEYS, lit(kind), lit(1)).toDF(*dfs[0].columns))
        column_names = {
            csv_lines.TRIP: "trips",
            **{k: f"{k}_lines" for k in csv_lines.NON_TRIP_KINDS},
        }
        counts_by_kind = (
            union_all(dfs)
            .groupBy(*MONTH_KEYS)
            .pivot("kind", list(column_names))
            .sum("lines")
        )
        return counts_by_kind.fillna(0).withColumnsRenamed(column_names)

    def _check(
        self, month: Month, stored_fingerprint: str | None
    ) -> RetryOutcome[Delivery]:
        """Look up the delivery to copy, unless it is missing or matches ``stored_fingerprint``."""

        def find_delivery() -> Delivery | None:
            delivery = self._publisher.offer(self.feed, month)
            if (
                delivery
                and stored_fingerprint
                and self._publisher.fingerprint(delivery) == stored_fingerprint
            ):
                return None
            return delivery

        return run_with_retries(
            f"the check for {self.feed.name} {month}", find_delivery, *self._patience
        )

    def _land(self, delivery: Delivery) -> LandingReport:
        feed_name, month = self.feed.name, delivery.month
        outcome = run_with_retries(
            f"the copy of {feed_name} {month}",
            lambda: self._copy(delivery),
            *self._patience,
        )
        if outcome.failure:
            return self._failed(month, outcome.failure, outcome.attempts)
        return _log_report(
            LandingReport(feed_name, month, LANDED, *outcome.result, outcome.attempts)
        )

    def _failed(self, month: Month, cause: Exception, copies: int) -> LandingReport:
        failure = {"attempts": copies, "error": format_error(cause), "cause": cause}
        return _log_report(LandingReport(self.feed.name, month, FAILED, **failure))

    def _copy(self, delivery: Delivery) -> tuple[int, dict[str, int]]:
        """Run one copy attempt and return the row count and, for CSV, the non-trip line counts."""
        fingerprint = self._publisher.fingerprint(delivery)

        def verify_unchanged() -> None:
            if self._publisher.fingerprint(delivery) != fingerprint:
                raise DeliveryChanged(f"{delivery.paths[0]} changed while it was read")

        copy_fn = (
            self._copy_csv if delivery.file_format == "csv" else self._copy_parquet
        )
        return copy_fn(
            delivery, {_DELIVERY_METADATA_KEY: fingerprint}, verify_unchanged
        )

    def _copy_parquet(
        self,
        delivery: Delivery,
        metadata: CommitMetadata,
        verify_unchanged: Callable[[], None],
    ) -> tuple[int, dict[str, int]]:
        """Stage the whole file, and commit it only if the source is unchanged."""
        month = delivery.month
        df = self._as_stored(self._publisher.read(delivery), delivery)
        with self.raw.draft(df, month) as staged:
            verify_unchanged()
            # If the month was previously landed from CSV, clear that file's quarantined lines too.
            if month in self.broken_lines or self.broken_lines.unfinished([month]):
                empty_df = create_empty_df(self.spark, "line_text string")
                replace_month_in_tables(
                    {self.raw: staged.read(), self.broken_lines: empty_df},
                    month,
                    metadata,
                )
            else:
                self.raw.publish(staged, metadata)
        return staged.row_count, {}

    def _copy_csv(
        self,
        delivery: Delivery,
        metadata: CommitMetadata,
        verify_unchanged: Callable[[], None],
    ) -> tuple[int, dict[str, int]]:
        """Stage the whole file in one pass, then commit its trips and malformed lines together."""
        schema = as_schema(YELLOW_CORE_COLUMNS)
        kind = col("kind")
        observation = Observation()
        counts = (
            count_if(kind == name).alias(name) for name in csv_lines.NON_TRIP_KINDS
        )
        lines = csv_lines.parse_lines(union_all(self._publisher.read(delivery)), schema)
        with self.raw.draft(
            lines.observe(observation, *counts), delivery.month
        ) as staged:
            verify_unchanged()
            parsed_df = staged.read()
            trips = parsed_df.filter(kind == csv_lines.TRIP).select(*schema.names)
            dfs_by_table = {
                self.raw: self._as_stored([trips], delivery),
                self.broken_lines: parsed_df.filter(kind == csv_lines.BROKEN).select(
                    "line_text"
                ),
            }
            row_count, _ = replace_month_in_tables(
                dfs_by_table, delivery.month, metadata
            )
        return row_count, {
            name: count for name, count in observation.get.items() if count
        }

    def _as_stored(self, dfs: Sequence[DataFrame], delivery: Delivery) -> DataFrame:
        if self._columns is not None:
            file_format = lit(delivery.file_format)
            dfs = [
                align_to_schema(df, self._columns).withColumn(
                    "file_format", file_format
                )
                for df in dfs
            ]
        merged_df = union_with_schema_merge(dfs)
        if conflicts := [
            name for name in merged_df.columns if name.lower() in MONTH_KEYS
        ]:
            raise ValueError(
                f"the folders would hide the column {conflicts[0]} of the {delivery.month} delivery"
            )
        return merged_df


def _log_report(report: LandingReport) -> LandingReport:
    log.log(logging.ERROR if report.status == FAILED else logging.INFO, "%s", report)
    return report


def land_due_month(
    spark: SparkSession,
    dataset: str | Feed,
    run_date: date,
    source: Source,
    table_root: str,
    **options,
) -> LandingReport:
    """Land the month due for the monthly run on ``run_date``, or raise :class:`DeliveryNotFound`.

    Throughout this module, ``options`` are passed to :class:`FeedLoader`.
    """
    return FeedLoader(spark, dataset, source, table_root, **options).land(
        month_due(run_date)
    )


def land_runs(
    spark: SparkSession,
    dataset: str | Feed,
    run_dates: Iterable[date],
    source: Source,
    table_root: str,
    *,
    replace: bool = False,
    refresh: bool = False,
    at_once: int = DEFAULT_CONCURRENCY,
    **options,
) -> list[LandingReport]:
    """Backfill multiple monthly runs. Unavailable months are reported and skipped."""
    loader = FeedLoader(spark, dataset, source, table_root, **options)
    months = map(month_due, run_dates)
    return loader.catch_up(months, replace=replace, refresh=refresh, at_once=at_once)


def land_history(
    spark: SparkSession,
    months: Iterable[Month],
    source: Source,
    table_root: str,
    last_csv_year: int | None,
    *,
    replace: bool = False,
    refresh: bool = False,
    at_once: int = DEFAULT_CONCURRENCY,
    **options,
) -> list[LandingReport]:
    """Backfill the yellow feed from CSV and Parquet, using the columns common to all years."""
    format_options = {"last_csv_year": last_csv_year, "columns": YELLOW_CORE_COLUMNS}
    loader = FeedLoader(spark, YELLOW, source, table_root, **format_options, **options)
    return loader.catch_up(months, replace=replace, refresh=refresh, at_once=at_once)


def land_feeds(
    spark: SparkSession,
    datasets: Iterable[str | Feed],
    first: Month | None,
    last: Month,
    source: Source,
    table_root: str,
    *,
    retries: int = DEFAULT_RETRIES,
    at_once: int = DEFAULT_CONCURRENCY,
    refresh: bool = False,
    **options,
) -> list[LandingReport]:
    """Backfill several feeds concurrently, each with up to ``at_once`` months at a time.

    A feed's months run from ``first``, or from its own first month if that is later, to ``last``.
    Every month is reported and failures are not raised; use :func:`raise_on_failure` for that.
    """

    def backfill_feed(feed: Feed) -> list[LandingReport]:
        months = max(first or feed.first_month, feed.first_month).through(last)
        loader = FeedLoader(spark, feed, source, table_root, retries=retries, **options)
        return loader.settle(months, refresh=refresh, at_once=at_once)

    reports_by_feed = run_concurrently(spark, backfill_feed, map(feed_named, datasets))
    return [report for reports in reports_by_feed for report in reports]


def build_landing_summary(
    spark: SparkSession, reports: Sequence[LandingReport], table_root: str
) -> DataFrame:
    """Return the reports as a DataFrame, with each month's ``row_count`` and ``last_pickup``.

    Both are computed from the raw tables, so they reflect the data visible to readers rather than
    job-reported metrics.
    """
    join_keys = ["dataset", *MONTH_KEYS]
    reports_df = create_small_df(
        spark,
        ((r.dataset, *r.month, r.status, r.attempts, r.error) for r in reports),
        "dataset string, year int, month int, status string, attempts int, error_text string",
    )
    pickup_dfs = [
        create_empty_df(
            spark, "dataset string, year int, month int, pickup_time timestamp_ntz"
        )
    ]
    for dataset in sorted({report.dataset for report in reports}):
        raw = open_table(spark, Lake(table_root).raw(dataset))
        if months := {r.month for r in reports if r.dataset == dataset} & set(
            raw.months()
        ):
            trips = to_raw_partition_columns(
                read_trips(raw, months, feed_named(dataset))
            )
            pickup_dfs.append(
                trips.withColumn("dataset", lit(dataset)).select(
                    *join_keys, "pickup_time"
                )
            )
    monthly_stats = (
        union_all(pickup_dfs)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"), F.max("pickup_time").alias("last_pickup"))
    )
    return reports_df.join(monthly_stats, join_keys, "left").fillna(0, "row_count")


def restore_raw_table(
    deliveries: DataFrame, raw_root: str, months: Iterable[Month] | None = None
) -> list[Month]:
    """Restore a raw table from archived deliveries in one write, optionally limited to ``months``.

    Returns the restored months. Months that are missing from the archive or already hold a later
    revision are left unchanged.
    """
    if months is not None:
        deliveries = deliveries.filter(in_months(months, *DELIVERY_KEYS))
    raw, months_to_restore = open_table(
        deliveries.sparkSession, raw_root
    ), get_delivery_months(deliveries)
    if revised_months := [
        month
        for month, revision in raw.revisions(months_to_restore).items()
        if revision
    ]:
        deliveries = deliveries.filter(~in_months(revised_months, *DELIVERY_KEYS))
        months_to_restore = [
            month for month in months_to_restore if month not in revised_months
        ]
    raw.replace(to_raw_partition_columns(deliveries), months_to_restore)
    return months_to_restore
