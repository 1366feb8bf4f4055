"""Queries that run the batch jobs on the archive's yellow deliveries and return their output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from curbline.feeds import YELLOW
from curbline.frames import as_schema, create_small_df
from curbline.functions.clock import in_months
from curbline.months import Month, month_due
from curbline.operators.editions import (
    add_initial_revision,
    audit_stored_summary,
    select_current_trips,
)
from curbline.operators.trips import DELIVERY_KEYS, normalize_trips, get_delivery_months
from curbline.plans import aggregation
from curbline.plans.landing import restore_raw_table
from curbline.plans.late_trips import merge_delivery
from curbline.plans.publishing import publish_revisions
from curbline.plans.reissues import land_editions, summarize_editions
from curbline.sources.archive import Archive
from curbline.sources.layout import Lake
from curbline.sources.raw import get_analytical_table
from curbline.sources.scratch import make_scratch_path
from curbline.sources.tables import MonthlyTable

_SCHEDULED_RUN_DATES = (date(2021, 12, 1), date(2022, 2, 1), date(2022, 3, 1))


def _prepare_tables(
    spark: SparkSession, data_dir: str, months: Iterable[Month] | None = None
) -> tuple[str, str]:
    """Return the root paths of a new raw table loaded from the archive and an empty analytical one.

    Only the columns that the aggregation reads are copied.
    """
    lake = Lake(make_scratch_path(spark, "lake"))
    deliveries = (
        Archive(spark, data_dir)
        .deliveries()
        .select(*YELLOW.trip_columns, *DELIVERY_KEYS)
    )
    restore_raw_table(deliveries, lake.raw(YELLOW.name), months)
    return lake.raw(YELLOW.name), lake.analytical(YELLOW.name)


def summarized(spark: SparkSession, data_dir: str) -> MonthlyTable:
    """Build a new analytical table summarizing every yellow month in the archive."""
    trips = Archive(spark, data_dir).trips()
    table = get_analytical_table(spark, make_scratch_path(spark, "analytical"))
    aggregation.write_summary(trips, table, get_delivery_months(trips))
    return table


def scan_month(
    spark: SparkSession, data_dir: str, month: Month = Month(2021, 12)
) -> DataFrame:
    """Read one month of the raw table without listing or opening other partitions."""
    raw_table = MonthlyTable(spark, make_scratch_path(spark, "raw"))
    restore_raw_table(Archive(spark, data_dir).deliveries(), raw_table.root)
    raw_table.require(month)
    return raw_table.read([month])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full analytical table, deriving ``year`` and ``month`` from partition paths."""
    return summarized(spark, data_dir).read()


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each delivery in order, overwriting every month partition it has trips for.

    This runs the job with ``keep_strays``. Compare with :func:`scan_table` to see the data loss
    caused by out-of-month trips: each partition retains only data from the last file written to it.
    """
    raw_root, analytical_root = _prepare_tables(spark, data_dir)
    for month in MonthlyTable(spark, raw_root).months():
        aggregation.aggregate_month(
            spark, raw_root, analytical_root, month.year, month.month, keep_strays=True
        )
    return get_analytical_table(spark, analytical_root).read()


def aggregate_month(
    spark: SparkSession, data_dir: str, year: int = 2022, month: int = 1
) -> DataFrame:
    """Aggregate one delivery into an empty analytical table, including out-of-month trips."""
    raw_root, analytical_root = _prepare_tables(spark, data_dir, [Month(year, month)])
    aggregation.aggregate_month(
        spark, raw_root, analytical_root, year, month, keep_strays=True
    )
    return get_analytical_table(spark, analytical_root).read()


def aggregate_scheduled_months(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _SCHEDULED_RUN_DATES
) -> DataFrame:
    """Return the analytical table after the given monthly runs, skipping months not yet landed."""
    raw_root, analytical_root = _prepare_tables(
        spark, data_dir, map(month_due, run_dates)
    )
    for run_date in run_dates:
        aggregation.aggregate_due_month(spark, run_date, raw_root, analytical_root)
    return get_analytical_table(spark, analytical_root).read()


def backfill_summary(
    spark: SparkSession,
    data_dir: str,
    first: Month = Month(2010, 12),
    last: Month = Month(2022, 2),
    done: Sequence[Month] = (Month(2021, 11), Month(2022, 1)),
) -> DataFrame:
    """Backfill a month range into an analytical table that starts with only the ``done`` months."""
    raw_root, analytical_root = _prepare_tables(spark, data_dir)
    for month in done:
        aggregation.backfill(spark, month, month, raw_root, analytical_root)
    reports = aggregation.backfill(spark, first, last, raw_root, analytical_root)
    is_backfilled = in_months(report.month for report in reports)
    return (
        get_analytical_table(spark, analytical_root)
        .read()
        .withColumn("backfilled", is_backfilled)
    )


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill and report rows written and out-of-month trips excluded per month."""
    roots = _prepare_tables(spark, data_dir)
    months = MonthlyTable(spark, roots[0]).months()
    reports = (
        aggregation.backfill(spark, months[0], months[-1], *roots) if months else []
    )
    rows = (
        (*report.month, report.rows_written, report.trips_left_out)
        for report in reports
    )
    return create_small_df(
        spark, rows, "year int, month int, rows_written long, trips_left_out long"
    )


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the initial revisions, then all reissues, and return the raw table."""
    archive = Archive(spark, data_dir)
    raw_root = make_scratch_path(spark, "raw")
    land_editions(add_initial_revision(archive.deliveries()), raw_root)
    land_editions(archive.reissues(), raw_root)
    schema = as_schema(f"{YELLOW.columns}, revision int, year int, month int")
    return MonthlyTable(spark, raw_root, schema).read()


def refresh_reissued_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical table from the initial revisions, then recompute reissued months."""
    archive = Archive(spark, data_dir)
    root = make_scratch_path(spark, "analytical")
    summarize_editions(add_initial_revision(archive.deliveries()), root)
    summarize_editions(archive.reissues(), root)
    return get_analytical_table(spark, root, "revision int").read()


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery in order, replay the latest, and return the analytical table."""
    deliveries = Archive(spark, data_dir).deliveries()
    lake = Lake(make_scratch_path(spark, "lake"))
    months = get_delivery_months(deliveries)
    root = lake.analytical(YELLOW.name)
    for month in months + months[-1:]:
        merge_delivery(deliveries, month, root, lake.state("late_trips"))
    return get_analytical_table(spark, root, "stray_rows bigint").read()


def audit_summary_against_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of the initial revisions' stored summary are stale after reissues."""
    archive = Archive(spark, data_dir)
    current_trips = select_current_trips(
        archive.trips(), normalize_trips(archive.reissues(), YELLOW, "revision")
    )
    return audit_stored_summary(summarized(spark, data_dir).read(), current_trips)


def publish_checked_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each revision's validation result and what the raw table served afterwards.

    Revisions are submitted for publishing oldest first.
    """
    archive = Archive(spark, data_dir)
    lake = Lake(make_scratch_path(spark, "lake"))
    raw_table = MonthlyTable(
        spark, lake.raw(YELLOW.name), "revision int, year int, month int"
    )
    reissues = archive.reissues()
    revisions = sorted(
        row.revision for row in reissues.select("revision").distinct().collect()
    )
    reissue_batches = [
        reissues.filter(col("revision") == revision) for revision in revisions
    ]
    report_rows = []
    for batch in [add_initial_revision(archive.deliveries()), *reissue_batches]:
        results = publish_revisions(
            batch, raw_table.root, lake.held_editions(YELLOW.name)
        )
        partition_stats = (
            raw_table.read().groupBy("year", "month").agg(F.max("revision"), count("*"))
        )
        stats_by_month = {
            Month(year, month): stats
            for year, month, *stats in partition_stats.collect()
        }
        report_rows += [
            (
                *result.month,
                result.revision,
                result.rows,
                result.covered_days,
                result.accepted,
                *stats_by_month.get(result.month, (None, 0)),
            )
            for result in results
        ]
    schema = """file_year int, file_month int, revision int, row_count bigint, covered_days int,
        accepted boolean, served_revision int, served_rows bigint"""
    return create_small_df(spark, report_rows, schema)
