"""Incrementally refresh the analytical table from a raw lake written by an external tool.

The external writer sends no change notifications and may republish a month by overwriting its
file. Each analytical month therefore records the fingerprint of its raw source files; no other
state is kept. The fingerprint is computed before the read and recorded after the write, so if a
file is replaced mid-run or the run is interrupted, the next run detects the month as stale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.frames import create_small_df
from curbline.months import Month
from curbline.plans.aggregation import (
    FAILED,
    AggregationReport,
    raise_on_failure,
    aggregate_months_with_retries,
)
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MONTH_KEYS, MonthlyTable, open_table

ADDED = "added"
REFRESHED = "refreshed"
UNCHANGED = "unchanged"

_RAW_FILES_KEY = "raw_files"


def refresh_months(
    raw: MonthlyTable,
    table: MonthlyTable,
    months: Sequence[Month],
    feed: Feed = YELLOW,
    **options,
) -> list[AggregationReport]:
    """Aggregate the raw ``months`` that are missing or stale in the analytical table.

    Reports each month, in chronological order, as added, refreshed, unchanged or failed. No rows
    are read and nothing is written for unchanged months. Throughout this module, ``options`` are
    passed to :func:`~curbline.plans.aggregation.aggregate_months_with_retries`.
    """
    fingerprints = raw.fingerprints(months)
    stored_metadata = table.notes(months)
    existing_months = {*stored_metadata, *table.unfinished(months)}
    stale_months = [
        m
        for m in months
        if stored_metadata.get(m, {}).get(_RAW_FILES_KEY) != fingerprints[m]
    ]
    new_metadata = {
        month: {_RAW_FILES_KEY: fingerprints[month]} for month in stale_months
    }
    reports = {month: AggregationReport(month, UNCHANGED) for month in months}
    for report in aggregate_months_with_retries(
        raw, table, stale_months, feed, new_metadata, **options
    ):
        action = REFRESHED if report.month in existing_months else ADDED
        failed = report.status == FAILED
        reports[report.month] = report if failed else replace(report, status=action)
    return [reports[month] for month in sorted(reports)]


def follow_lake(
    spark: SparkSession,
    raw_root: str,
    analytical_root: str,
    *,
    dataset: str | Feed = YELLOW,
    **options,
) -> list[AggregationReport]:
    """Aggregate every raw month that is new or whose files changed since its last aggregation.

    The lake is treated as read-only, and each file is read with its own schema. An unreadable month
    keeps its existing aggregates and is listed in an error raised after the others finish. Months
    deleted from the lake also keep their aggregates.
    """
    raw = open_table(spark, raw_root)
    table = get_analytical_table(spark, analytical_root)
    reports = refresh_months(
        raw, table, raw.all_months(), feed_named(dataset), **options
    )
    return raise_on_failure(raw.root, reports)


def build_refresh_report(
    spark: SparkSession, reports: Sequence[AggregationReport], analytical_root: str
) -> DataFrame:
    """Return each month's refresh ``action`` with its current analytical table statistics.

    These are ``summary_rows``, total ``qty``, and the unweighted mean of the group mean distances.
    """
    actions = create_small_df(
        spark,
        ((*r.month, r.status) for r in reports),
        "year int, month int, action string",
    )
    monthly_stats = (
        get_analytical_table(spark, analytical_root)
        .read(report.month for report in reports)
        .groupBy(*MONTH_KEYS)
        .agg(
            count("*").alias("summary_rows"),
            F.sum("qty").alias("qty"),
            avg("avg_trip_distance").alias("mean_group_distance"),
        )
    )
    return actions.join(monthly_stats, list(MONTH_KEYS), "left").fillna(
        0, ["summary_rows", "qty"]
    )
