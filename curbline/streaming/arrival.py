"""Refresh the analytical table whenever raw files are added or overwritten."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.months import Month
from curbline.plans.aggregation import FAILED, AggregationReport, raise_on_failure
from curbline.plans.following import UNCHANGED, refresh_months
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MONTH_KEYS, open_table
from curbline.streaming.files import Pace, for_each_batch

# Schema for listing a raw table's files: Spark's binaryFile columns plus the partition columns.
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, year int, month int"


def aggregate_arrivals(
    spark: SparkSession,
    raw_root: str,
    analytical_root: str,
    state_root: str,
    *,
    dataset: str | Feed = YELLOW,
    pace: Pace = Pace(),
    **options,
) -> list[AggregationReport]:
    """Watch a raw table and re-aggregate each month whose files have changed.

    The stream only detects which months have new files: it emits one row per file without opening
    it. Those months are then fully recomputed, so the result is the same whether a month arrives
    in parts, is replaced (even by an empty file) or is seen twice. Each month's metadata records
    its input files, so a month that spans several micro-batches is computed only in the first.

    Spark's file source tracks files by name and does not detect overwrites. All raw months are
    therefore reconciled against that metadata after the last batch, and once per interval in a
    long-running stream. This also picks up any month that was still being written when its batch
    ran. Returns the reports for the months that were added or refreshed.

    A failed month doesn't stop the stream. It is logged, keeps its existing aggregates and is
    retried at each reconciliation; if it still fails when the stream ends, an error naming it is
    raised. For ``options``, see :func:`~curbline.plans.aggregation.aggregate_months_with_retries`.
    """
    feed = feed_named(dataset)
    analytical_table = get_analytical_table(spark, analytical_root)
    reader = (
        pace.reader(spark, _FILE_SCHEMA)
        .format("binaryFile")
        .option("ignoreMissingFiles", True)
    )
    arrivals_df = reader.load(raw_root).select(*MONTH_KEYS).dropna()
    failed_reports: list[AggregationReport] = []

    def refresh(
        requested_months: Iterable[Month] | None = None,
    ) -> list[AggregationReport]:
        raw = open_table(spark, raw_root)
        months = (
            raw.months()
            if requested_months is None
            else sorted(set(requested_months).intersection(raw.months()))
        )
        reports = refresh_months(raw, analytical_table, months, feed, **options)
        failed_reports[:] = [report for report in reports if report.status == FAILED]
        return [
            report for report in reports if report.status not in (UNCHANGED, FAILED)
        ]

    def process_batch(batch_df: DataFrame, _: int) -> list[AggregationReport]:
        return refresh(Month(*row) for row in batch_df.distinct().collect())

    refresh_results = for_each_batch(
        arrivals_df, state_root, pace, process_batch, between=refresh
    )
    successful_reports = [report for reports in refresh_results for report in reports]
    return raise_on_failure(raw_root, successful_reports + failed_reports)
