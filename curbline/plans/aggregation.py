"""Aggregate raw months into hourly origin-destination metrics.

The raw table is partitioned by delivery month and the analytical table by pickup month. Every
delivery contains a few out-of-month trips, whose pickup time is missing or in another month. If
they were written, one December trip in January's file would overwrite the whole December
partition. These jobs therefore exclude them and report their count.
:mod:`curbline.plans.late_trips` merges them instead.

Months are batched into one job for better cluster utilization. If that job fails, each month is
retried individually, so a corrupt month is reported with its cause and doesn't block the others.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_list, when

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.functions.clock import in_months
from curbline.months import Month, month_due, format_months
from curbline.operators.summary import summarize, summarize_with_out_of_month_counts
from curbline.operators.trips import DELIVERY_KEYS
from curbline.retrying import DEFAULT_RETRIES, run_with_retries, format_error
from curbline.sources.errors import InvalidMonths
from curbline.sources.raw import get_analytical_table, read_trips
from curbline.sources.tables import MonthlyTable, rebalance_by_month, open_table

log = logging.getLogger(__name__)

WRITTEN = "written"
NOT_LANDED = "not_landed"
FAILED = "failed"

MONTHS_PER_JOB = 12


@dataclass(frozen=True)
class AggregationReport:
    """The result of one run for one month of the analytical table.

    On failure, ``cause`` holds the exception and ``error`` a one-line description of it.
    """

    month: Month
    status: str
    rows_written: int = 0
    trips_left_out: int = 0
    error: str | None = None
    cause: Exception | None = field(default=None, repr=False, compare=False)


class AggregationFailed(InvalidMonths):
    """Some raw months could not be summarized. ``reports`` covers every month, failed or not."""

    def __init__(self, raw_root: str, reports: Sequence[AggregationReport]):
        super().__init__(
            raw_root, {r.month: r.error for r in reports if r.status == FAILED}
        )
        self.reports = list(reports)


def raise_on_failure(
    raw_root: str, reports: list[AggregationReport]
) -> list[AggregationReport]:
    """Raise :class:`AggregationFailed` if any month failed; otherwise return the reports."""
    for report in reports:
        if report.status == FAILED:
            raise AggregationFailed(raw_root, reports) from report.cause
    return reports


def _failed(month: Month, cause: Exception) -> AggregationReport:
    reason = cause.reasons.get(month) if isinstance(cause, InvalidMonths) else None
    return AggregationReport(
        month, FAILED, error=reason or format_error(cause), cause=cause
    )


def _log_reports(reports: list[AggregationReport]) -> list[AggregationReport]:
    for report in reports:
        log.log(
            logging.ERROR if report.status == FAILED else logging.INFO, "%s", report
        )
    return reports


def write_summary(
    trips: DataFrame,
    table: MonthlyTable,
    months: Sequence[Month],
    *,
    by: Sequence[str] = (),
    notes: Mapping[Month, dict] | None = None,
) -> list[AggregationReport]:
    """Overwrite ``months`` of an analytical table with the summary of their deliveries.

    A month without valid trips is emptied. Other months are untouched. The trips are scanned once
    and the table is never read: the write tasks count the summary rows, and observe and then
    filter out the extra rows that hold the out-of-month counts.
    """
    if not months:
        return []
    is_out_of_month = col("is_stray")
    observation = Observation()
    summary = summarize_with_out_of_month_counts(
        trips.filter(in_months(months, *DELIVERY_KEYS)), by
    )
    out_of_month_metric = collect_list(
        when(is_out_of_month, array("year", "month", "qty"))
    ).alias("strays")
    summary = (rebalance_by_month(summary) if len(months) > 1 else summary).observe(
        observation, out_of_month_metric
    )
    rows_written = table.replace(
        summary.filter(~is_out_of_month).drop("is_stray"), months, notes
    )

    excluded_counts = Counter()
    for year, month, count in observation.get["strays"]:
        excluded_counts[Month(year, month)] += count
    return _log_reports(
        [
            AggregationReport(m, WRITTEN, rows_written[m], excluded_counts[m])
            for m in months
        ]
    )


def summarize_months(
    raw: MonthlyTable,
    table: MonthlyTable,
    months: Sequence[Month],
    feed: Feed = YELLOW,
    notes: Mapping[Month, dict] | None = None,
) -> list[AggregationReport]:
    """Summarize raw months into an analytical table in one job, with ``notes`` as their metadata.

    A month's summary is only as fresh as its raw data, so it inherits the raw month's revision.
    """
    metadata = dict(notes or {})
    for month, revision in raw.revisions(months).items():
        if revision:
            metadata[month] = {**metadata.get(month, {}), "revision": revision}
    return write_summary(read_trips(raw, months, feed), table, months, notes=metadata)


def batch_months(months: Sequence[Month], months_per_job: int) -> list[Sequence[Month]]:
    """Split months into batches to limit each job's shuffle size and the work lost if interrupted."""
    return [
        months[start : start + months_per_job]
        for start in range(0, len(months), months_per_job)
    ]


def aggregate_months_with_retries(
    raw: MonthlyTable,
    table: MonthlyTable,
    months: Sequence[Month],
    feed: Feed = YELLOW,
    notes: Mapping[Month, dict] | None = None,
    *,
    months_per_job: int = MONTHS_PER_JOB,
    retries: int = DEFAULT_RETRIES,
    retry_pause: float = 0.0,
) -> list[AggregationReport]:
    """Summarize months in batches and return a report for each month, including failures.

    A month that fails individually is retried up to ``retries`` times, with an initial delay of
    ``retry_pause`` seconds. If its raw files caused the failure, its existing summary is preserved.
    """
    summarize_batch = partial(summarize_months, raw, table, feed=feed, notes=notes)

    def process_batch(batch: Sequence[Month]) -> list[AggregationReport]:
        job_name = f"the summary of {format_months(batch)}"
        job = partial(summarize_batch, batch)
        if len(batch) > 1:
            batch_reports = run_with_retries(job_name, job, retries=0).result
            return batch_reports or [
                report for month in batch for report in process_batch([month])
            ]
        outcome = run_with_retries(job_name, job, retries, retry_pause)
        return outcome.result or _log_reports([_failed(batch[0], outcome.failure)])

    return [
        report
        for batch in batch_months(months, months_per_job)
        for report in process_batch(batch)
    ]


def aggregate_month(
    spark: SparkSession,
    raw_root: str,
    analytical_root: str,
    year: int,
    month: int,
    *,
    dataset: str | Feed = YELLOW,
    keep_strays: bool = False,
) -> list[AggregationReport]:
    """Summarize one raw month, or raise :class:`~curbline.sources.errors.MonthMissing` if absent.

    With ``keep_strays``, every trip is written under its pickup month, and any partition that
    receives even one row is overwritten. Use it for single-delivery tables, not shared ones.
    """
    raw = open_table(spark, raw_root)
    delivery_month = Month(year, month)
    raw.require(delivery_month)
    table = get_analytical_table(spark, analytical_root)
    feed = feed_named(dataset)
    if not keep_strays:
        return summarize_months(raw, table, [delivery_month], feed)
    summary = summarize(read_trips(raw, [delivery_month], feed))
    rows_written = table.overwrite(rebalance_by_month(summary))
    return _log_reports(
        [
            AggregationReport(month, WRITTEN, row_count)
            for month, row_count in rows_written.items()
        ]
    )


def aggregate_due_month(
    spark: SparkSession,
    run_date: date,
    raw_root: str,
    analytical_root: str,
    *,
    dataset: str | Feed = YELLOW,
) -> AggregationReport:
    """Run the monthly job: summarize the month that is due, or report that it has not landed."""
    raw = open_table(spark, raw_root)
    due_month = month_due(run_date)
    if due_month not in raw:
        log.warning("%s has not landed in %s", due_month, raw_root)
        return AggregationReport(due_month, NOT_LANDED)
    table = get_analytical_table(spark, analytical_root)
    return summarize_months(raw, table, [due_month], feed_named(dataset))[0]


def backfill(
    spark: SparkSession,
    first: Month,
    last: Month,
    raw_root: str,
    analytical_root: str,
    *,
    dataset: str | Feed = YELLOW,
    **options,
) -> list[AggregationReport]:
    """Summarize the landed months from ``first`` to ``last`` that have no output yet.

    Raises :class:`AggregationFailed` at the end if any month failed. ``options`` are passed to
    :func:`aggregate_months_with_retries`.
    """
    raw = open_table(spark, raw_root)
    table = get_analytical_table(spark, analytical_root)
    completed = set(table.months())
    pending = [
        month
        for month in raw.months()
        if first <= month <= last and month not in completed
    ]
    reports = aggregate_months_with_retries(
        raw, table, pending, feed_named(dataset), **options
    )
    return raise_on_failure(raw.root, reports)
