"""Reconcile the analytical table against the raw table and repair mismatched months."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.frames import create_empty_df
from curbline.months import Month
from curbline.operators.editions import audit_stored_summary
from curbline.operators.trips import normalize_trips
from curbline.plans.aggregation import AggregationReport, summarize_months
from curbline.sources.raw import get_analytical_table, read_summary, read_trips
from curbline.sources.tables import open_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditFinding:
    """One month's stored row and trip counts, compared with those recomputed from raw data."""

    month: Month
    stored_rows: int
    current_rows: int
    stored_qty: int
    current_qty: int
    differing_rows: int
    status: str

    @property
    def is_ok(self) -> bool:
        return self.status == "ok"


def audit_months(
    spark: SparkSession,
    first: Month,
    last: Month,
    raw_root: str,
    analytical_root: str,
    *,
    dataset: str | Feed = YELLOW,
) -> list[AuditFinding]:
    """Compare stored and recomputed summaries for the months from ``first`` to ``last``.

    Reports each month that has groups on either side. Group keys and counts are compared, but not
    means. Nothing is written, and no month outside the range is read.
    """
    feed = feed_named(dataset)
    raw = open_table(spark, raw_root)
    table = get_analytical_table(spark, analytical_root)
    raw_months, summary_months = (
        [m for m in source.months() if first <= m <= last] for source in (raw, table)
    )
    empty_trips = normalize_trips(create_empty_df(spark, feed.delivery_columns), feed)
    trips = read_trips(raw, raw_months, feed) if raw_months else empty_trips
    comparison = audit_stored_summary(
        read_summary(spark, analytical_root, summary_months), trips
    )
    findings = [
        AuditFinding(Month(y, m), *metrics)
        for y, m, *metrics in sorted(comparison.collect())
    ]
    for finding in findings:
        log.log(logging.INFO if finding.is_ok else logging.WARNING, "%s", finding)
    return findings


def repair_months(
    spark: SparkSession,
    months: Sequence[Month],
    raw_root: str,
    analytical_root: str,
    *,
    dataset: str | Feed = YELLOW,
) -> list[AggregationReport]:
    """Rebuild the summaries of ``months``. Raises before writing if any raw month is missing."""
    if not months:
        return []
    raw = open_table(spark, raw_root)
    for month in months:
        raw.require(month)
    table = get_analytical_table(spark, analytical_root)
    return summarize_months(raw, table, months, feed_named(dataset))
