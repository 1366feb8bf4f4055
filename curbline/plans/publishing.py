"""Completeness check that prevents a truncated revision from overwriting a valid raw month."""

from __future__ import annotations

import calendar
import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count,
    dayofmonth,
    lit,
    when,
)

from curbline.feeds import YELLOW, Feed
from curbline.months import Month
from curbline.operators.editions import filter_by_revisions
from curbline.operators.trips import (
    DELIVERY_KEYS,
    normalize_trips,
    is_in_delivery_month,
    pickup_date,
    to_raw_partition_columns,
)
from curbline.plans.reissues import land_editions
from curbline.sources.tables import MONTH_KEYS, overwrite_partitions

log = logging.getLogger(__name__)

MIN_DAY_COVERAGE = 0.9


@dataclass(frozen=True)
class CoverageResult:
    """Whether a revision has pickups on enough days of its month."""

    month: Month
    revision: int
    rows: int
    covered_days: int
    accepted: bool


def check_revision_coverage(
    deliveries: DataFrame, required_share: float = MIN_DAY_COVERAGE, feed: Feed = YELLOW
) -> list[CoverageResult]:
    """Check every revision's day coverage in one pass, counting distinct days with a bitmask."""
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth(pickup_date())
    )
    distinct_days = bit_count(
        bit_or(when(is_in_delivery_month(), day_bit).otherwise(0))
    )
    coverage_df = (
        normalize_trips(deliveries, feed, "revision")
        .groupBy(*DELIVERY_KEYS, "revision")
        .agg(count("*"), distinct_days)
    )
    threshold = Fraction(str(required_share))
    results = []
    for year, month, revision, row_count, covered_days in sorted(coverage_df.collect()):
        accepted = covered_days >= threshold * calendar.monthrange(year, month)[1]
        results.append(
            CoverageResult(
                Month(year, month), revision, row_count, covered_days, accepted
            )
        )
    return results


def publish_revisions(
    deliveries: DataFrame,
    raw_root: str,
    quarantine_root: str,
    required_share: float = MIN_DAY_COVERAGE,
    feed: Feed = YELLOW,
) -> list[CoverageResult]:
    """Land each month's latest accepted revision and write rejected ones to ``quarantine_root``.

    Rejected revisions are partitioned by month and revision, with ``covered_days`` and
    ``required_share`` added. Both outputs preserve all columns, even those not in the feed's
    schema. Both writes overwrite their previous output, so the call is idempotent.
    """
    results = check_revision_coverage(deliveries, required_share, feed)
    for result in results:
        log.info("%s", result)
        if not result.accepted:
            rejected_df = filter_by_revisions(
                deliveries, {result.month: result.revision}
            ).withColumns(
                {
                    "covered_days": lit(result.covered_days),
                    "required_share": lit(required_share),
                }
            )
            overwrite_partitions(
                to_raw_partition_columns(rejected_df),
                quarantine_root,
                (*MONTH_KEYS, "revision"),
            )
    latest_accepted = {
        result.month: result.revision for result in results if result.accepted
    }
    if latest_accepted:
        land_editions(
            filter_by_revisions(deliveries, latest_accepted),
            raw_root,
            feed,
            keep_new_columns=True,
        )
    return results
