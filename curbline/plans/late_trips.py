"""Handle late-arriving trips by aggregating on pickup time, regardless of delivery month.

Averages alone can't be updated incrementally, so each delivery's sums and counts are stored in a
ledger under ``state_root``, and the affected days are recomputed from those partial aggregates.
The table is partitioned by day within each month, so one out-of-month trip rewrites only one day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from curbline.feeds import YELLOW, Feed
from curbline.functions.clock import in_months
from curbline.months import Month
from curbline.operators.summary import combine_summaries, build_partial_summary
from curbline.operators.trips import (
    DELIVERY_KEYS,
    normalize_trips,
    is_in_delivery_month,
    to_raw_partition_columns,
)
from curbline.sources.ledger import RevisableTable
from curbline.sources.tables import DAY_KEYS, MonthlyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """The outcome of merging one delivery."""

    delivery: Month
    months_rewritten: list[Month]
    trips_set_aside: int


def get_undated_table(deliveries: DataFrame, state_root: str) -> MonthlyTable:
    """Return the table of rows with a null pickup time, partitioned by delivery month."""
    schema = to_raw_partition_columns(deliveries).schema
    return MonthlyTable(deliveries.sparkSession, f"{state_root}/undated", schema)


def _combine(partials: DataFrame) -> DataFrame:
    return combine_summaries(partials, F.sum("stray_rows").alias("stray_rows"))


def merge_delivery(
    deliveries: DataFrame,
    delivery_month: Month,
    analytical_root: str,
    state_root: str,
    feed: Feed = YELLOW,
) -> MergeReport:
    """Merge one month of ``deliveries`` into the analytical table.

    ``stray_rows`` counts a group's trips that arrived in another month's file. Merging a delivery
    again replaces its previous contribution. Merges into the same table must not run concurrently.
    """
    delivery_df = deliveries.filter(in_months([delivery_month], *DELIVERY_KEYS))
    trips = normalize_trips(
        delivery_df, feed, struct(*delivery_df.columns).alias("as_delivered")
    )
    has_pickup_time = col("pickup_time").isNotNull()

    undated_df = to_raw_partition_columns(
        trips.filter(~has_pickup_time).select("as_delivered.*")
    )
    observation = Observation()
    observed_df = undated_df.observe(observation, count("*").alias("rows"))
    get_undated_table(deliveries, state_root).replace(observed_df, [delivery_month])

    out_of_month_count = count_if(~is_in_delivery_month()).alias("stray_rows")
    table = RevisableTable(
        delivery_df.sparkSession,
        analytical_root,
        f"{state_root}/sums",
        _combine,
        DAY_KEYS,
    )
    months = table.merge(
        str(delivery_month),
        build_partial_summary(trips.filter(has_pickup_time), out_of_month_count),
    )

    report = MergeReport(delivery_month, months, observation.get["rows"])
    log.info("%s", report)
    return report
