"""Apply republished months to the raw and analytical tables.

Each stored month records its source revision, even if the month is empty. Only newer revisions are
applied, so updates are idempotent and order-independent. The revision is recorded before the
write, so this also holds after an interrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbline.feeds import YELLOW, Feed
from curbline.frames import as_schema
from curbline.months import Month
from curbline.operators.editions import get_latest_revisions, filter_by_revisions
from curbline.operators.trips import (
    DELIVERY_KEYS,
    normalize_trips,
    align_to_schema,
    to_raw_partition_columns,
)
from curbline.plans.aggregation import AggregationReport, write_summary
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MonthlyTable, open_table

log = logging.getLogger(__name__)


def _get_pending_revisions(
    editions: DataFrame, table: MonthlyTable
) -> dict[Month, int]:
    latest_revisions = get_latest_revisions(editions)
    return {
        month: revision
        for month, revision in latest_revisions.items()
        if table.takes(month, revision)
    }


def _build_revision_metadata(revisions: dict[Month, int]) -> dict[Month, dict]:
    return {month: {"revision": revision} for month, revision in revisions.items()}


def land_editions(
    editions: DataFrame,
    raw_root: str,
    feed: Feed = YELLOW,
    *,
    keep_new_columns: bool = False,
) -> dict[Month, int]:
    """Overwrite raw months with their latest revisions, and return the revisions that were landed.

    ``editions`` holds deliveries with a ``revision`` column. They are aligned to the feed's schema
    so that the table's schema stays consistent. With ``keep_new_columns``, columns outside the
    feed's schema are also stored, unchanged.
    """
    schema = as_schema(f"{feed.columns}, revision int, year int, month int")
    if keep_new_columns:
        known_columns = {*(name.lower() for name in schema.names), *DELIVERY_KEYS}
        schema = StructType(
            [
                *schema,
                *(f for f in editions.schema if f.name.lower() not in known_columns),
            ]
        )
    raw = open_table(editions.sparkSession, raw_root, schema)
    revisions = _get_pending_revisions(editions, raw)
    aligned_df = align_to_schema(
        to_raw_partition_columns(filter_by_revisions(editions, revisions)), schema
    )
    raw.replace(aligned_df, list(revisions), _build_revision_metadata(revisions))
    for month, revision in revisions.items():
        log.info("landed revision %d of %s", revision, month)
    return revisions


def summarize_editions(
    editions: DataFrame, analytical_root: str, feed: Feed = YELLOW
) -> list[AggregationReport]:
    """Recompute and fully overwrite the analytical months that have a newer revision."""
    table = get_analytical_table(editions.sparkSession, analytical_root, "revision int")
    revisions = _get_pending_revisions(editions, table)
    trips = normalize_trips(filter_by_revisions(editions, revisions), feed, "revision")
    return write_summary(
        trips,
        table,
        list(revisions),
        by=["revision"],
        notes=_build_revision_metadata(revisions),
    )
