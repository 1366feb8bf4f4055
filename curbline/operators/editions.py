"""Revisions of monthly data. A republished month fully replaces the previous revision.

Each row has a ``revision`` number; the original publication is revision 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from curbline.functions.clock import in_months
from curbline.months import Month
from curbline.operators.summary import HOUR_ROUTE_KEYS, aggregate_by_hour_and_route, qty
from curbline.operators.trips import DELIVERY_KEYS, filter_in_month_trips


def add_initial_revision(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("revision", lit(0))


def get_latest_revisions(versioned_trips: DataFrame) -> dict[Month, int]:
    """Return the latest revision of each month. Collects one row per month to the driver."""
    latest_rows = (
        versioned_trips.groupBy(*DELIVERY_KEYS).agg(F.max("revision")).collect()
    )
    return dict(
        sorted((Month(year, month), revision) for year, month, revision in latest_rows)
    )


def filter_by_revisions(
    versioned_trips: DataFrame, revisions: Mapping[Month, int]
) -> DataFrame:
    """Return the rows that belong to the given revision of each month.

    Uses a filter so that the predicate is pushed down to the scan. A join on the month would
    shuffle each month's trips to a single task.
    """
    months_by_revision = defaultdict(list)
    for month, revision in revisions.items():
        months_by_revision[revision].append(month)
    predicates = [
        (col("revision") == r) & in_months(ms, *DELIVERY_KEYS)
        for r, ms in months_by_revision.items()
    ]
    return versioned_trips.filter(reduce(or_, predicates, lit(False)))


def select_current_trips(
    original_trips: DataFrame, revised_trips: DataFrame
) -> DataFrame:
    """Return each month's trips from its latest revision, or the original if never revised."""
    revisions = get_latest_revisions(revised_trips)
    unrevised_trips = add_initial_revision(
        original_trips.filter(~in_months(revisions, *DELIVERY_KEYS))
    )
    return unrevised_trips.unionByName(filter_by_revisions(revised_trips, revisions))


def compute_hourly_counts(trips: DataFrame) -> DataFrame:
    """Compute the key columns and ``qty`` of the analytical table from ``trips``."""
    return aggregate_by_hour_and_route(filter_in_month_trips(trips), qty())


def align_counts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Align two summaries by key as ``old_qty`` and ``new_qty``, null where a side lacks the key.

    Uses a union and an aggregation because an equi-join would not match null zone IDs.
    """
    null_qty = lit(None).cast("bigint")
    unioned = old_counts.select(
        *HOUR_ROUTE_KEYS, col("qty").alias("old"), null_qty.alias("new")
    ).unionByName(
        new_counts.select(
            *HOUR_ROUTE_KEYS, null_qty.alias("old"), col("qty").alias("new")
        )
    )
    return unioned.groupBy(*HOUR_ROUTE_KEYS).agg(
        F.sum("old").alias("old_qty"), F.sum("new").alias("new_qty")
    )


def diff_hourly_counts(
    original_trips: DataFrame, revised_trips: DataFrame
) -> DataFrame:
    """Return the hourly counts that the latest revisions would add, remove or change.

    Both sides are counted in one aggregation, so their trips share a single shuffle.
    """
    revisions = get_latest_revisions(revised_trips)
    old_trips = original_trips.filter(in_months(revisions, *DELIVERY_KEYS)).withColumn(
        "is_new", lit(False)
    )
    new_trips = (
        filter_by_revisions(revised_trips, revisions)
        .drop("revision")
        .withColumn("is_new", lit(True))
    )
    completed = col("completed").cast("bigint")
    aligned_counts = aggregate_by_hour_and_route(
        filter_in_month_trips(old_trips.unionByName(new_trips)),
        F.sum(when(~col("is_new"), completed)).alias("old_qty"),
        F.sum(when(col("is_new"), completed)).alias("new_qty"),
    )
    change_type = (
        when(col("old_qty").isNull(), "added")
        .when(col("new_qty").isNull(), "removed")
        .otherwise("changed")
    )
    changed_counts = aligned_counts.filter(~col("old_qty").eqNullSafe(col("new_qty")))
    return changed_counts.select(
        *HOUR_ROUTE_KEYS, "old_qty", "new_qty", change_type.alias("change")
    )


def audit_stored_summary(stored_summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Reconcile a stored summary with ``trips``, marking months ``ok``, ``stale`` or ``missing``."""
    is_mismatch = ~col("old_qty").eqNullSafe(col("new_qty"))
    monthly_totals = (
        align_counts(stored_summary, compute_hourly_counts(trips))
        .groupBy("year", "month")
        .agg(
            count("old_qty").alias("stored_rows"),
            count("new_qty").alias("current_rows"),
            coalesce(F.sum("old_qty"), lit(0)).alias("stored_qty"),
            coalesce(F.sum("new_qty"), lit(0)).alias("current_qty"),
            count_if(is_mismatch).alias("differing_rows"),
        )
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("differing_rows") > 0, "stale")
        .otherwise("ok")
    )
    return monthly_totals.withColumn("status", status)
