"""Curated trip-level tables: quality-screened trips and a unified table of all feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from curbline.feeds import YELLOW, Feed, feed_named
from curbline.frames import union_all
from curbline.functions.clock import in_months
from curbline.months import Month
from curbline.operators.quality import add_rejection_reason
from curbline.operators.trips import (
    DELIVERY_KEYS,
    get_delivery_months,
    to_raw_partition_columns,
    to_unified_schema,
)
from curbline.sources.tables import MONTH_KEYS, MonthlyTable, overwrite_partitions


@dataclass(frozen=True)
class ScreeningResult:
    """The two outputs of :func:`screen_trips`. Only ``quarantined`` has a ``reason`` column."""

    accepted: MonthlyTable
    quarantined: MonthlyTable


def screen_trips(
    deliveries: DataFrame,
    zones: DataFrame,
    root: str,
    feed: Feed = YELLOW,
    months: Sequence[Month] | None = None,
) -> ScreeningResult:
    """Split deliveries into ``root/verdict=accepted`` and ``root/verdict=quarantined``.

    All columns are preserved. A single write populates both tables, so the deliveries are read
    once. Both tables are overwritten for ``months`` (default: all delivered months), even if one
    receives no rows.
    """
    spark = deliveries.sparkSession
    if months is None:
        months = get_delivery_months(deliveries)
    else:
        deliveries = deliveries.filter(in_months(months, *DELIVERY_KEYS))
    screened_df = to_raw_partition_columns(
        add_rejection_reason(deliveries, zones, feed)
    )
    tables = ScreeningResult(
        MonthlyTable(
            spark, f"{root}/verdict=accepted", screened_df.drop("reason").schema
        ),
        MonthlyTable(spark, f"{root}/verdict=quarantined", screened_df.schema),
    )
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    with (
        tables.accepted.replacing(months, screened_df.schema),
        tables.quarantined.replacing(months, screened_df.schema),
    ):
        overwrite_partitions(
            screened_df.withColumn("verdict", verdict), root, ("verdict", *MONTH_KEYS)
        )
    return tables


def publish_unified(deliveries: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write ``deliveries``, keyed by feed name, to a single table and return that table.

    The table is partitioned by dataset and delivery month. Only partitions that receive rows are
    overwritten.
    """
    unified_df = union_all(
        to_unified_schema(df, feed_named(dataset)) for dataset, df in deliveries.items()
    )
    overwrite_partitions(unified_df, root, ("dataset", *DELIVERY_KEYS))
    return (
        unified_df.sparkSession.read.schema(unified_df.schema)
        .parquet(root)
        .select(*unified_df.columns)
    )
