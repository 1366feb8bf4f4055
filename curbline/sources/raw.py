"""Read trips from raw tables and hourly metrics from analytical tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from curbline.feeds import YELLOW, Feed
from curbline.frames import create_empty_df
from curbline.months import Month
from curbline.operators.summary import SUMMARY_SCHEMA, conform_summary
from curbline.operators.trips import to_delivery_columns, normalize_trips
from curbline.sources.tables import MonthlyTable


def read_trips(
    raw_table: MonthlyTable,
    months: Iterable[Month] | None = None,
    feed: Feed = YELLOW,
    *extra_columns: str,
) -> DataFrame:
    """Read raw trips for the given months (all by default), normalized to the common schema.

    Each month is cast from its own stored types, so these may differ between months.
    """
    return raw_table.read(
        months,
        lambda df: normalize_trips(to_delivery_columns(df), feed, *extra_columns),
    )


def get_analytical_table(
    spark: SparkSession, root: str, *extra_columns: str
) -> MonthlyTable:
    """Return the hourly metrics table at ``root``. Pass ``extra_columns`` as ``"name type"``."""
    return MonthlyTable(spark, root, ", ".join([SUMMARY_SCHEMA, *extra_columns]))


def read_summary(
    spark: SparkSession,
    root: str,
    months: Iterable[Month] | None = None,
    *,
    through: Month | None = None,
) -> DataFrame:
    """Read hourly metrics for ``months``, or for all months up to ``through``.

    The data may have been written by another tool. Parquet readers can't widen a column from
    integer to double, or narrow one, so each month is read with its own schema and then conformed.
    Months with the same schema share a scan. A month that is not a valid summary fails the read
    with an error naming that month. The table is not modified.
    """
    table = MonthlyTable(spark, root)
    selected_months = table.all_months(through) if months is None else list(months)
    if not selected_months:
        return create_empty_df(spark, SUMMARY_SCHEMA)
    is_full_scan = months is None and through is None
    return table.read(None if is_full_scan else selected_months, conform_summary)
