"""Completeness checks that compare each feed's expected months with those delivered."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from curbline.feeds import Feed, file_name
from curbline.frames import create_small_df
from curbline.months import month_due

_FILE_KEYS = ["dataset", "year", "month"]


def expected_files(
    spark: SparkSession,
    feeds: Iterable[Feed],
    run_date: date,
    last_csv_year: int | None = None,
) -> DataFrame:
    """Return one row per feed and month, from its first month to the one due on ``run_date``."""
    rows = [
        (feed.name, month.year, month.month, file_name(feed, month, last_csv_year))
        for feed in feeds
        for month in feed.first_month.through(month_due(run_date))
    ]
    return create_small_df(
        spark, rows, "dataset string, year int, month int, file_name string"
    )


def _count_rows_per_file(deliveries: DataFrame) -> DataFrame:
    month_cols = (col("file_year").alias("year"), col("file_month").alias("month"))
    return deliveries.groupBy("dataset", *month_cols).agg(count("*").alias("row_count"))


def compute_coverage(expected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered row count and a ``present`` flag for each expected month."""
    row_count = coalesce("row_count", lit(0))
    return expected.join(_count_rows_per_file(deliveries), _FILE_KEYS, "left").select(
        *_FILE_KEYS, row_count.alias("row_count"), (row_count > 0).alias("present")
    )


def compute_availability(
    expected: DataFrame, deliveries: DataFrame, probes: DataFrame
) -> DataFrame:
    """Classify each expected file as ``landed``, ``to_fetch`` or ``unavailable``.

    ``probes`` holds HTTP requests made to the publisher's host. Only the latest probe for the exact
    file name is used, and a status below 400 means the file is available to fetch.
    """
    latest_probes = probes.groupBy("file_name").agg(
        count("*").alias("probes"),
        max_by("http_status", struct("probed_at", "probe_id")).alias("http_status"),
    )
    state = (
        when(col("row_count").isNotNull(), "landed")
        .when(col("http_status") < 400, "to_fetch")
        .otherwise("unavailable")
    )
    return (
        expected.join(_count_rows_per_file(deliveries), _FILE_KEYS, "left")
        .join(latest_probes, "file_name", "left")
        .select(
            *_FILE_KEYS,
            "file_name",
            coalesce("probes", lit(0)).alias("probes"),
            "http_status",
            state.alias("state"),
        )
    )
