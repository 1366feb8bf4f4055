"""Data quality reports on deliveries: missing, late, invalid, duplicate and corrected data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.feeds import FEEDS, LAST_CSV_YEAR, YELLOW
from curbline.frames import union_all
from curbline.operators import quality
from curbline.operators.coverage import (
    compute_availability,
    compute_coverage,
    expected_files,
)
from curbline.operators.editions import diff_hourly_counts
from curbline.operators.trips import DELIVERY_KEYS, normalize_trips
from curbline.queries import RUN_DATE
from curbline.queries.trips import YELLOW_TIME_COLUMNS
from curbline.sources.archive import Archive


def month_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count rows for each feed and month expected by ``run_date``."""
    return compute_coverage(
        expected_files(spark, FEEDS, run_date), Archive(spark, data_dir).all_trips()
    )


def feed_availability(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify each expected file as landed, ready to fetch or unavailable.

    A yellow month counts as landed only in the format expected for its year: CSV through
    ``LAST_CSV_YEAR``, Parquet afterwards.
    """
    archive = Archive(spark, data_dir)
    is_csv_year = col("file_year") <= LAST_CSV_YEAR
    landed_sources = [
        (feed, archive.deliveries(feed)) for feed in FEEDS if feed is not YELLOW
    ] + [
        (YELLOW, archive.table("yellow_csv_lines").filter(is_csv_year)),
        (YELLOW, archive.table("yellow_early_trips").filter(~is_csv_year)),
        (YELLOW, archive.deliveries(YELLOW).filter(~is_csv_year)),
    ]
    deliveries_df = union_all(
        df.select(lit(feed.name).alias("dataset"), *DELIVERY_KEYS)
        for feed, df in landed_sources
    )
    expected_df = expected_files(spark, FEEDS, run_date, LAST_CSV_YEAR)
    return compute_availability(
        expected_df, deliveries_df, archive.table("feed_probes")
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each type of data quality issue per yellow delivery."""
    archive = Archive(spark, data_dir)
    return quality.count_quality_issues(archive.deliveries(), archive.zones())


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months late or early trip records arrived, per feed and delivery."""
    return quality.compute_delivery_lateness(Archive(spark, data_dir).all_trips())


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and blanks per feed, delivery and column, with the prior delivery's null rate."""
    archive = Archive(spark, data_dir)
    return archive.of_each_feed(
        lambda feed: quality.compute_column_profile(archive.deliveries(feed))
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate yellow trips and the deliveries that contain them."""
    trips_df = Archive(spark, data_dir).trips(YELLOW, "vendorid")
    return quality.find_duplicates(trips_df, "vendorid").withColumnsRenamed(
        YELLOW_TIME_COLUMNS
    )


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly counts that reissued yellow months would add, remove or change."""
    archive = Archive(spark, data_dir)
    return diff_hourly_counts(
        archive.trips(), normalize_trips(archive.reissues(), YELLOW, "revision")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two hours between consecutive yellow pickups."""
    return quality.detect_pickup_gaps(Archive(spark, data_dir).trips())
