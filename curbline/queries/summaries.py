"""Hourly origin-destination metrics, computed directly from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.feeds import FHVHV, YELLOW
from curbline.operators.for_hire import FOR_HIRE_COLUMNS, compute_wait_and_pay_metrics
from curbline.operators.sketches import estimate_measure_quantiles
from curbline.operators.summary import summarize, compute_zone_rollup
from curbline.operators.tips import compute_tip_breakdown
from curbline.operators.trips import normalize_trips, filter_in_month_trips
from curbline.operators.revenue import compute_daily_revenue
from curbline.sources.archive import Archive


def hourly_od_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean passengers, distance and tip ratio per hour and route.

    Out-of-month trips are included.
    """
    return summarize(Archive(spark, data_dir).trips())


def aggregate_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for the early yellow files, whose string timestamps may be invalid."""
    return summarize(
        normalize_trips(Archive(spark, data_dir).table("yellow_early_trips"))
    )


def hourly_od_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for each of the four feeds, excluding out-of-month trips."""
    return summarize(
        filter_in_month_trips(Archive(spark, data_dir).all_trips()), by=["dataset"]
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each pickup zone's metrics by day, month, year and overall."""
    return compute_zone_rollup(Archive(spark, data_dir).trips())


def tip_ratio_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip ratios by payment type and hour, including metrics robust to very small fares."""
    return compute_tip_breakdown(Archive(spark, data_dir).trips(YELLOW, "payment_type"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of distance and tip ratio per month and zone."""
    return estimate_measure_quantiles(Archive(spark, data_dir).trips())


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated yellow charges, refunds and net revenue per day and pickup zone."""
    return compute_daily_revenue(Archive(spark, data_dir).deliveries())


def for_hire_wait_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider wait times and driver pay per month, for-hire company and pickup zone."""
    return compute_wait_and_pay_metrics(
        Archive(spark, data_dir).trips(FHVHV, *FOR_HIRE_COLUMNS)
    )
