"""Reports on demand per pickup zone and on fleet activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.months import Month
from curbline.operators import demand, fleet
from curbline.operators.trips import get_delivery_months
from curbline.sources.archive import Archive


def trips_and_months(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Month]]:
    """Return the archive's yellow trips and their delivery months."""
    trips_df = Archive(spark, data_dir).trips()
    return trips_df, get_delivery_months(trips_df)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per zone and hour in the delivered months, zero-filling hours with no trips."""
    return demand.compute_hourly_demand(*trips_and_months(spark, data_dir))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip counts per zone, weekday and hour, and flag each zone's peak."""
    return demand.compute_weekly_profile(*trips_and_months(spark, data_dir))


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly rank and month-over-month growth in daily demand."""
    return demand.compute_monthly_growth(*trips_and_months(spark, data_dir))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per zone, with a trailing seven-day mean and a seven-day lag."""
    return demand.add_weekly_trend(
        demand.compute_daily_demand(*trips_and_months(spark, data_dir))
    )


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with an anomalous surge or drop in a zone's demand."""
    return demand.detect_daily_anomalies(
        demand.compute_daily_demand(*trips_and_months(spark, data_dir))
    )


def feed_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of trips per pickup zone for each of the four feeds."""
    return demand.compute_dataset_shares(Archive(spark, data_dir).all_trips())


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent yellow trips in each hour."""
    return fleet.compute_peak_concurrency(Archive(spark, data_dir).trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total for each day."""
    return fleet.compute_net_flow(Archive(spark, data_dir).trips())
