"""Trip-level queries that return one output row per input row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.feeds import FEEDS, YELLOW
from curbline.frames import union_all
from curbline.functions.clock import in_months
from curbline.months import month_due
from curbline.operators.trips import (
    DELIVERY_KEYS,
    to_delivery_columns,
    normalize_trips,
    add_derived_columns,
)
from curbline.plans.curation import publish_unified, screen_trips
from curbline.queries import RUN_DATE
from curbline.sources.archive import Archive
from curbline.sources.scratch import make_scratch_path

YELLOW_TIME_COLUMNS = {"pickup_time": YELLOW.pickup, "dropoff_time": YELLOW.dropoff}

_CORE_COLUMNS = (*YELLOW.trip_columns, *DELIVERY_KEYS)
_CALENDAR_COLUMNS = ("year", "month", "day", "hour", "dow")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup calendar columns and the tip ratio to every yellow trip."""
    enriched = add_derived_columns(Archive(spark, data_dir).trips())
    return enriched.withColumnsRenamed(YELLOW_TIME_COLUMNS).select(
        *_CORE_COLUMNS, *_CALENDAR_COLUMNS, "tip_perc"
    )


def parse_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup string in the early yellow files with its parsed timestamp, if valid."""
    early_trips = Archive(spark, data_dir).table("yellow_early_trips")
    trips = normalize_trips(
        early_trips, YELLOW, col(YELLOW.pickup).alias("pickup_text")
    )
    return trips.select("pickup_text", "pickup_time", *DELIVERY_KEYS)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar columns of every pickup in all four feeds."""
    return add_derived_columns(Archive(spark, data_dir).all_trips()).select(
        "dataset", "pickup_time", *_CALENDAR_COLUMNS
    )


def tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tip-to-fare ratio for every trip in the feeds that report both amounts."""
    archive = Archive(spark, data_dir)
    return union_all(
        add_derived_columns(archive.trips(feed)).select(
            lit(feed.name).alias("dataset"), "fare_amount", "tip_amount", "tip_perc"
        )
        for feed in FEEDS
        if "tip_amount" in feed.measures
    )


def lagged_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the yellow delivery that is due for processing on ``run_date``."""
    return (
        Archive(spark, data_dir)
        .deliveries()
        .filter(in_months([month_due(run_date)], *DELIVERY_KEYS))
    )


def unify_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four feeds to one table with a common schema and read it back."""
    archive = Archive(spark, data_dir)
    deliveries = {feed.name: archive.deliveries(feed) for feed in FEEDS}
    return publish_unified(deliveries, make_scratch_path(spark, "unified"))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split yellow trips into accepted and quarantine tables and return their union.

    Accepted trips have a null ``reason``.
    """
    archive = Archive(spark, data_dir)
    tables = screen_trips(
        archive.deliveries(), archive.zones(), make_scratch_path(spark, "screened")
    )
    all_trips = union_all([tables.accepted.read(), tables.quarantined.read()])
    return to_delivery_columns(all_trips).select(*_CORE_COLUMNS, "reason")
