"""Reports on routes and the zone-to-zone graph they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import routes
from curbline.operators.sketches import estimate_route_cardinality
from curbline.sources.archive import Archive


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 yellow routes by trip count."""
    archive = Archive(spark, data_dir)
    return routes.get_top_routes(archive.trips(), archive.zones())


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip count, mean distance and mean tip ratio per borough pair."""
    archive = Archive(spark, data_dir)
    return routes.compute_borough_totals(archive.trips(), archive.zones())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 90th percentile travel times per route and hour of day."""
    return routes.compute_travel_time_stats(Archive(spark, data_dir).trips())


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return routes.build_travel_time_matrix(Archive(spark, data_dir).trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly PageRank, using trips as edges."""
    return routes.compute_zone_pagerank(Archive(spark, data_dir).trips())


def zone_flow_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service regions as connected components, linking each zone to its top destination."""
    return routes.compute_flow_regions(Archive(spark, data_dir).trips())


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 1 in 500 of a feed's trips."""
    return routes.find_frequent_routes(Archive(spark, data_dir).all_trips())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and route-hour counts per feed, to size its analytical table."""
    return estimate_route_cardinality(Archive(spark, data_dir).all_trips())
