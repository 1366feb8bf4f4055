"""Route analytics. A route is an ordered pair of a pickup zone and a drop-off zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hour,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from curbline.operators import graphs
from curbline.operators.quantiles import (
    compute_low_cardinality_percentiles,
    build_histogram,
)
from curbline.operators.summary import build_final_aggregates, build_partial_aggregates
from curbline.operators.trips import (
    ROUTE_KEYS,
    filter_served_trips,
    to_raw_partition_columns,
    filter_valid_durations,
    filter_routed_trips,
    filter_in_month_trips,
)
from curbline.operators.zones import join_zone_lookup
from curbline.sources.scratch import materialize

_MONTH_KEYS = ("year", "month")


def count_trips_by_route(trips: DataFrame, *by: str) -> DataFrame:
    """Count served trips per route and any ``by`` columns (``year``, ``month`` or both)."""
    served_trips = to_raw_partition_columns(
        filter_routed_trips(filter_served_trips(trips))
    )
    return served_trips.groupBy(*by, *ROUTE_KEYS).agg(count("*").alias("qty"))


def get_top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` routes, with zone names and their share of the month's trips.

    The monthly total is joined rather than computed over the ranking window. With only the rank
    in the window, Spark limits each task's routes to ``top_n`` before the shuffle.
    """
    counts = count_trips_by_route(trips, *_MONTH_KEYS)
    totals = counts.groupBy(*_MONTH_KEYS).agg(F.sum("qty").alias("month_qty"))
    rank_window = Window.partitionBy(*_MONTH_KEYS).orderBy(desc("qty"), *ROUTE_KEYS)
    top_routes = (
        counts.withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .join(totals, list(_MONTH_KEYS))
    )
    enriched = join_zone_lookup(
        top_routes, zones, "pulocationid", origin_name="zone_name"
    )
    enriched = join_zone_lookup(
        enriched, zones, "dolocationid", destination_name="zone_name"
    )
    share = (col("qty") / col("month_qty")).alias("share")
    return enriched.select(
        *_MONTH_KEYS,
        "route_rank",
        *ROUTE_KEYS,
        "origin_name",
        "destination_name",
        "qty",
        share,
    )


def compute_borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly metrics per borough pair. Unknown zones are grouped under a null borough.

    Boroughs are looked up once per month and route, not once per trip.
    """
    measures = ("trip_distance", "tip_perc")
    routes = (
        to_raw_partition_columns(filter_in_month_trips(trips))
        .groupBy(*_MONTH_KEYS, *ROUTE_KEYS)
        .agg(*build_partial_aggregates(measures))
    )
    routes = join_zone_lookup(routes, zones, "pulocationid", origin_borough="borough")
    routes = join_zone_lookup(
        routes, zones, "dolocationid", destination_borough="borough"
    )
    boroughs = routes.groupBy(*_MONTH_KEYS, "origin_borough", "destination_borough")
    return boroughs.agg(*build_final_aggregates(measures))


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of their feed's trips.

    Per-route counts merge before the shuffle just as a heavy-hitter sketch would, and the number
    of zones bounds their cardinality. No sketch is needed, so the estimates are exact.
    """
    counts = materialize(
        filter_routed_trips(trips)
        .groupBy("dataset", *ROUTE_KEYS)
        .agg(count("*").alias("estimated_trips"))
    )
    totals = counts.groupBy("dataset").agg(
        F.sum("estimated_trips").alias("total_trips")
    )
    share = col("estimated_trips") / col("total_trips")
    return counts.join(totals, "dataset").filter(share >= min_share)


def compute_travel_time_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile duration per route and hour of the day.

    Durations are whole seconds up to six hours, so a group's histogram has at most 21,600 rows.
    """
    keys = [*ROUTE_KEYS, "hour"]
    histogram = build_histogram(
        filter_valid_durations(trips).withColumn("hour", hour("pickup_time")),
        keys,
        "seconds",
    )
    mean = (F.sum(col("seconds") * col("copies")) / F.sum("copies")).alias(
        "mean_seconds"
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    return compute_low_cardinality_percentiles(
        histogram, keys, "seconds", percentiles, mean
    ).select(*keys, col("group_size").alias("trips"), "mean_seconds", *percentiles)


def build_travel_time_matrix(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all connected zones over observed routes.

    Each route with at least ``min_trips`` trips is an edge weighted by its median duration.
    """
    interzone_trips = filter_valid_durations(trips).filter(
        col("pulocationid") != col("dolocationid")
    )
    histogram = build_histogram(interzone_trips, ROUTE_KEYS, "seconds")
    edges = materialize(
        compute_low_cardinality_percentiles(
            histogram, ROUTE_KEYS, "seconds", {"cost": 50}
        )
        .filter(col("group_size") >= min_trips)
        .select(
            col("pulocationid").alias("src"), col("dolocationid").alias("dst"), "cost"
        )
    )
    direct_routes = edges.withColumnRenamed("cost", "direct_seconds")
    return (
        graphs.find_shortest_paths(edges)
        .join(direct_routes, ["src", "dst"], "left")
        .toDF(*ROUTE_KEYS, "best_seconds", "legs", "direct_seconds")
    )


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly PageRank on the route graph, weighted by trip count."""
    edges = count_trips_by_route(trips, *_MONTH_KEYS).toDF(
        *_MONTH_KEYS, "src", "dst", "weight"
    )
    return graphs.compute_pagerank(edges, by=_MONTH_KEYS).toDF(
        *_MONTH_KEYS, "locationid", "departures", "arrivals", "score"
    )


def compute_flow_regions(trips: DataFrame) -> DataFrame:
    """Find service regions as connected components, linking each zone to its top destination."""
    origin, destination = map(col, ROUTE_KEYS)
    destination_sort_key = when(origin != destination, struct(-col("qty"), destination))
    endpoints = array(
        struct(origin.alias("node"), destination_sort_key.alias("choice")),
        struct(destination.alias("node"), lit(None).alias("choice")),
    )
    successors = (
        count_trips_by_route(trips)
        .select(inline(endpoints))
        .groupBy("node")
        .agg(F.min("choice")["dolocationid"].alias("successor"))
    )
    return graphs.find_connected_components(successors).toDF(
        "locationid", "main_destination", "region_id", "region_zones"
    )
