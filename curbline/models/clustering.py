"""Cluster zones by their normalized demand profile, independent of trip volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    dayofweek,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from curbline.concurrency import run_concurrently
from curbline.models.features import SEED
from curbline.operators.demand import ZONE
from curbline.operators.trips import filter_served_trips
from curbline.sources.scratch import materialize

_NUM_SLOTS = 48
_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 5


def build_demand_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's ``qty`` and its distribution over 24 weekday, then 24 weekend hours."""
    is_weekend = dayofweek("pickup_time").isin(1, 7).cast("int")
    slot = (is_weekend * 24 + hour("pickup_time")).alias("slot")
    counts = filter_served_trips(trips).groupBy(ZONE, slot).count()
    per_zone = counts.groupBy(ZONE).agg(
        F.sum("count").alias("qty"),
        map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
    )
    shares = transform(
        sequence(lit(0), lit(_NUM_SLOTS - 1)),
        lambda slot_id: coalesce(try_element_at("by_slot", slot_id), lit(0))
        / col("qty"),
    )
    return per_zone.select(ZONE, "qty", shares.alias("profile"))


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Return the lowest-cost model among k-means runs that converged with no empty clusters."""

    def fit_with_seed(seed: int) -> tuple[float, KMeansModel | None]:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=_MAX_ITERATIONS, tol=1e-12
        )
        model = kmeans.fit(points)
        summary = model.summary
        all_nonempty = sum(size > 0 for size in summary.clusterSizes) == num_clusters
        converged = summary.numIter < _MAX_ITERATIONS
        return summary.trainingCost, model if all_nonempty and converged else None

    for attempt in range(_MAX_ATTEMPTS):
        seeds = range(
            SEED + attempt * num_restarts, SEED + (attempt + 1) * num_restarts
        )
        runs = run_concurrently(
            points.sparkSession, fit_with_seed, seeds, at_once=num_restarts
        )
        if valid_runs := [(cost, model) for cost, model in runs if model is not None]:
            return min(valid_runs, key=lambda run: run[0])[1]
    raise RuntimeError(f"k-means found no {num_clusters} non-empty clusters")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Assign each zone a ``cluster`` and compute its ``distance`` from the cluster centroid.

    ``num_clusters`` is capped at the number of distinct profiles.
    """
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    num_clusters = min(num_clusters, points.select("profile").distinct().count())
    if num_clusters < 2:
        return points.select(
            ZONE, "qty", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    model = _fit_best_kmeans(points, num_clusters, num_restarts)
    centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
    squared_diffs = zip_with(
        "profile", centroids[col("prediction")], lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(points).select(
        ZONE, "qty", col("prediction").alias("cluster"), distance.alias("distance")
    )
