"""Predict trip duration from pickup time, zones and distance.

The label is the log duration, so errors are relative and predictions are positive. Each feature is
quantized into a small number of bins, and trips with identical binned features are aggregated into
one weighted cell. This bounds the size of the training set regardless of the number of trips.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log, when

from curbline.functions.clock import calendar_parts, seconds_between
from curbline.models.features import LABEL
from curbline.models.forest import ForestSettings, fit_cells
from curbline.operators.quantiles import (
    compute_low_cardinality_percentiles,
    build_histogram,
)
from curbline.operators.trips import MAX_TRIP_SECONDS, ROUTE_KEYS, filter_in_month_trips
from curbline.sources.scratch import broadcast_if_small

DURATION_FOREST = ForestSettings(max_depth=9, num_trees=10)

_FEATURE_COLUMNS = ["distance_level", "route_level", "hour", "dow"]
# Sentinel below every valid distance or route level.
_MISSING_VALUE = -9.0
_VALID_MILES_RANGE = (0.01, 200)
# With fewer trips, a route's target encoding would leak the label.
_MIN_ROUTE_TRIPS = 5


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, keeping trips in their delivery month with a plausible duration."""
    seconds = seconds_between(col("pickup_time"), col("dropoff_time"))
    durations_df = filter_in_month_trips(trips).withColumn("duration_seconds", seconds)
    return durations_df.filter(col("duration_seconds").between(1, MAX_TRIP_SECONDS))


def median_duration(durations_df: DataFrame) -> int:
    """Return the exact lower median duration, using a histogram with one-second bins."""
    counts = build_histogram(durations_df, [], "duration_seconds")
    return (
        compute_low_cardinality_percentiles(
            counts, [], "duration_seconds", {"median": 50}
        )
        .first()
        .median
    )


def _quantize(value: Column) -> Column:
    return F.round(value, 1)


@dataclass(frozen=True)
class DurationModel:
    """A random forest and a lookup that target-encodes frequent routes by mean log duration."""

    route_levels: DataFrame
    forest: PipelineModel

    @classmethod
    def fit(
        cls, durations_df: DataFrame, settings: ForestSettings = DURATION_FOREST
    ) -> DurationModel:
        """Fit on the output of :func:`with_duration`."""
        mean_log_duration = avg(log("duration_seconds"))
        routes = durations_df.groupBy(*ROUTE_KEYS).agg(
            count("*").alias("n"), _quantize(mean_log_duration).alias("route_level")
        )
        route_levels = broadcast_if_small(
            routes.filter(col("n") >= _MIN_ROUTE_TRIPS).drop("n")
        )
        cells = (
            _encode_features(durations_df, route_levels)
            .groupBy(*_FEATURE_COLUMNS)
            .agg(count("*").alias("weight"), F.round(mean_log_duration, 6).alias(LABEL))
        )
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        regressor = settings.regressor().setFeatureSubsetStrategy("all").setMaxBins(64)
        return cls(route_levels, fit_cells(cells, assembler, regressor).model)

    def transform(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, treating null, unseen and out-of-range inputs as missing."""
        scored = self.forest.transform(_encode_features(trips, self.route_levels))
        return scored.select(
            *trips.columns, exp("prediction").alias("predicted_seconds")
        )


def _encode_features(trips: DataFrame, route_levels: DataFrame) -> DataFrame:
    miles = col("trip_distance")
    time_parts = calendar_parts(col("pickup_time"))
    features = {
        "distance_level": when(
            miles.between(*_VALID_MILES_RANGE), _quantize(log(miles))
        ),
        "route_level": col("route_level"),
        "hour": time_parts["hour"],
        "dow": time_parts["dow"],
    }
    return trips.join(route_levels, list(ROUTE_KEYS), "left").withColumns(
        {name: coalesce(expr, lit(_MISSING_VALUE)) for name, expr in features.items()}
    )
