"""Model of total hourly pickups per zone, across all destinations and including zero-trip hours."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbline.functions.clock import in_months
from curbline.models.evaluation import expand_weekly_slots
from curbline.models.features import FEATURES, LABEL
from curbline.models.forest import ForestSettings, fit_cells
from curbline.months import Month
from curbline.operators.demand import ZONE, count_weekday_occurrences
from curbline.operators.trips import DELIVERY_KEYS

ZONE_FOREST = ForestSettings(max_depth=9, num_trees=20)


def compute_weekly_profile(
    slot_counts: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Return mean demand per zone, weekday and hour over ``months``, including zero-trip hours.

    ``slot_counts`` is the output of :func:`~curbline.operators.demand.count_by_weekday_and_hour`
    grouped by delivery. ``weight`` is the number of times the weekday and hour occur in ``months``.
    It is derived from the calendar, so zero-trip hours need no input rows.
    """
    filtered_counts = slot_counts.filter(in_months(months, *DELIVERY_KEYS))
    totals = filtered_counts.groupBy(*FEATURES).agg(F.sum("qty").alias("total"))
    return (
        expand_weekly_slots(slot_counts.select(ZONE).distinct())
        .withColumn("weight", count_weekday_occurrences(months))
        .join(totals, [ZONE, "dow", "hour"], "left")
        .fillna(0, "total")
        .withColumn(LABEL, col("total") / col("weight"))
    )


@dataclass(frozen=True)
class ZoneDemandModel:
    """A random forest and a lookup table that target-encodes each zone as its mean hourly demand.

    Zone IDs are arbitrary. Target encoding gives zones an order that trees can split usefully.
    """

    zone_levels: DataFrame
    forest: PipelineModel

    @classmethod
    def fit(
        cls, profile: DataFrame, settings: ForestSettings = ZONE_FOREST
    ) -> ZoneDemandModel:
        """Fit the model on the output of :func:`compute_weekly_profile`."""
        zone_means = profile.groupBy(ZONE).agg(
            (F.sum("total") / F.sum("weight")).alias("zone_level")
        )
        assembler = VectorAssembler(
            inputCols=["zone_level", "hour", "dow"], outputCol="features"
        )
        regressor = settings.regressor().setFeatureSubsetStrategy("all").setMaxBins(128)
        return cls(
            zone_means,
            fit_cells(profile.join(zone_means, ZONE), assembler, regressor).model,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with a zone, hour and weekday. Unseen zones are encoded as 0."""
        encoded = df.join(self.zone_levels, ZONE, "left").fillna(0.0, "zone_level")
        return self.forest.transform(encoded).select(*df.columns, "prediction")
