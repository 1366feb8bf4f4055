"""Train, save and evaluate the trip duration model."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from curbline.functions.clock import in_months
from curbline.models.duration import DurationModel, median_duration, with_duration
from curbline.models.forest import NotEnoughData
from curbline.months import Month
from curbline.operators.trips import DELIVERY_KEYS, get_delivery_months
from curbline.sources.model_store import ModelStore
from curbline.sources.scratch import broadcast_if_small

log = logging.getLogger(__name__)

NAME = "yellow_durations"
_ROUTE_LEVELS_TABLE = "route_levels"


@dataclass(frozen=True)
class DurationTrainingResult:
    """Result of a training run. ``scored`` holds the test month's trips with their predictions."""

    folder: str
    test_month: Month
    baseline_seconds: int
    test_mae: float
    baseline_mae: float
    scored: DataFrame = field(repr=False)


def load_duration_model(
    spark: SparkSession, artifacts_root: str, day: date, name: str = NAME
) -> DurationModel:
    store = ModelStore(spark, artifacts_root, name)
    return DurationModel(
        broadcast_if_small(store.table(day, _ROUTE_LEVELS_TABLE)), store.load(day)
    )


def train_duration_model(
    trips: DataFrame,
    artifacts_root: str,
    day: date,
    *,
    name: str = NAME,
    overwrite: bool = False,
) -> DurationTrainingResult:
    """Fit on all but the latest month, save the model, and evaluate the saved model on that month.

    The baseline predicts the median training duration. Raises ``NotEnoughData`` if fewer than two
    months have trips with a duration.
    """
    spark = trips.sparkSession
    labeled_df = with_duration(trips)
    store = ModelStore(spark, artifacts_root, name)
    store.check_free(day, overwrite)
    months = get_delivery_months(labeled_df)
    if len(months) < 2:
        raise NotEnoughData(
            "a duration model needs a month to train on and a later one to test on"
        )
    is_test = in_months(months[-1:], *DELIVERY_KEYS)
    train_df = labeled_df.filter(~is_test)
    model = DurationModel.fit(train_df)
    baseline = median_duration(train_df)
    model_card = {"trained_through": str(months[-2]), "baseline_seconds": baseline}
    tables = {_ROUTE_LEVELS_TABLE: model.route_levels}
    model_path = store.save(
        model.forest, day, model_card, tables=tables, overwrite=overwrite
    )

    scored_df = load_duration_model(spark, artifacts_root, day, name).transform(
        labeled_df.filter(is_test)
    )
    predictions = (col("predicted_seconds"), lit(baseline))
    mae_df = scored_df.agg(
        *(avg(F.abs(pred - col("duration_seconds"))) for pred in predictions)
    )
    report = DurationTrainingResult(
        model_path, months[-1], baseline, *mae_df.first(), scored_df
    )
    log.info("%s", report)
    return report
