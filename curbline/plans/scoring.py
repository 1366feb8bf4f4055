"""Batch scoring with saved demand models."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from curbline.models.evaluation import expand_weekly_slots
from curbline.models.features import FEATURES, LABEL, has_features
from curbline.months import Month
from curbline.operators.summary import SUMMARY_KEYS
from curbline.plans.aggregation import MONTHS_PER_JOB, batch_months
from curbline.sources.counting import MonthCounter
from curbline.sources.model_store import ModelStore
from curbline.sources.raw import read_summary
from curbline.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = """
    year int, month int, day int, hour int, dow int, pulocationid bigint, dolocationid bigint,
    qty bigint, model_date date, prediction double
"""


@dataclass(frozen=True)
class ScoringReport:
    """The model used to score a month, if any, and row counts with and without a prediction."""

    month: Month
    model_date: date | None
    rows_scored: int
    rows_without_prediction: int


def predict_week(
    zones: DataFrame,
    artifacts_root: str,
    model_date: date | None = None,
    name: str = "yellow",
) -> DataFrame:
    """Return a ``prediction`` for every combination of given zone, day of week and hour.

    Uses the model saved for ``model_date``, defaulting to the current model.
    """
    store = ModelStore(zones.sparkSession, artifacts_root, name)
    grid = expand_weekly_slots(zones.select(col("locationid").alias("pulocationid")))
    return (
        store.load(model_date or store.require_current())
        .transform(grid)
        .drop("features")
    )


def get_predictions_table(spark: SparkSession, root: str) -> MonthlyTable:
    """Return the output table of :func:`score_months`."""
    return MonthlyTable(spark, root, PREDICTION_SCHEMA)


def score_months(
    spark: SparkSession,
    analytical_root: str,
    artifacts_root: str,
    predictions_root: str,
    months: Iterable[Month] | None = None,
    *,
    name: str = "yellow",
    months_per_job: int = MONTHS_PER_JOB,
) -> list[ScoringReport]:
    """Score the given analytical months (default: all) and write their rows with predictions.

    Scoring is point-in-time: each month uses the latest model dated on or before its first day.
    The table therefore reflects production performance and is unaffected by later models. Months
    before the first model and rows with a null feature get a null prediction.

    Only the given months are overwritten. No shuffle is required.
    """
    store = ModelStore(spark, artifacts_root, name)
    table = get_predictions_table(spark, predictions_root)
    months = (
        MonthlyTable(spark, analytical_root).all_months() if months is None else months
    )
    model_date_by_month = store.in_force(sorted(set(months)))
    reports = []
    for model_date, model_months in groupby(
        model_date_by_month, model_date_by_month.get
    ):
        model = store.load(model_date) if model_date else None
        for batch in batch_months(list(model_months), months_per_job):
            summary_df = read_summary(spark, analytical_root, batch).select(
                *SUMMARY_KEYS, LABEL
            )
            scored_df = _add_prediction(
                summary_df.withColumn("model_date", lit(model_date).cast("date")), model
            )
            counter = MonthCounter()
            row_counts = table.replace(
                counter.watch(scored_df, col("prediction").isNull()), batch
            )
            null_counts = counter.counts()
            for month in batch:
                reports.append(
                    ScoringReport(
                        month,
                        model_date,
                        row_counts[month] - null_counts[month],
                        null_counts[month],
                    )
                )
                log.info("%s", reports[-1])
    return reports


def _add_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``prediction`` column, which is null if there is no model or any feature is null.

    The model rejects null features, so they are zero-filled and those predictions are discarded.
    """
    if model is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    filled_features = (coalesce(name, lit(0)).alias(name) for name in FEATURES)
    input_df = df.select(
        struct("*").alias("row"), has_features().alias("usable"), *filled_features
    )
    prediction = when(col("usable"), col("prediction")).alias("prediction")
    return model.transform(input_df).select("row.*", prediction)
