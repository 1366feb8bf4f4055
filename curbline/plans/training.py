"""Training jobs: fit a model on historical data, evaluate it and save it versioned by date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from curbline.frames import create_empty_df
from curbline.models.evaluation import (
    DEFAULT_GRID,
    History,
    TuningResult,
    cross_validate,
)
from curbline.models.features import (
    FEATURES,
    LABEL,
    has_features,
    drop_null_features,
    aggregate_weighted_rows,
    with_holdout,
)
from curbline.models.forest import (
    FittedModel,
    ForestSettings,
    NotEnoughData,
    fit_forest,
    rmse,
    weighted_mean,
)
from curbline.models.zone_demand import (
    ZONE_FOREST,
    ZoneDemandModel,
    compute_weekly_profile,
)
from curbline.months import Month
from curbline.operators.demand import count_by_weekday_and_hour
from curbline.operators.trips import DELIVERY_KEYS
from curbline.sources.model_store import ModelStore
from curbline.sources.raw import read_summary
from curbline.sources.scratch import materialize

log = logging.getLogger(__name__)


def _build_model_card(
    fitted: FittedModel, settings: ForestSettings, **metrics: float
) -> dict:
    train_stats = {"train_rows": fitted.train_rows, "train_mean": fitted.train_mean}
    return {"features": list(FEATURES), **asdict(settings), **train_stats, **metrics}


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run.

    ``tallied`` holds the rows with non-null features, aggregated by month and ``is_test``.
    """

    folder: str
    train_rows: int
    test_rows: int
    rows_left_out: int
    test_mae: float
    baseline_mae: float
    fitted: FittedModel = field(repr=False)
    tallied: DataFrame = field(repr=False)


def train(
    spark: SparkSession,
    analytical_root: str,
    artifacts_root: str,
    day: date,
    *,
    through: Month | None = None,
    name: str = "yellow",
    settings: ForestSettings = ForestSettings(),
    overwrite: bool = False,
) -> TrainingResult:
    """Fit and evaluate the demand model on an 80/20 train/test split of all history, then save it.

    The table may have been written by another tool, with numeric types that vary by month. Months
    after ``through`` are not read. Rows with a null feature are dropped and counted. Raises
    ``NotEnoughData`` without saving if either split is empty, and ``ModelExists`` if a model
    already exists for ``day`` and ``overwrite`` is false.
    """
    store = ModelStore(spark, artifacts_root, name)
    store.check_free(day, overwrite)
    history_df = read_summary(spark, analytical_root, through=through)
    summary_df = with_holdout(history_df, seed=settings.seed)
    weighted_df = materialize(
        aggregate_weighted_rows(summary_df, "year", "month", "is_test")
    )
    split_col = (
        when(~has_features(), "left_out")
        .when(col("is_test"), "test")
        .otherwise("train")
    )
    split_sizes = dict(weighted_df.groupBy(split_col).agg(F.sum("weight")).collect())
    for split_name, display_name in (("train", "training"), ("test", "hold-out")):
        if split_name not in split_sizes:
            raise NotEnoughData(
                f"the {display_name} set from {analytical_root} is empty"
            )

    valid_df = drop_null_features(weighted_df)
    fitted = fit_forest(valid_df.filter(~col("is_test")), settings)
    metrics = fitted.errors(valid_df.filter("is_test")).first()
    model_card = _build_model_card(fitted, settings, **metrics.asDict())
    model_dir = store.save(fitted.model, day, model_card, overwrite=overwrite)
    result = TrainingResult(
        folder=model_dir,
        train_rows=fitted.train_rows,
        test_rows=metrics.test_rows,
        rows_left_out=split_sizes.get("left_out", 0),
        test_mae=metrics.test_mae,
        baseline_mae=metrics.baseline_mae,
        fitted=fitted,
        tallied=valid_df,
    )
    log.info("%s", result)
    return result


def tune(
    spark: SparkSession,
    analytical_root: str,
    artifacts_root: str,
    day: date,
    *,
    name: str = "yellow",
    grid: Sequence[ForestSettings] = DEFAULT_GRID,
    overwrite: bool = False,
) -> TuningResult:
    """Tune forest hyperparameters by cross-validation and save the best model refit on all rows."""
    store = ModelStore(spark, artifacts_root, name)
    store.check_free(day, overwrite)
    cv_result = cross_validate(
        drop_null_features(read_summary(spark, analytical_root)), grid
    )
    metrics = {
        "cv_mae": cv_result.cv_mae[cv_result.best],
        "baseline_mae": cv_result.baseline_mae,
    }
    model_card = _build_model_card(cv_result.refitted, cv_result.best, **metrics)
    store.save(cv_result.refitted.model, day, model_card, overwrite=overwrite)
    log.info("chose %s: %s", cv_result.best, metrics)
    return cv_result


@dataclass(frozen=True)
class CandidateEvaluation:
    """A candidate model's metrics on the test month of a retraining run."""

    role: str
    day: date
    train_rows: int
    test_rows: int
    baseline_mae: float
    test_mae: float
    is_current: bool


def retrain(
    spark: SparkSession,
    analytical_root: str,
    artifacts_root: str,
    day: date,
    *,
    through: Month | None = None,
    name: str = "yellow",
    settings: ForestSettings = ForestSettings(),
    overwrite: bool = False,
) -> list[CandidateEvaluation]:
    """Train a challenger with the latest month held out, and promote it if it beats the incumbent.

    Promotion requires a strictly lower MAE on the held-out month; the first model is promoted
    automatically. Both models remain in the store. Months after ``through`` are ignored.
    """
    store = ModelStore(spark, artifacts_root, name)
    store.check_free(day, overwrite)
    history = History.of(
        drop_null_features(read_summary(spark, analytical_root, through=through))
    )
    if len(history.months) < 2:
        raise NotEnoughData(
            "retraining needs a month to train on and a later one to test on"
        )
    test_df = history.during(history.months[-1])

    candidates = {
        "challenger": (day, fit_forest(history.before(history.months[-1]), settings))
    }
    if (incumbent_day := store.current()) not in (None, day):
        model_card = store.card(incumbent_day)
        incumbent = FittedModel(
            store.load(incumbent_day),
            model_card["train_rows"],
            model_card["train_mean"],
        )
        candidates["incumbent"] = (incumbent_day, incumbent)
    metrics = {
        role: fitted.errors(test_df).first() for role, (_, fitted) in candidates.items()
    }

    challenger = candidates["challenger"][1]
    model_card = _build_model_card(
        challenger, settings, **metrics["challenger"].asDict()
    )
    store.save(challenger.model, day, model_card, overwrite=overwrite)
    if (
        "incumbent" not in metrics
        or metrics["challenger"].test_mae < metrics["incumbent"].test_mae
    ):
        store.promote(day)

    evaluations = [
        CandidateEvaluation(
            role=role,
            day=model_day,
            train_rows=fitted.train_rows,
            test_rows=metrics[role].test_rows,
            baseline_mae=metrics[role].baseline_mae,
            test_mae=metrics[role].test_mae,
            is_current=model_day == store.current(),
        )
        for role, (model_day, fitted) in candidates.items()
    ]
    log.info("%s", evaluations)
    return evaluations


def train_zone_model(
    trips_df: DataFrame,
    months: Sequence[Month],
    artifacts_root: str,
    day: date,
    *,
    name: str = "yellow_zones",
    settings: ForestSettings = ZONE_FOREST,
    overwrite: bool = False,
) -> DataFrame:
    """Fit, evaluate and save the zone model, holding out the last of ``months`` for testing.

    Returns the test month's ``hours``, ``mean_qty`` and ``prediction`` per zone, weekday and hour.
    If there is no training data, returns an empty DataFrame and saves nothing.
    """
    spark = trips_df.sparkSession
    store = ModelStore(spark, artifacts_root, name)
    store.check_free(day, overwrite)
    counts_df = materialize(count_by_weekday_and_hour(trips_df, *DELIVERY_KEYS))
    if len(months) < 2 or counts_df.isEmpty():
        columns = (
            "pulocationid bigint, dow int, hour int, hours bigint, mean_qty double"
        )
        return create_empty_df(spark, f"{columns}, prediction double")
    *train_months, test_month = sorted(months)
    train_df = materialize(compute_weekly_profile(counts_df, train_months))
    model = ZoneDemandModel.fit(train_df, settings)
    predictions_df = model.transform(compute_weekly_profile(counts_df, [test_month]))

    train_mean = lit(train_df.agg(weighted_mean(LABEL)).first()[0])
    metrics = predictions_df.agg(
        rmse().alias("test_rmse"), rmse(train_mean).alias("baseline_rmse")
    ).first()
    model_card = {**asdict(settings), "test_month": str(test_month), **metrics.asDict()}
    tables = {"zone_levels": model.zone_levels}
    store.save(model.forest, day, model_card, tables=tables, overwrite=overwrite)
    log.info("zone model: %s", model_card)
    return predictions_df.drop("total").withColumnsRenamed(
        {"weight": "hours", LABEL: "mean_qty"}
    )


def load_zone_model(
    spark: SparkSession, artifacts_root: str, day: date, name: str = "yellow_zones"
) -> ZoneDemandModel:
    """Load a model saved by :func:`train_zone_model`, including its zone encoding."""
    store = ModelStore(spark, artifacts_root, name)
    return ZoneDemandModel(store.table(day, "zone_levels"), store.load(day))
