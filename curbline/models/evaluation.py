"""Demand model evaluation: baselines, backtests, tuning, explanations and drift.

Each function takes the output of :func:`~curbline.models.features.drop_null_features` and
aggregates it in a single scan, then reuses the aggregate for every model it fits or scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from curbline.concurrency import run_concurrently
from curbline.frames import create_empty_df, create_small_df
from curbline.functions.clock import (
    in_months,
    explode_hours,
    explode_weekdays,
    month_number,
)
from curbline.models.features import FEATURES, LABEL, aggregate_weighted_rows, with_fold
from curbline.models.forest import (
    FittedModel,
    ForestSettings,
    NotEnoughData,
    aggregate_cells,
    fit_forest,
    get_feature_importances,
    mae,
    rmse,
    row_count,
    weighted_mean,
)
from curbline.months import Month
from curbline.sources.scratch import materialize, make_scratch_path
from curbline.sources.tables import MONTH_KEYS, MonthlyTable, rebalance_by_month

DEFAULT_GRID = tuple(
    ForestSettings(depth, trees) for depth in (3, 5, 8) for trees in (20, 40)
)


def get_distinct_months(df: DataFrame) -> list[Month]:
    return sorted(
        Month(*month) for month in df.select(*MONTH_KEYS).distinct().collect()
    )


@dataclass(frozen=True)
class History:
    """Weighted rows aggregated by month, and the non-empty months in chronological order.

    Backed by a month-partitioned scratch table, so testing on one month reads only that partition.
    """

    tallied: DataFrame
    months: list[Month]

    @classmethod
    def of(cls, df: DataFrame) -> History:
        spark = df.sparkSession
        weighted_df = aggregate_weighted_rows(df, *MONTH_KEYS)
        table = MonthlyTable(
            spark, make_scratch_path(spark, "history"), weighted_df.schema
        )
        months = list(table.overwrite(rebalance_by_month(weighted_df)))
        return cls(table.read(months), months)

    def is_before(self, month: Month) -> Column:
        return in_months(earlier for earlier in self.months if earlier < month)

    def before(self, month: Month) -> DataFrame:
        return self.tallied.filter(self.is_before(month))

    def during(self, month: Month) -> DataFrame:
        return self.tallied.filter(in_months([month]))


def _explode_features(features: Sequence[str]) -> Column:
    """Return a generator that unpivots features into ``feature`` and ``feature_value`` columns."""
    pairs = (
        struct(
            lit(name).alias("feature"), col(name).cast("bigint").alias("feature_value")
        )
        for name in features
    )
    return inline(array(*pairs))


def evaluate_baselines(df: DataFrame) -> DataFrame:
    """Evaluate the overall, per-zone and per-cell historical means on the latest month.

    A baseline with no matching history falls back to the next coarser one.
    """
    history = History.of(df)
    if len(history.months) < 2:
        schema = "baseline string, test_rows bigint, fallback_rows bigint, mae double, rmse double"
        return create_empty_df(df.sparkSession, schema)
    train_df = history.before(history.months[-1])
    test_df = history.during(history.months[-1])
    overall_mean = lit(train_df.agg(weighted_mean(LABEL)).first()[0])
    by_zone = train_df.groupBy("pulocationid").agg(
        weighted_mean(LABEL).alias("zone_mean")
    )
    by_cell = train_df.groupBy(*FEATURES).agg(weighted_mean(LABEL).alias("cell_mean"))
    zone_mean = col("zone_mean")
    cell_mean = col("cell_mean")
    fallback_chains = {
        "overall": [overall_mean],
        "zone": [zone_mean, overall_mean],
        "zone_hour_dow": [cell_mean, zone_mean, overall_mean],
    }
    predictions = (
        struct(
            lit(name).alias("baseline"),
            coalesce(*means).alias("prediction"),
            means[0].isNull().alias("fell_back"),
        )
        for name, means in fallback_chains.items()
    )
    return (
        test_df.join(by_zone, "pulocationid", "left")
        .join(by_cell, list(FEATURES), "left")
        .select(LABEL, "weight", inline(array(*predictions)))
        .groupBy("baseline")
        .agg(
            row_count().alias("test_rows"),
            F.sum(when(col("fell_back"), col("weight")).otherwise(0)).alias(
                "fallback_rows"
            ),
            mae().alias("mae"),
            rmse().alias("rmse"),
        )
    )


def backtest(df: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Backtest each month after the first, training on an expanding window of earlier months."""
    history = History.of(df)
    monthly_cells = materialize(aggregate_cells(history.tallied, *MONTH_KEYS, "part"))

    def evaluate_month(month: Month) -> tuple:
        fitted = fit_forest(monthly_cells.filter(history.is_before(month)), settings)
        metrics = fitted.errors(history.during(month)).first()
        return (month.year, month.month, fitted.train_rows, *metrics)

    return create_small_df(
        df.sparkSession,
        run_concurrently(
            df.sparkSession, evaluate_month, history.months[1:], at_once=6
        ),
        """year int, month int, train_rows bigint, test_rows bigint, baseline_mae double,
           test_mae double, test_rmse double""",
    )


@dataclass(frozen=True)
class TuningResult:
    """The cross-validated MAE of each setting, and the best model refitted on all rows."""

    cv_mae: dict[ForestSettings, float]
    baseline_mae: float
    best: ForestSettings
    refitted: FittedModel = field(repr=False)


def cross_validate(
    df: DataFrame, grid: Sequence[ForestSettings] = DEFAULT_GRID, num_folds: int = 3
) -> TuningResult:
    """Cross-validate every setting on the same folds, breaking ties by smallest forest."""
    weighted_df = materialize(aggregate_weighted_rows(with_fold(df, num_folds), "fold"))
    fold_cells = materialize(aggregate_cells(weighted_df, "fold", "part"))
    if fold_cells.select("fold").distinct().count() < num_folds:
        raise NotEnoughData(f"there are too few rows to fill {num_folds} folds")

    def run_trial(trial: tuple[ForestSettings, int]):
        settings, fold = trial
        fitted = fit_forest(fold_cells.filter(col("fold") != fold), settings)
        return fitted.errors(weighted_df.filter(col("fold") == fold)).first()

    trials = list(product(grid, range(num_folds)))
    metrics = dict(
        zip(trials, run_concurrently(df.sparkSession, run_trial, trials, at_once=6))
    )
    cv_mae = {
        s: fmean(metrics[s, fold].test_mae for fold in range(num_folds)) for s in grid
    }
    baseline_mae = fmean(
        metrics[grid[0], fold].baseline_mae for fold in range(num_folds)
    )
    best = min(grid, key=lambda s: (cv_mae[s], s.max_depth, s.num_trees))
    return TuningResult(cv_mae, baseline_mae, best, fit_forest(fold_cells, best))


def explain(model: PipelineModel, weighted_df: DataFrame) -> DataFrame:
    """Return the mean label, mean prediction and MAE per feature value, with feature importance."""
    importances = create_map(
        *(lit(item) for pair in get_feature_importances(model).items() for item in pair)
    )
    return (
        model.transform(weighted_df)
        .select(LABEL, "weight", "prediction", _explode_features(FEATURES))
        .groupBy("feature", "feature_value")
        .agg(
            row_count().alias("row_count"),
            weighted_mean(LABEL).alias("mean_qty"),
            weighted_mean("prediction").alias("mean_prediction"),
            mae().alias("mae"),
        )
        .withColumn("importance", importances[col("feature")])
    )


def expand_weekly_slots(zones: DataFrame) -> DataFrame:
    """Expand each row of ``zones`` into one row per ``dow`` and ``hour`` of the week."""
    return zones.withColumn("dow", explode_weekdays()).withColumn(
        "hour", explode_hours()
    )


def build_feature_grid(zones: DataFrame, weighted_df: DataFrame) -> DataFrame:
    """Return every zone, day-of-week and hour combination, left-joined to observed statistics."""
    grid = expand_weekly_slots(zones.select(col("locationid").alias("pulocationid")))
    return grid.join(aggregate_cells(weighted_df), list(FEATURES), "left").select(
        *grid.columns,
        coalesce("weight", lit(0)).alias("observed_rows"),
        col(LABEL).alias("observed_mean"),
    )


def compute_feature_drift(df: DataFrame) -> DataFrame:
    """Compare each month's feature and label distributions with all earlier months combined.

    ``drift`` is the total variation distance. Both distributions sum to 1, so it equals the sum
    of the positive frequency differences, and values absent from the month need no row.
    """
    group_keys = ("year", "month", "feature")
    counts = materialize(
        df.select("year", "month", _explode_features([*FEATURES, LABEL]))
        .groupBy(*group_keys, "feature_value")
        .agg(count("*").alias("now"))
    )

    def sum_prior_months(count_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            month_number("year", "month")
        )
        return F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals = (
        counts.groupBy(*group_keys)
        .agg(F.sum("now").alias("month_rows"))
        .withColumn("history_rows", sum_prior_months("month_rows", "feature"))
        .filter(col("history_rows").isNotNull())
    )
    prior_count = coalesce("before", lit(0))
    frequency_diff = col("now") / col("month_rows") - prior_count / col("history_rows")
    return (
        counts.withColumn("before", sum_prior_months("now", "feature", "feature_value"))
        .join(totals, list(group_keys))
        .groupBy(*group_keys, "month_rows", "history_rows")
        .agg(
            count_if(prior_count == 0).alias("new_values"),
            least(F.sum(greatest(frequency_diff, lit(0.0))), lit(1.0)).alias("drift"),
        )
    )
