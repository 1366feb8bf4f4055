"""The demand model: a random forest that predicts ``qty`` from pickup zone, hour and day of week.

Functions here take the output of :func:`~curbline.models.features.aggregate_weighted_rows`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from curbline.models.features import FEATURES, LABEL, SEED, build_assembler
from curbline.sources.scratch import materialize

_CELLS_PER_TASK = 100_000
_MIN_TASKS = 4

# A bootstrap sample can be empty, so pad the data with near-zero-weight copies of one row to give
# every tree a sample. The weight is a power of two, so sums of integer labels stay exact.
_STAND_INS, _STAND_IN_WEIGHT = 32, 2**-20


class NotEnoughData(ValueError):
    """Raised when there are no rows to train or test on."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All others use MLlib's defaults."""

    max_depth: int = 5
    num_trees: int = 20
    seed: int = SEED

    def regressor(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            labelCol=LABEL,
            weightCol="weight",
            maxDepth=self.max_depth,
            numTrees=self.num_trees,
            seed=self.seed,
        )


def weighted_mean(value: Column | str) -> Column:
    """Aggregate: the mean of ``value``, weighted by the ``weight`` column."""
    value = col(value) if isinstance(value, str) else value
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def row_count() -> Column:
    """Aggregate: the original row count, computed as the sum of ``weight``."""
    return coalesce(F.sum("weight"), lit(0))


def mae(prediction: Column | None = None) -> Column:
    """Aggregate: the mean absolute error of ``prediction`` (default: the column of that name)."""
    return weighted_mean(F.abs(_residual(prediction)))


def rmse(prediction: Column | None = None) -> Column:
    """Aggregate: the root mean squared error, floored at :func:`mae` to guard against rounding."""
    error = _residual(prediction)
    return greatest(sqrt(weighted_mean(error * error)), mae(prediction))


def _residual(prediction: Column | None) -> Column:
    return col(LABEL) - (col("prediction") if prediction is None else prediction)


def aggregate_cells(weighted_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row (a cell) per combination of features and ``group_cols``, with its mean label.

    The output can be re-aggregated to a coarser grain without rounding errors.
    """
    cells = weighted_df.groupBy(*group_cols, *FEATURES).agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
    return cells.withColumn(LABEL, col("total") / col("weight"))


@dataclass(frozen=True)
class FittedModel:
    """A fitted model, with the training row count and mean label needed to evaluate it."""

    model: PipelineModel
    train_rows: int
    train_mean: float

    def errors(self, weighted_df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute the model's MAE and RMSE, and the baseline MAE of predicting the training mean."""
        return (
            self.model.transform(weighted_df)
            .groupBy(*group_cols)
            .agg(
                row_count().alias("test_rows"),
                mae(lit(self.train_mean)).alias("baseline_mae"),
                mae().alias("test_mae"),
                rmse().alias("test_rmse"),
            )
        )


def fit_cells(
    cells: DataFrame, assembler: VectorAssembler, regressor: RandomForestRegressor
) -> FittedModel:
    """Fit on weighted rows, partitioned and sorted so the same data and seed give the same forest.

    Each tree's bootstrap samples entire rows, regardless of their weight or the dataset size.
    """
    cells = materialize(cells)
    num_cells, total_weight, mean_label = cells.agg(
        count("*"), row_count(), weighted_mean(LABEL)
    ).first()
    if num_cells == 0:
        raise NotEnoughData("the training set is empty")
    feature_cols = assembler.getInputCols()
    num_partitions = max(_MIN_TASKS, num_cells // _CELLS_PER_TASK)
    sort_cols = [*feature_cols, LABEL, "weight"]
    padding_weights = explode(array_repeat(lit(_STAND_IN_WEIGHT), _STAND_INS))
    padded_df = cells.unionByName(
        cells.orderBy(*sort_cols).limit(1).withColumn("weight", padding_weights)
    )
    train_df = padded_df.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*sort_cols)
    model = Pipeline(stages=[assembler, regressor]).fit(train_df)
    return FittedModel(model, total_weight, mean_label)


def fit_forest(
    weighted_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> FittedModel:
    """Fit the demand model on weighted rows, or on cells aggregated from them by ``part``.

    No split can separate rows with identical features, and split gain depends only on their count
    and mean label. The forest is therefore trained on the output of :func:`aggregate_cells`, with
    at most 168 cells per zone regardless of history length. The bootstrap samples cell buckets,
    each with its own count and mean label; see :data:`~curbline.models.features.PARTS_PER_CELL`.
    """
    return fit_cells(
        aggregate_cells(weighted_df, "part"), build_assembler(), settings.regressor()
    )


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the variance reduction; all 0 if the forest has no splits."""
    assembler, forest = model.stages
    return dict(
        zip(assembler.getInputCols(), forest.featureImportances.toArray().tolist())
    )
