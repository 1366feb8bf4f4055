"""Reports that train and evaluate the demand models on the archive's yellow trips."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.frames import create_empty_df, create_small_df
from curbline.models import evaluation, forest
from curbline.models.clustering import cluster_profiles, build_demand_profiles
from curbline.models.features import (
    FEATURES,
    LABEL,
    build_assembler,
    drop_null_features,
    aggregate_weighted_rows,
    with_holdout,
)
from curbline.models.forecast import forecast_month
from curbline.operators.demand import compute_daily_demand
from curbline.operators.editions import compute_hourly_counts
from curbline.operators.summary import SUMMARY_KEYS
from curbline.plans import durations, training
from curbline.queries import RUN_DATE
from curbline.queries.demand import trips_and_months
from curbline.queries.tables import summarized
from curbline.sources.archive import Archive
from curbline.sources.model_store import ModelStore
from curbline.sources.scratch import materialize, make_scratch_path


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_features(compute_hourly_counts(Archive(spark, data_dir).trips()))


def _build_train_test_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return weighted aggregates of the training and holdout sets."""
    weighted_df = materialize(
        aggregate_weighted_rows(
            with_holdout(_load_model_rows(spark, data_dir)), "is_test"
        )
    )
    return weighted_df.filter(~col("is_test")), weighted_df.filter("is_test")


def _assemble_feature_array(rows: DataFrame) -> DataFrame:
    return (
        build_assembler()
        .transform(rows)
        .withColumn("features", vector_to_array("features"))
    )


def training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each valid summary row, without deduplicating."""
    return _load_model_rows(spark, data_dir).select(*FEATURES, LABEL)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of each valid summary row, with one column per element."""
    feature_cols = (
        col("features")[i].alias(f"feature_{i}") for i in range(len(FEATURES))
    )
    return _assemble_feature_array(_load_model_rows(spark, data_dir)).select(
        *SUMMARY_KEYS, *feature_cols, LABEL
    )


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid summary row with its feature array and holdout flag."""
    return with_holdout(_assemble_feature_array(_load_model_rows(spark, data_dir)))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training set and return each tree's depth and node count."""
    trees = (
        forest.fit_forest(_build_train_test_stats(spark, data_dir)[0])
        .model.stages[-1]
        .trees
    )
    tree_stats = [(i, tree.depth, tree.numNodes) for i, tree in enumerate(trees)]
    return create_small_df(spark, tree_stats, "tree int, depth int, nodes int")


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training set and return the holdout summary rows with predictions."""
    summary_df = materialize(with_holdout(_load_model_rows(spark, data_dir)))
    model = forest.fit_forest(
        aggregate_weighted_rows(summary_df.filter(~col("is_test")))
    ).model
    return model.transform(summary_df.filter("is_test")).select(
        *SUMMARY_KEYS, LABEL, "prediction"
    )


def evaluate_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's holdout errors with a baseline that predicts the training mean."""
    train_df, test_df = _build_train_test_stats(spark, data_dir)
    return forest.fit_forest(train_df).errors(test_df)


def train_demand_model(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Train on the stored summary and return its rows with holdout flag, prediction and test MAE."""
    table = summarized(spark, data_dir)
    result = training.train(
        spark, table.root, make_scratch_path(spark, "artifacts"), day
    )
    predictions_df = result.fitted.model.transform(
        with_holdout(drop_null_features(table.read()))
    )
    mae_col = lit(result.test_mae).alias("test_mae")
    return predictions_df.select(*SUMMARY_KEYS, LABEL, "is_test", "prediction", mae_col)


def predict_demand_grid(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Score every lookup zone, weekday and hour with both the in-memory and reloaded models."""
    artifacts_root = make_scratch_path(spark, "artifacts")
    result = training.train(
        spark, summarized(spark, data_dir).root, artifacts_root, day
    )
    models = {
        "prediction": result.fitted.model,
        "reloaded_prediction": ModelStore(spark, artifacts_root).load(day),
    }
    grid_df = evaluation.build_feature_grid(
        Archive(spark, data_dir).zones(), result.tallied
    )
    for prediction_col, model in models.items():
        param_map = {model.stages[-1].predictionCol: prediction_col}
        grid_df = model.transform(grid_df, param_map).drop("features")
    return grid_df


def baseline_demand_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate historical-mean baselines on the latest month as a benchmark for the models."""
    return evaluation.evaluate_baselines(_load_model_rows(spark, data_dir))


def backtest_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each month, training on the preceding months."""
    return evaluation.backtest(_load_model_rows(spark, data_dir))


def tune_demand_forest(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the cross-validated MAE for each max depth and tree count, and save the best model."""
    analytical_root = summarized(spark, data_dir).root
    cv_result = training.tune(
        spark, analytical_root, make_scratch_path(spark, "artifacts"), day
    )
    row_count = cv_result.refitted.train_rows
    return create_small_df(
        spark,
        [
            (
                s.max_depth,
                s.num_trees,
                row_count,
                mae,
                cv_result.baseline_mae,
                s == cv_result.best,
            )
            for s, mae in cv_result.cv_mae.items()
        ],
        """max_depth int, num_trees int, row_count bigint, cv_mae double, baseline_mae double,
           is_best boolean""",
    )


def explain_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature effects and prediction errors by pickup zone, hour and weekday."""
    train_df, test_df = _build_train_test_stats(spark, data_dir)
    return evaluation.explain(
        forest.fit_forest(train_df).model, train_df.unionByName(test_df)
    )


def demand_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's feature and label drift relative to all earlier months."""
    return evaluation.compute_feature_drift(_load_model_rows(spark, data_dir))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Retrain twice, a month apart, with the first run's model as the incumbent in the second."""
    schema = """role string, train_rows bigint, test_rows bigint, baseline_mae double,
        test_mae double, is_current boolean"""
    table = summarized(spark, data_dir)
    artifacts_root = make_scratch_path(spark, "artifacts")
    months = evaluation.get_distinct_months(drop_null_features(table.read()))
    if len(months) < 3:
        return create_empty_df(spark, schema)
    training.retrain(
        spark, table.root, artifacts_root, day - timedelta(30), through=months[-2]
    )
    results = [
        (c.role, c.train_rows, c.test_rows, c.baseline_mae, c.test_mae, c.is_current)
        for c in training.retrain(spark, table.root, artifacts_root, day)
    ]
    return create_small_df(spark, results, schema)


def train_zone_demand_model(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Model total pickups per zone and hour, and return the last month's predictions and actuals."""
    trips_df, months = trips_and_months(spark, data_dir)
    return training.train_zone_model(
        trips_df, months, make_scratch_path(spark, "artifacts"), day
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead trip count forecasts per zone for each day of the last month."""
    trips_df, months = trips_and_months(spark, data_dir)
    if len(months) < 2:
        columns = (
            "pulocationid bigint, pickup_date date, qty bigint, week_ago_qty bigint"
        )
        return create_empty_df(spark, f"{columns}, prediction double")
    return forecast_month(compute_daily_demand(trips_df, months), months[-1])


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their weekday and weekend demand profiles."""
    return cluster_profiles(build_demand_profiles(Archive(spark, data_dir).trips()))


def train_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a duration model, and score the latest month's trips with valid durations."""
    schema = """tpep_pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint,
        trip_distance double, duration_seconds bigint, baseline_seconds bigint,
        predicted_seconds double"""
    trips_df = Archive(spark, data_dir).trips()
    artifacts_root = make_scratch_path(spark, "artifacts")
    try:
        result = durations.train_duration_model(trips_df, artifacts_root, RUN_DATE)
    except forest.NotEnoughData:
        return create_empty_df(spark, schema)
    return result.scored.select(
        col("pickup_time").alias("tpep_pickup_datetime"),
        *("pulocationid", "dolocationid", "trip_distance", "duration_seconds"),
        lit(result.baseline_seconds).cast("bigint").alias("baseline_seconds"),
        "predicted_seconds",
    )
