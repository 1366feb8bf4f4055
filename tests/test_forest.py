"""Test feature preparation, data splits and random forest training for the demand model."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, lit

from curbline.frames import create_small_df
from curbline.models.features import (
    PARTS_PER_CELL,
    build_assembler,
    aggregate_weighted_rows,
    with_fold,
    with_holdout,
)
from curbline.models.forest import (
    ForestSettings,
    NotEnoughData,
    aggregate_cells,
    fit_cells,
    fit_forest,
    get_feature_importances,
)
from tests.builders import collect_row_counts

COLUMNS = """year int, month int, day int, hour int, dow int, pulocationid bigint,
    dolocationid bigint, qty bigint"""


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic summary rows with higher demand in zone 3 and evenings, and no weekday effect."""
    rng = random.Random(5)

    def sample_qty(zone, hour):
        return 9 * (zone == 3) + hour // 6 + rng.randrange(3)

    synthetic_rows = [
        (2022, 1, day, hour, day % 7 + 1, zone, destination, sample_qty(zone, hour))
        for day in range(1, 29)
        for hour in range(0, 24, 3)
        for zone in (1, 2, 3, 4)
        for destination in (1, 2, None)
        if rng.random() < 0.8
    ]
    return create_small_df(spark, synthetic_rows, COLUMNS)


def predictions(model, df):
    scored_df = (
        model.transform(df)
        .select("pulocationid", "hour", "dow", "prediction")
        .distinct()
    )
    return {row[:3]: row.prediction for row in scored_df.collect()}


def test_tree_fit_on_aggregated_cells_matches_tree_fit_on_rows(rows):
    def build_single_tree():
        regressor = ForestSettings(max_depth=4, num_trees=1).regressor()
        return regressor.setBootstrap(False).setFeatureSubsetStrategy("all")

    row_model = Pipeline(stages=[build_assembler(), build_single_tree()]).fit(
        rows.withColumn("weight", lit(1))
    )
    cell_model = fit_cells(
        aggregate_cells(aggregate_weighted_rows(rows)),
        build_assembler(),
        build_single_tree(),
    ).model
    assert predictions(cell_model, rows) == pytest.approx(predictions(row_model, rows))


def test_forest_accuracy_is_comparable_to_forest_fit_on_rows(rows):
    split_df = with_holdout(rows).withColumn("weight", lit(1))
    train_df = split_df.filter(~col("is_test"))
    test_df = split_df.filter("is_test")
    evaluator = RegressionEvaluator(labelCol="qty", metricName="mae")
    row_model = Pipeline(stages=[build_assembler(), ForestSettings().regressor()]).fit(
        train_df
    )

    fitted = fit_forest(aggregate_weighted_rows(train_df))
    metrics = fitted.errors(aggregate_weighted_rows(test_df)).first()
    assert metrics.test_mae == pytest.approx(
        evaluator.evaluate(fitted.model.transform(test_df))
    )
    assert metrics.test_mae < 1.1 * evaluator.evaluate(row_model.transform(test_df))
    assert metrics.test_mae < 0.7 * metrics.baseline_mae
    assert (fitted.train_rows, metrics.test_rows) == (train_df.count(), test_df.count())

    importances = get_feature_importances(fitted.model)
    assert importances["pulocationid"] > importances["hour"] and sum(
        importances.values()
    ) == pytest.approx(1)


def test_forest_is_independent_of_input_partitioning(rows):
    partitioned_dfs = (rows.coalesce(1), rows.repartition(7))
    coalesced_model, repartitioned_model = (
        fit_forest(aggregate_weighted_rows(df)).model for df in partitioned_dfs
    )
    assert predictions(coalesced_model, rows) == predictions(repartitioned_model, rows)


def test_constant_label_produces_no_splits(rows):
    model = fit_forest(aggregate_weighted_rows(rows.withColumn("qty", lit(3)))).model
    assert set(predictions(model, rows).values()) == {3.0}
    assert set(get_feature_importances(model).values()) == {0.0}


def test_skewed_cell_is_split_into_parts_for_sampling(spark):
    skewed_rows = [
        (2022, 1, 1, 0, 1, 0, destination, 50) for destination in range(2000)
    ]
    sparse_rows = [(2022, 1, 1, 0, 1, zone, 1, 1) for zone in range(1, 20)]
    weighted_df = aggregate_weighted_rows(
        create_small_df(spark, skewed_rows + sparse_rows, COLUMNS)
    )
    assert aggregate_cells(weighted_df, "part").count() == PARTS_PER_CELL + len(
        sparse_rows
    )
    assert predictions(fit_forest(weighted_df).model, weighted_df)[
        0, 0, 1
    ] == pytest.approx(50, rel=0.1)


def test_forest_is_invariant_to_weight_scaling(rows):
    weighted_df = aggregate_weighted_rows(rows)
    scaled_df = weighted_df.withColumns(
        {name: col(name) * 1024 for name in ("weight", "total")}
    )
    expected = pytest.approx(predictions(fit_forest(weighted_df).model, rows), rel=0.02)
    assert predictions(fit_forest(scaled_df).model, rows) == expected


def test_every_tree_fits_single_row_input(spark):
    weighted_df = aggregate_weighted_rows(
        create_small_df(spark, [(2022, 1, 1, 0, 1, 5, 1, 7)], COLUMNS)
    )
    assert predictions(fit_forest(weighted_df).model, weighted_df) == {
        (5, 0, 1): pytest.approx(7)
    }


def test_fit_forest_raises_on_empty_input(rows):
    with pytest.raises(NotEnoughData):
        fit_forest(aggregate_weighted_rows(rows.limit(0)))


def test_holdout_split_depends_only_on_key_and_seed(rows):
    def collect_holdout_rows(df, **options):
        return collect_row_counts(
            with_holdout(df, **options).filter("is_test").drop("qty")
        )

    repartitioned_df = rows.repartition(5).withColumn("qty", lit(0))
    assert (
        collect_holdout_rows(repartitioned_df)
        == collect_holdout_rows(rows)
        != collect_holdout_rows(rows, seed=1)
    )
    assert collect_holdout_rows(rows.filter("day < 10")) <= collect_holdout_rows(rows)


def test_fold_sizes_are_balanced(rows):
    fold_sizes = collect_row_counts(with_fold(rows, 3), "fold")
    assert fold_sizes == {
        (fold,): pytest.approx(rows.count() / 3, rel=0.15) for fold in range(3)
    }


def test_null_feature_raises_unless_skipped(spark):
    null_feature_df = create_small_df(spark, [(2022, 1, 1, 0, 7, None, 1, 1)], COLUMNS)
    assert build_assembler("skip").transform(null_feature_df).isEmpty()
    with pytest.raises(Exception, match="null"):
        build_assembler().transform(null_feature_df).collect()
