"""Test model reports: deterministic columns against SQL, and predictions by holdout accuracy."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbline.frames import create_small_df
from curbline.models.clustering import cluster_profiles
from curbline.models.forecast import forecast_month
from curbline.months import Month
from curbline.operators.demand import compute_daily_demand
from curbline.queries import demand_sql, models, models_sql
from curbline.queries.demand import trips_and_months
from curbline.queries.shared_sql import SERVED_TRIPS
from tests.builders import collect_row_counts
from tests.comparison import assert_same_rows, run_sql, run_sql_to_pandas

FEATURES = ["pulocationid", "hour", "dow"]


@pytest.fixture
def summary(learnable):
    rows = run_sql_to_pandas(learnable, models_sql.MODEL_ROWS)
    return rows.assign(period=rows.year * 100 + rows.month)


def is_near_twenty_percent(flags):
    return abs(flags.mean() - 0.2) <= 5 * (0.16 / len(flags)) ** 0.5


def compute_baseline_mae(train, test):
    return (test.qty - train.qty.mean()).abs().mean()


def test_split_training_rows(spark, archive):
    result_df = models.split_training_rows(spark, archive)
    assert_same_rows(
        result_df.drop("features", "is_test"), run_sql(archive, models_sql.MODEL_ROWS)
    )
    rows = result_df.toPandas()
    assert np.array_equal(np.stack(rows.features), rows[FEATURES].to_numpy(float))
    groups = [
        rows,
        *(
            g
            for column in ("month", "hour")
            for _, g in rows.groupby(column)
            if len(g) >= 100
        ),
    ]
    assert all(is_near_twenty_percent(group.is_test) for group in groups)


def test_train_demand_model(spark, archive):
    result_df = models.train_demand_model(spark, archive)
    keys_and_label_df = result_df.drop("is_test", "prediction", "test_mae")
    assert_same_rows(keys_and_label_df, run_sql(archive, models_sql.MODEL_ROWS))
    rows = result_df.toPandas()
    train = rows[~rows.is_test]
    test = rows[rows.is_test]
    assert is_near_twenty_percent(rows.is_test)
    assert rows.groupby(FEATURES).prediction.nunique().max() == 1
    assert rows.prediction.between(train.qty.min(), train.qty.max()).all()
    assert ((train.qty - train.prediction) ** 2).mean() < train.qty.var(ddof=0)
    assert rows.test_mae.unique() == pytest.approx(
        [(test.qty - test.prediction).abs().mean()]
    )
    assert rows.test_mae[0] <= 1.1 * compute_baseline_mae(train, test)


def test_fit_predict_and_evaluate_are_consistent(spark, learnable):
    trees = models.fit_forest(spark, learnable).toPandas()
    assert len(trees) == 20 and trees.depth.max() == 5
    scored = models.predict_demand(spark, learnable).toPandas()
    metrics = models.evaluate_mae(spark, learnable).first()
    assert metrics.test_rows == len(scored)
    assert metrics.test_mae == pytest.approx(
        (scored.qty - scored.prediction).abs().mean()
    )
    assert metrics.test_mae < metrics.baseline_mae


def test_predict_demand_grid(spark, learnable, summary):
    grid = models.predict_demand_grid(spark, learnable).toPandas().set_index(FEATURES)
    zones = run_sql_to_pandas(learnable, "SELECT locationid FROM taxi_zones").locationid
    assert grid.index.is_unique and len(grid) == len(zones) * 168
    assert grid.prediction.equals(grid.reloaded_prediction)

    expected_stats = (
        summary[summary.pulocationid.isin(zones)]
        .groupby(FEATURES)
        .qty.agg(["size", "mean"])
    )
    observed_cells = grid[grid.observed_rows > 0].sort_index()
    np.testing.assert_allclose(
        observed_cells[["observed_rows", "observed_mean"]], expected_stats
    )
    assert grid.observed_mean.isna().equals(grid.observed_rows == 0)
    model_mse, baseline_mse = (
        np.average(
            (observed_cells.observed_mean - prediction) ** 2,
            weights=observed_cells.observed_rows,
        )
        for prediction in (observed_cells.prediction, summary.qty.mean())
    )
    assert model_mse < baseline_mse


def test_backtest_demand_model(spark, learnable, summary):
    result = models.backtest_demand_model(spark, learnable).toPandas()
    periods = list(result.year * 100 + result.month)
    assert periods == sorted(summary.period.unique())[1:]
    for period, row in zip(periods, result.itertuples()):
        train = summary[summary.period < period]
        test = summary[summary.period == period]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_mae == pytest.approx(compute_baseline_mae(train, test))
        assert row.test_mae <= row.test_rmse
    assert result.test_mae.mean() < result.baseline_mae.mean()


def test_tune_demand_forest(spark, learnable, summary):
    result = models.tune_demand_forest(spark, learnable).toPandas()
    param_grid = set(zip(result.max_depth, result.num_trees))
    assert param_grid == {
        (depth, num_trees) for depth in (3, 5, 8) for num_trees in (20, 40)
    }
    assert set(result.row_count) == {len(summary)}
    assert result.baseline_mae.unique() == pytest.approx(
        [compute_baseline_mae(summary, summary)], rel=0.01
    )
    assert list(result.cv_mae[result.is_best]) == [result.cv_mae.min()]
    assert result.cv_mae.min() < result.baseline_mae[0]


def test_explain_demand_model(spark, learnable, summary):
    result = (
        models.explain_demand_model(spark, learnable)
        .toPandas()
        .sort_values("feature_value")
    )
    for feature in FEATURES:
        rows = result[result.feature == feature]
        expected = summary.groupby(feature).qty
        np.testing.assert_allclose(
            rows[["row_count", "mean_qty"]], expected.agg(["size", "mean"])
        )
        overall_mean = np.average(rows.mean_prediction, weights=rows.row_count)
        assert overall_mean == pytest.approx(summary.qty.mean(), rel=0.05)
    assert (
        result.mae >= (result.mean_qty - result.mean_prediction).abs() - 1e-12
    ).all()
    assert result.groupby("feature").importance.first().sum() == pytest.approx(1)


def test_retrain_and_promote(spark, learnable, summary):
    result = models.retrain_and_promote(spark, learnable).toPandas().set_index("role")
    *_, previous_period, latest_period = sorted(summary.period.unique())
    test = summary[summary.period == latest_period]
    for role, cutoff in (("incumbent", previous_period), ("challenger", latest_period)):
        train = summary[summary.period < cutoff]
        row = result.loc[role]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_mae == pytest.approx(compute_baseline_mae(train, test))
        assert row.test_mae < row.baseline_mae
    promoted = result.test_mae["challenger"] < result.test_mae["incumbent"]
    assert result.is_current.to_dict() == {
        "challenger": promoted,
        "incumbent": not promoted,
    }


def test_train_zone_demand_model(spark, learnable):
    hourly_subquery = f"({demand_sql.HOURLY_ZONE_DEMAND})"
    last_month_sql = f"""
        SELECT pulocationid, (dayofweek(hour_start) + 1)::INT AS dow, hour(hour_start)::INT AS hour,
            count(*) AS hours, avg(qty) AS mean_qty
        FROM {hourly_subquery} WHERE hour_start >= DATE '2022-03-01' GROUP BY ALL"""
    train_mean_sql = f"SELECT avg(qty) AS mean FROM {hourly_subquery} WHERE hour_start < DATE '2022-03-01'"
    result_df = models.train_zone_demand_model(spark, learnable)
    assert_same_rows(result_df.drop("prediction"), run_sql(learnable, last_month_sql))
    rows = result_df.toPandas()
    model_mse, baseline_mse = (
        np.average((rows.mean_qty - prediction) ** 2, weights=rows.hours)
        for prediction in (
            rows.prediction,
            run_sql_to_pandas(learnable, train_mean_sql)["mean"][0],
        )
    )
    assert (rows.prediction >= 0).all() and model_mse < 0.5 * baseline_mse


def test_forecast_zone_demand(spark, learnable):
    last_month_sql = f"""SELECT pulocationid, pickup_date, qty, week_ago_qty
        FROM ({demand_sql.DAILY_TREND}) WHERE pickup_date >= DATE '2022-03-01'"""
    result_df = models.forecast_zone_demand(spark, learnable)
    assert_same_rows(result_df.drop("prediction"), run_sql(learnable, last_month_sql))
    rows = result_df.toPandas()
    assert np.isfinite(rows.prediction).all() and (rows.prediction >= 0).all()
    assert (rows.qty - rows.prediction).abs().mean() < (
        rows.qty - rows.week_ago_qty
    ).abs().mean()


def test_forecast_does_not_leak_same_day_or_future_data(spark, awkward):
    daily_df = compute_daily_demand(*trips_and_months(spark, awkward))
    cutoff = date(2022, 3, 13)
    qty_increase = when(col("pickup_date") >= cutoff, 50).otherwise(0)
    perturbed_df = daily_df.withColumn("qty", col("qty") + qty_increase)
    before, after = (
        {
            row[:2]: row.prediction
            for row in forecast_month(df, Month(2022, 3)).collect()
        }
        for df in (daily_df, perturbed_df)
    )
    unaffected_keys = [key for key in before if key[1] <= cutoff]
    assert [after[key] for key in unaffected_keys] == pytest.approx(
        [before[key] for key in unaffected_keys]
    )
    assert after != pytest.approx(before)


def test_demand_outlier_does_not_inflate_forecast(spark):
    daily_rows = [
        (1, date(2022, 2, 1) + timedelta(offset), 100 + offset % 3)
        for offset in range(59)
    ]
    daily_rows[20] = (*daily_rows[20][:2], 10**7)
    daily_df = create_small_df(
        spark, daily_rows, "pulocationid bigint, pickup_date date, qty bigint"
    )
    forecasts = forecast_month(daily_df, Month(2022, 3)).toPandas().prediction
    assert len(forecasts) == 31 and forecasts.between(70, 130).all()


def test_cluster_zone_profiles(spark, archive):
    sql = f"""SELECT pulocationid, hour(pickup) + 24 * (dayofweek(pickup) IN (0, 6))::INT AS slot
        FROM {SERVED_TRIPS}"""
    counts = (
        run_sql_to_pandas(archive, sql)
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        models.cluster_zone_profiles(spark, archive)
        .toPandas()
        .set_index("pulocationid")
    )
    result = result.sort_index()
    assert result.qty.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids[None], axis=2)
    assigned_centroid_distances = distances[range(len(result)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_centroid_distances, atol=1e-9)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-6)


@pytest.mark.parametrize("shapes", [1, 3])
def test_equal_profiles_share_a_cluster(spark, shapes):
    zones = [(zone, 1, [zone % shapes / 4, 1 - zone % shapes / 4]) for zone in range(9)]
    profiles_df = create_small_df(
        spark, zones, "pulocationid bigint, qty bigint, profile array<double>"
    )
    clustered_df = cluster_profiles(profiles_df).withColumn(
        "distance", F.round("distance", 9)
    )
    assert collect_row_counts(clustered_df, "cluster", "distance") == {
        (c, 0.0): 9 // shapes for c in range(shapes)
    }
