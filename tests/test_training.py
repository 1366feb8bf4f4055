"""Tests for the training jobs and the model store, using synthetic trip history."""

from datetime import date, datetime
from pathlib import Path

import pytest

from curbline.feeds import FILE_NAME, YELLOW, file_name
from curbline.models.evaluation import expand_weekly_slots
from curbline.models.forest import ForestSettings, NotEnoughData
from curbline.months import Month
from curbline.operators.summary import summarize
from curbline.operators.trips import get_delivery_months
from curbline.plans.aggregation import write_summary
from curbline.plans.chain import run_pipeline
from curbline.plans.training import (
    load_zone_model,
    retrain,
    train,
    train_zone_model,
    tune,
)
from curbline.sources.errors import MonthUnusable
from curbline.sources.model_store import ModelExists, ModelStore
from curbline.sources.raw import get_analytical_table
from tests.builders import (
    get_file_mtimes,
    collect_row_counts,
    stopped_after_commit,
    make_trip,
    make_trips_df,
    write_parquet,
)

DAY, NEXT_DAY = date(2022, 5, 1), date(2022, 5, 2)


def make_monthly_trips(month, busy_zone):
    return [
        make_trip(datetime(2022, month, day, hour), zone)
        for day in range(1, 15)
        for hour in (8, 18)
        for zone in (1, 2, 3)
        for _ in range(5 if zone == busy_zone else 1)
    ]


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a helper that writes a trip summary and returns the table and artifact roots."""

    def write_training_data(rows):
        trips_df = make_trips_df(spark, rows)
        table = get_analytical_table(spark, str(tmp_path / "analytical"))
        write_summary(trips_df, table, get_delivery_months(trips_df))
        return table.root, str(tmp_path / "artifacts")

    return write_training_data


def test_training_reconciles_row_counts_and_saves_model_by_date(
    spark, stored, tmp_path
):
    roots = stored(
        [
            *make_monthly_trips(1, 3),
            *make_monthly_trips(2, 3),
            make_trip("2022-01-05 10:00", None),
        ]
    )
    run = train(spark, *roots, DAY)
    assert (run.train_rows + run.test_rows, run.rows_left_out) == (2 * 14 * 2 * 3, 1)
    assert run.test_mae < run.baseline_mae
    assert Path(run.folder) == tmp_path / "artifacts/yellow/2022_05_01"

    store = ModelStore(spark, roots[1])
    assert store.dates() == [DAY]
    assert store.card(DAY)["features"] == ["pulocationid", "hour", "dow"]
    assert store.card(DAY)["test_mae"] == run.test_mae
    expected_df, actual_df = (
        model.transform(run.tallied) for model in (run.fitted.model, store.load(DAY))
    )
    assert collect_row_counts(expected_df.drop("features")) == collect_row_counts(
        actual_df.drop("features")
    )

    mtimes_before = get_file_mtimes(run.folder)
    with pytest.raises(ModelExists):
        train(spark, *roots, DAY)
    assert get_file_mtimes(run.folder) == mtimes_before
    train(spark, *roots, DAY, settings=ForestSettings(num_trees=2), overwrite=True)
    assert store.load(DAY).stages[-1].getNumTrees == 2


def test_training_error_identifies_empty_split(spark, stored):
    with pytest.raises(NotEnoughData, match="training set"):
        train(spark, *stored([make_trip("2022-01-05 10:00", None)]), DAY)
    with pytest.raises(NotEnoughData, match="hold-out set"):
        train(spark, *stored([make_trip("2022-01-06 10:00")]), DAY)


def test_partially_saved_model_is_not_listed_or_promoted(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    (tmp_path / "yellow/2022_05_01/metadata").mkdir(parents=True)
    assert store.dates() == [] and store.current() is None
    with pytest.raises(FileNotFoundError):
        store.promote(DAY)
    with pytest.raises(ModelExists):
        store.check_free(DAY, overwrite=False)


def test_tuning_saves_best_model_refitted_on_all_rows(spark, stored):
    roots = stored(make_monthly_trips(1, 2))
    result = tune(spark, *roots, DAY, grid=[ForestSettings(0, 5), ForestSettings(4, 5)])
    store = ModelStore(spark, roots[1])
    assert result.best == ForestSettings(4, 5)
    assert (store.card(DAY)["max_depth"], store.card(DAY)["train_rows"]) == (
        4,
        14 * 2 * 3,
    )
    assert store.load(DAY).stages[-1].getOrDefault("maxDepth") == 4


@pytest.mark.parametrize(
    ("busy_zones", "winner"), [((1, 3, 3), NEXT_DAY), ((1, 3, 1), DAY)]
)
def test_challenger_is_promoted_only_if_it_outperforms_incumbent(
    spark, stored, busy_zones, winner
):
    rows = [
        row
        for month, zone in enumerate(busy_zones, 1)
        for row in make_monthly_trips(month, zone)
    ]
    roots = stored(rows)
    (initial_candidate,) = retrain(spark, *roots, DAY, through=Month(2022, 2))
    assert initial_candidate.is_current

    candidates = {c.role: c for c in retrain(spark, *roots, NEXT_DAY)}
    store = ModelStore(spark, roots[1])
    assert (
        candidates["incumbent"].train_rows,
        candidates["challenger"].train_rows,
    ) == (84, 168)
    assert [c.day for c in candidates.values() if c.is_current] == [winner]
    assert (store.current(), store.dates()) == (winner, [DAY, NEXT_DAY])


def test_zone_model_is_saved_with_feature_encoding(spark, tmp_path):
    trips_df = make_trips_df(spark, make_monthly_trips(1, 2) + make_monthly_trips(2, 2))
    predictions_df = train_zone_model(
        trips_df, [Month(2022, 1), Month(2022, 2)], str(tmp_path), DAY
    )
    loaded_model = load_zone_model(spark, str(tmp_path), DAY)
    slots_df = predictions_df.select("pulocationid", "dow", "hour")
    assert collect_row_counts(loaded_model.transform(slots_df)) == collect_row_counts(
        predictions_df, *slots_df.columns, "prediction"
    )
    model_card = ModelStore(spark, str(tmp_path), "yellow_zones").card(DAY)
    assert model_card["test_rmse"] < model_card["baseline_rmse"]

    unseen_zone_df = expand_weekly_slots(spark.range(99, 100).toDF("pulocationid"))
    assert (
        loaded_model.transform(unseen_zone_df).filter("prediction >= 0").count() == 168
    )
    assert train_zone_model(
        trips_df, [Month(2022, 1)], str(tmp_path), NEXT_DAY
    ).isEmpty()


def test_pipeline_is_idempotent(spark, tmp_path):
    months = [Month(2022, 1), Month(2022, 2), Month(2022, 3)]
    rows_by_file_month = {
        months[0]: make_monthly_trips(1, 3),
        months[1]: make_monthly_trips(1, 3)[:4],
    }
    for month, rows in rows_by_file_month.items():
        write_parquet(tmp_path / file_name(YELLOW, month), rows, YELLOW.columns)
    pipeline_args = (months, f"{tmp_path}/{FILE_NAME}", str(tmp_path / "lake"), DAY)

    report = sorted(run_pipeline(spark, *pipeline_args).collect())
    assert report[0][:7] == (2022, 1, 196, 0, 84, 196, 84)
    assert report[1][2:] == (4, 4, 0, 0, 0, 0, None, None)
    mtimes_by_table = {
        name: get_file_mtimes(tmp_path / "lake" / name)
        for name in ("dataset", "analytical")
    }
    rerun_report = sorted(run_pipeline(spark, *pipeline_args).collect())
    assert [row[:8] for row in rerun_report] == [row[:8] for row in report]
    assert mtimes_by_table == {
        name: get_file_mtimes(tmp_path / "lake" / name) for name in mtimes_by_table
    }


def test_training_reads_plain_parquet_table_without_modifying_it(spark, tmp_path):
    summary_df = summarize(
        make_trips_df(spark, make_monthly_trips(1, 1) + make_monthly_trips(2, 1))
    )
    root = tmp_path / "plain"
    summary_df.write.partitionBy("year", "month").parquet(str(root))
    mtimes_before = get_file_mtimes(root)
    report = train(spark, str(root), str(tmp_path / "artifacts"), DAY)
    assert report.train_rows + report.test_rows == summary_df.count()
    assert get_file_mtimes(root) == mtimes_before


@pytest.mark.parametrize("job", [train, tune, retrain])
def test_training_error_identifies_partially_written_partition(spark, stored, job):
    roots = stored(make_monthly_trips(1, 1) + make_monthly_trips(3, 1))
    with stopped_after_commit():
        stored(make_monthly_trips(2, 1))
    with pytest.raises(MonthUnusable, match="2022-02"):
        job(spark, *roots, DAY)
