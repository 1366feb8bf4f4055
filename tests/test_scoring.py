"""Tests for training and scoring on an externally written analytical table with schema drift."""

from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from curbline.frames import as_schema
from curbline.models.forest import NotEnoughData
from curbline.months import Month
from curbline.operators.summary import SUMMARY_SCHEMA
from curbline.plans.scoring import (
    PREDICTION_SCHEMA,
    ScoringReport,
    get_predictions_table,
    score_months,
)
from curbline.plans.training import retrain, train
from curbline.sources.errors import MonthUnusable
from curbline.sources.model_store import ModelStore
from curbline.sources.raw import read_summary
from tests.builders import get_file_mtimes, collect_row_counts, write_parquet

JANUARY, FEBRUARY, MARCH, APRIL = MONTHS = Month(2022, 1).through(Month(2022, 4))
COLUMN_NAMES = ("day", "Hour", "dow", "PULocationID", "DOLocationID", "qty")
SCHEMA_DRIFT_TYPES = ("int", "bigint", "double", "smallint")
ROWS_PER_MONTH = 14 * 2 * 4
ROWS_WITHOUT_ZONE = 14 * 2


def write_month_partition(root, month, data_type, rows=None, column_names=COLUMN_NAMES):
    """Write synthetic counts with PyArrow to a zero-padded partition directory.

    In the default rows, the count for zone 3 increases every month.
    """
    if rows is None:
        keys = product(range(1, 15), (8, 18), (1, 2, 3, None))
        rows = [
            (day, hour, day % 7 + 1, zone, 9, 3 * month.month if zone == 3 else 1)
            for day, hour, zone in keys
        ]
    path = Path(root, f"year={month.year}/month={month.month:02}/counts.parquet")
    schema = ", ".join(f"{name} {data_type}" for name in column_names)
    write_parquet(
        path, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def write_counts_table(root, data_types=SCHEMA_DRIFT_TYPES):
    for month, data_type in zip(MONTHS, data_types, strict=True):
        write_month_partition(root, month, data_type)
    return str(root)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Create the analytical table and train two models, dated February 1 and March 2."""
    base_dir = tmp_path_factory.mktemp("dated")
    roots = (write_counts_table(base_dir / "analytical"), str(base_dir / "artifacts"))
    file_mtimes = get_file_mtimes(roots[0])
    first_run = train(spark, *roots, date(2022, 2, 1), through=JANUARY)
    second_run = train(spark, *roots, date(2022, 3, 2), through=MARCH)
    return SimpleNamespace(roots=roots, files=file_mtimes, runs=(first_run, second_run))


def test_partitions_with_different_numeric_types_are_read_with_one_schema(
    spark, lake, tmp_path
):
    summary_df = read_summary(spark, lake.roots[0])
    uniform_root = write_counts_table(tmp_path, ["bigint"] * 4)
    assert summary_df.schema.simpleString() == as_schema(SUMMARY_SCHEMA).simpleString()
    assert collect_row_counts(summary_df) == collect_row_counts(
        read_summary(spark, uniform_root)
    )
    assert collect_row_counts(summary_df, "month") == {
        (month.month,): ROWS_PER_MONTH for month in MONTHS
    }


def test_model_does_not_depend_on_stored_types(spark, lake, tmp_path):
    uniform_root = write_counts_table(tmp_path / "analytical", ["int"] * 4)
    uniform_run = train(
        spark, uniform_root, f"{tmp_path}/artifacts", date(2022, 3, 2), through=MARCH
    )
    schema_drift_run = lake.runs[1]
    assert (
        uniform_run.train_rows + uniform_run.test_rows + uniform_run.rows_left_out
        == 3 * ROWS_PER_MONTH
    )
    assert uniform_run.train_rows == schema_drift_run.train_rows
    assert uniform_run.test_mae == pytest.approx(schema_drift_run.test_mae)
    assert uniform_run.test_mae < uniform_run.baseline_mae


def test_retraining_handles_schema_drift(spark, lake, tmp_path):
    (run,) = retrain(spark, lake.roots[0], str(tmp_path), date(2022, 6, 1))
    assert run.is_current and run.test_rows == ROWS_PER_MONTH - ROWS_WITHOUT_ZONE


def test_empty_training_set_raises_and_saves_nothing(spark, lake, tmp_path):
    with pytest.raises(NotEnoughData, match="training set"):
        train(
            spark,
            lake.roots[0],
            str(tmp_path),
            date(2022, 1, 1),
            through=Month(2021, 12),
        )
    assert get_file_mtimes(tmp_path) == {}


def test_nan_key_becomes_null_and_month_comes_from_partition_path(spark, tmp_path):
    row = (5, 8, 4, float("nan"), 9, 2, 1999, 7)
    write_month_partition(
        tmp_path, MARCH, "double", [row], (*COLUMN_NAMES, "year", "Month")
    )
    columns = ("year", "month", "pulocationid", "qty")
    assert collect_row_counts(read_summary(spark, str(tmp_path)), *columns) == {
        (2022, 3, None, 2): 1
    }


@pytest.mark.parametrize(
    ("kind", "hour"), [("double", 7.5), ("double", 1e30), ("bigint", 2**40)]
)
def test_lossy_cast_raises_error_naming_the_month(spark, tmp_path, kind, hour):
    write_month_partition(tmp_path, MARCH, kind, [(5, hour, 4, 1, 9, 2)])
    with pytest.raises(Exception, match="2022-03 has hour = "):
        read_summary(spark, str(tmp_path)).collect()


def test_month_with_missing_columns_raises_unless_excluded(spark, tmp_path):
    root = write_counts_table(tmp_path)
    write_month_partition(root, APRIL, "int", [(5, 8)], COLUMN_NAMES[:2])
    with pytest.raises(MonthUnusable, match="^2022-04 in .*lacks dow, pulocationid"):
        read_summary(spark, root)
    assert read_summary(spark, root, through=MARCH).count() == 3 * ROWS_PER_MONTH


def test_each_month_is_scored_by_latest_model_as_of_month_start(spark, lake, tmp_path):
    first_model_date = date(2022, 2, 1)
    second_model_date = date(2022, 3, 2)
    scored_count = ROWS_PER_MONTH - ROWS_WITHOUT_ZONE
    assert score_months(spark, *lake.roots, str(tmp_path)) == [
        ScoringReport(JANUARY, None, 0, ROWS_PER_MONTH),
        ScoringReport(FEBRUARY, first_model_date, scored_count, ROWS_WITHOUT_ZONE),
        ScoringReport(MARCH, first_model_date, scored_count, ROWS_WITHOUT_ZONE),
        ScoringReport(APRIL, second_model_date, scored_count, ROWS_WITHOUT_ZONE),
    ]
    assert get_file_mtimes(lake.roots[0]) == lake.files

    predictions_df = spark.read.option("mergeSchema", True).parquet(str(tmp_path))
    assert set(predictions_df.schema) == set(as_schema(PREDICTION_SCHEMA))
    assert predictions_df.filter(
        "pulocationid IS NULL AND prediction IS NOT NULL"
    ).isEmpty()
    columns = ("month", "day", "hour", "pulocationid", "qty", "prediction")
    expected = Counter()
    for run, months in zip(lake.runs, ([FEBRUARY, MARCH], [APRIL]), strict=True):
        summary_df = read_summary(spark, lake.roots[0], months).filter(
            "pulocationid IS NOT NULL"
        )
        expected += collect_row_counts(run.fitted.model.transform(summary_df), *columns)
    assert (
        collect_row_counts(predictions_df.filter("prediction IS NOT NULL"), *columns)
        == expected
    )


def test_rescoring_overwrites_only_requested_months(spark, lake, tmp_path):
    table = get_predictions_table(spark, str(tmp_path))
    score_months(spark, *lake.roots, table.root, [FEBRUARY, MARCH])
    original_rows = collect_row_counts(table.read())
    february_mtimes = get_file_mtimes(table.folder(FEBRUARY))
    assert [r.month for r in score_months(spark, *lake.roots, table.root, [MARCH])] == [
        MARCH
    ]
    assert (
        collect_row_counts(table.read()) == original_rows
        and get_file_mtimes(table.folder(FEBRUARY)) == february_mtimes
    )


def test_partially_saved_model_is_ignored(spark, tmp_path):
    (tmp_path / "yellow/2022_01_01/stages").mkdir(parents=True)
    assert ModelStore(spark, str(tmp_path)).in_force([MARCH]) == {MARCH: None}
