"""Tests for jobs whose tasks fail partway through and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from curbline.months import Month
from curbline.operators.summary import summarize
from curbline.operators.trips import (
    normalize_trips,
    to_raw_partition_columns,
    filter_in_month_trips,
)
from curbline.plans.aggregation import write_summary
from curbline.plans.late_trips import merge_delivery
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MonthlyTable
from tests.builders import make_df, collect_row_counts, make_trip
from tests.comparison import assert_same_rows

DECEMBER = Month(2021, 12)
JANUARY = Month(2022, 1)


@pytest.fixture
def deliveries(spark):
    rows = [
        make_trip(f"{m}-{day} 10:00", day % 3)
        for m in (DECEMBER, JANUARY)
        for day in range(10, 30)
    ]
    late_or_undated_rows = [
        make_trip("2021-12-10 10:00", 1, file="2022-01"),
        *[make_trip(None, file="2022-01")] * 8,
    ]
    return make_df(spark, rows + late_or_undated_rows).repartition(4)


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retry_does_not_write_duplicate_rows(spark, tmp_path, deliveries):
    table = MonthlyTable(spark, str(tmp_path))
    raw_df = to_raw_partition_columns(deliveries)
    table.replace(fail_first_task_attempt(raw_df), [DECEMBER, JANUARY])
    assert collect_row_counts(table.read()) == collect_row_counts(raw_df)


def test_summary_and_report_count_each_trip_once_after_retry(
    spark, tmp_path, deliveries
):
    table = get_analytical_table(spark, str(tmp_path))
    trips_df = normalize_trips(deliveries)
    reports = write_summary(
        fail_first_task_attempt(trips_df), table, [DECEMBER, JANUARY]
    )
    assert [(r.rows_written, r.trips_left_out) for r in reports] == [(20, 0), (20, 9)]
    assert_same_rows(table.read(), summarize(filter_in_month_trips(trips_df)).toArrow())


def test_merge_and_report_count_each_trip_once_after_retry(spark, tmp_path, deliveries):
    roots = (str(tmp_path / "table"), str(tmp_path / "state"))
    assert (
        merge_delivery(
            fail_first_task_attempt(deliveries), JANUARY, *roots
        ).trips_set_aside
        == 8
    )
    merged_df = get_analytical_table(spark, roots[0]).read()
    assert collect_row_counts(merged_df, "month", "qty") == {(12, 1): 1, (1, 1): 20}
