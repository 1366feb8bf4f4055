"""Tests for change detection when an external tool overwrites a raw partition's file in place."""

import os
import time
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from curbline.concurrency import run_concurrently
from curbline.feeds import YELLOW, YELLOW_CORE_COLUMNS
from curbline.months import Month
from curbline.plans import aggregation
from curbline.plans.aggregation import FAILED, AggregationReport, AggregationFailed
from curbline.plans.following import (
    ADDED,
    REFRESHED,
    UNCHANGED,
    build_refresh_report,
    follow_lake,
)
from curbline.sources.errors import MonthUnusable
from curbline.sources.raw import get_analytical_table
from curbline.streaming.arrival import aggregate_arrivals
from curbline.streaming.files import Pace
from tests.builders import (
    get_file_mtimes,
    collect_row_counts,
    stopped_after_commit,
    make_trip,
    write_parquet,
)

NOVEMBER = Month(2021, 11)
DECEMBER = Month(2021, 12)


class ExternalLake:
    """A raw data lake with one file per month, and the analytical table derived from it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.raw_root = f"{folder}/raw"
        self.state = f"{folder}/state"
        self.table = get_analytical_table(spark, f"{folder}/analytical")

    def path(self, month):
        return Path(
            self.raw_root, f"year={month.year}/month={month.month}/yellow.parquet"
        )

    def publish(self, month, zone):
        write_parquet(
            self.path(month), [make_trip(f"{month}-05 10:00", zone)], YELLOW.columns
        )

    def republish_unnoticeably(self, month, zone):
        """Overwrite the month's file, preserving its name, size and modification time."""
        original_stat = self.path(month).stat()
        self.publish(month, zone)
        os.utime(
            self.path(month), ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )
        assert self.path(month).stat().st_size == original_stat.st_size

    def follow(self):
        return follow_lake(self.spark, self.raw_root, self.table.root)

    def watch(self, trigger=Pace()):
        return aggregate_arrivals(
            self.spark, self.raw_root, self.table.root, self.state, pace=trigger
        )

    def zones(self):
        return sorted(
            collect_row_counts(self.table.read(), "month", "pulocationid").elements()
        )


@pytest.fixture
def lake(spark, tmp_path):
    lake = ExternalLake(spark, tmp_path)
    lake.publish(NOVEMBER, 1)
    lake.publish(DECEMBER, 2)
    return lake


def get_changed_month_statuses(reports):
    return {
        report.month: report.status for report in reports if report.status != UNCHANGED
    }


@pytest.mark.parametrize("run", [ExternalLake.follow, ExternalLake.watch])
def test_detects_overwrite_with_same_size_and_mtime(lake, run):
    assert get_changed_month_statuses(run(lake)) == {NOVEMBER: ADDED, DECEMBER: ADDED}
    november_mtimes = get_file_mtimes(lake.table.folder(NOVEMBER))
    lake.republish_unnoticeably(DECEMBER, 3)
    raw_mtimes = get_file_mtimes(lake.raw_root)
    assert get_changed_month_statuses(run(lake)) == {DECEMBER: REFRESHED}
    assert (
        lake.zones() == [(11, 1), (12, 3)]
        and get_changed_month_statuses(run(lake)) == {}
    )
    assert get_file_mtimes(lake.table.folder(NOVEMBER)) == november_mtimes
    assert get_file_mtimes(lake.raw_root) == raw_mtimes


def test_batch_and_streaming_refresh_share_processed_state(lake):
    lake.follow()
    assert lake.watch() == []
    lake.publish(DECEMBER, 3)
    assert lake.watch() == [AggregationReport(DECEMBER, REFRESHED, 1, 0)]
    assert get_changed_month_statuses(lake.follow()) == {}


def test_running_stream_detects_overwritten_file(spark, lake):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not (result := condition()) and time.monotonic() < deadline:
            time.sleep(0.1)
        return result

    def republish():
        try:
            initial_metadata = wait_for(lambda: lake.table.note(DECEMBER))
            staging_path = Path(lake.state).with_name("draft.parquet")
            write_parquet(
                staging_path, [make_trip("2021-12-05 10:00", 3)], YELLOW.columns
            )
            staging_path.replace(lake.path(DECEMBER))
            wait_for(lambda: lake.table.note(DECEMBER) not in ({}, initial_metadata))
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    run_concurrently(
        spark, lambda task: task(), [lambda: lake.watch(Pace("1 second")), republish]
    )
    assert lake.zones() == [(11, 1), (12, 3)]


def test_file_replaced_mid_run_is_detected_by_next_run(lake):
    write_summary = aggregation.write_summary

    def write_stale_summary(trips, *args, **kwargs):
        stale_trips = trips.checkpoint()
        lake.republish_unnoticeably(DECEMBER, 3)
        return write_summary(stale_trips, *args, **kwargs)

    with patch.object(aggregation, "write_summary", write_stale_summary):
        lake.follow()
    assert lake.zones() == [(11, 1), (12, 2)]
    assert get_changed_month_statuses(lake.follow()) == {
        DECEMBER: REFRESHED
    } and lake.zones() == [(11, 1), (12, 3)]


def test_interrupted_refresh_is_rerun_even_if_original_file_is_restored(lake):
    lake.follow()
    lake.republish_unnoticeably(DECEMBER, 3)
    with stopped_after_commit():
        lake.follow()
    lake.republish_unnoticeably(DECEMBER, 2)
    assert get_changed_month_statuses(lake.follow()) == {
        DECEMBER: REFRESHED
    } and lake.zones() == [(11, 1), (12, 2)]


def test_republished_month_without_valid_trips_clears_partition(spark, lake):
    lake.follow()
    drifted_schema = YELLOW_CORE_COLUMNS.replace(
        "passenger_count double", "passenger_count int"
    )
    write_parquet(lake.path(DECEMBER), [make_trip("2009-01-01 00:00")], drifted_schema)
    reports = lake.follow()
    assert reports == [
        AggregationReport(NOVEMBER, UNCHANGED),
        AggregationReport(DECEMBER, REFRESHED, 0, 1),
    ]
    assert collect_row_counts(
        build_refresh_report(spark, reports, lake.table.root)
    ) == Counter([(2021, 11, UNCHANGED, 1, 1, 2.0), (2021, 12, REFRESHED, 0, 0, None)])


@pytest.mark.parametrize("run", [ExternalLake.follow, ExternalLake.watch])
def test_corrupt_partition_keeps_its_aggregates_and_does_not_block_others(lake, run):
    run(lake)
    january = Month(2022, 1)
    lake.publish(DECEMBER, 3)
    lake.publish(january, 4)
    # Deliberately not Parquet.
    corrupt_path = lake.path(NOVEMBER).with_name("z.parquet")
    corrupt_path.write_text("not a table")
    with pytest.raises(
        AggregationFailed, match="^2021-11 in .*z.parquet can't be read$"
    ) as exc_info:
        run(lake)
    assert get_changed_month_statuses(exc_info.value.reports) == {
        NOVEMBER: FAILED,
        DECEMBER: REFRESHED,
        january: ADDED,
    }
    assert lake.zones() == [(1, 4), (11, 1), (12, 3)]
    write_parquet(corrupt_path, [make_trip("2021-11-06 10:00", 5)], YELLOW.columns)
    assert (
        get_changed_month_statuses(run(lake)) == {NOVEMBER: REFRESHED}
        and (11, 5) in lake.zones()
    )


def test_error_lists_all_months_with_unreadable_files_or_missing_columns(lake):
    write_parquet(lake.path(DECEMBER), [{"fare_amount": 1.0}], "fare_amount double")
    for month in (Month(2022, 1), Month(2022, 2)):
        lake.publish(month, 1)
        # Deliberately truncate the file.
        lake.path(month).write_bytes(lake.path(month).read_bytes()[:-20])
    error_pattern = "^2021-12 in .*lacks tpep_pickup_datetime.*; 2022-01, 2022-02 in .*can't be read$"
    with pytest.raises(MonthUnusable, match=error_pattern):
        lake.follow()
