"""Tests for jobs that rewrite stored data: reissued months, late-arriving trips and validation."""

from collections import Counter

import pytest

from curbline.feeds import FHV, YELLOW_REISSUE_COLUMNS
from curbline.months import Month
from curbline.operators.editions import add_initial_revision
from curbline.plans.aggregation import WRITTEN, AggregationReport
from curbline.plans.curation import publish_unified, screen_trips
from curbline.plans.late_trips import merge_delivery, get_undated_table
from curbline.plans.reissues import land_editions, summarize_editions
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MonthlyTable
from tests.builders import (
    ZONE_COLUMNS,
    get_file_mtimes,
    make_df,
    collect_row_counts,
    stopped_after_commit,
    make_trip,
)

NOVEMBER = Month(2021, 11)
DECEMBER = Month(2021, 12)
JANUARY = Month(2022, 1)


@pytest.fixture
def first(spark):
    rows = [
        make_trip("2021-11-05 10:00", airport_fee=1.25),
        make_trip("2021-12-05 10:00", airport_fee=1.25),
    ]
    return add_initial_revision(make_df(spark, rows))


def make_reissue_df(spark, revision, pickup):
    rows = [make_trip(pickup, file="2021-12", revision=revision)]
    return make_df(
        spark, rows, f"{YELLOW_REISSUE_COLUMNS}, file_year int, file_month int"
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_keeps_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, first, order
):
    revision_dfs = [
        first,
        make_reissue_df(spark, 1, "2021-12-06 10:00"),
        make_reissue_df(spark, 2, "2021-12-07 10:00"),
    ]
    for revision in order:
        land_editions(revision_dfs[revision], str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert collect_row_counts(
        stored_df, "month", "revision", "passenger_count", "airport_fee"
    ) == Counter([(11, 0, 1.0, 1.25), (12, 2, 1.0, None)])


@pytest.mark.parametrize("apply", [land_editions, summarize_editions])
def test_rejects_older_revision_after_interrupted_write(spark, tmp_path, first, apply):
    table = MonthlyTable(spark, str(tmp_path))
    apply(make_reissue_df(spark, 1, "2021-12-06 10:00"), table.root)
    with stopped_after_commit():
        apply(make_reissue_df(spark, 3, "2021-12-08 10:00"), table.root)
    # Truncate the journal: recovery must not rely on revision 1's entry or a _SUCCESS marker.
    for path in (tmp_path / "_journal").glob("*2021-12.json*"):
        path.write_text("") if path.suffix == ".json" else path.unlink()
    (tmp_path / "year=2021/month=12/_SUCCESS").touch()

    apply(first, table.root)
    assert not apply(make_reissue_df(spark, 2, "2021-12-07 10:00"), table.root)
    assert collect_row_counts(
        spark.read.parquet(table.root), "month", "revision"
    ) == Counter([(11, 0), (12, 3)])
    assert apply(make_reissue_df(spark, 3, "2021-12-08 10:00"), table.root)
    assert collect_row_counts(table.read(), "month", "revision") == Counter(
        [(11, 0), (12, 3)]
    )


def test_reissue_rewrites_only_its_partition_and_is_idempotent(spark, tmp_path, first):
    raw_table = MonthlyTable(spark, str(tmp_path))
    reissue_df = make_reissue_df(spark, 1, "2021-12-06 10:00")
    land_editions(first, raw_table.root)
    november_mtimes = get_file_mtimes(raw_table.folder(NOVEMBER))
    assert land_editions(reissue_df, raw_table.root) == {DECEMBER: 1}
    assert get_file_mtimes(raw_table.folder(NOVEMBER)) == november_mtimes
    mtimes_before = get_file_mtimes(raw_table.root)
    assert land_editions(reissue_df, raw_table.root) == {}
    assert get_file_mtimes(raw_table.root) == mtimes_before


def test_revision_without_valid_trips_clears_partition_and_blocks_older_revisions(
    spark, tmp_path, first
):
    table = get_analytical_table(spark, str(tmp_path), "revision int")
    summarize_editions(first, table.root)
    reports = summarize_editions(
        make_reissue_df(spark, 2, "2009-01-01 00:00"), table.root
    )
    assert reports == [AggregationReport(DECEMBER, WRITTEN, 0, 1)]
    assert (
        summarize_editions(make_reissue_df(spark, 1, "2021-12-06 10:00"), table.root)
        == []
    )
    assert collect_row_counts(table.read(), "month", "revision") == Counter([(11, 0)])


LATE_TRIPS = [
    make_trip("2021-11-05 10:00"),
    make_trip("2021-12-31 23:10", trip_distance=1.0),
    make_trip("2021-12-31 23:20", trip_distance=None),
    make_trip("2021-12-31 23:50", file="2022-01", trip_distance=4.0, lasts=None),
    make_trip("2022-01-05 10:00"),
    make_trip(None, file="2022-01"),
]


@pytest.mark.parametrize("order", [(DECEMBER, JANUARY), (JANUARY, DECEMBER)])
def test_late_trips_are_merged_into_their_pickup_hour(spark, tmp_path, order):
    deliveries = make_df(spark, LATE_TRIPS)
    state_dir = str(tmp_path / "state")
    table = get_analytical_table(spark, str(tmp_path / "table"), "stray_rows bigint")
    merge_delivery(deliveries, NOVEMBER, table.root, state_dir)
    november_mtimes = get_file_mtimes(table.folder(NOVEMBER))
    reports = {
        m: merge_delivery(deliveries, m, table.root, state_dir)
        for m in (*order, order[0])
    }

    assert collect_row_counts(
        table.read(), "month", "qty", "avg_trip_distance", "stray_rows"
    ) == Counter([(11, 1, 2.0, 0), (12, 2, 2.5, 1), (1, 1, 2.0, 0)])
    assert reports[JANUARY].months_rewritten == [DECEMBER, JANUARY]
    assert reports[JANUARY].trips_set_aside == 1
    assert get_undated_table(deliveries, state_dir).read().count() == 1
    assert get_file_mtimes(table.folder(NOVEMBER)) == november_mtimes


def test_merging_corrected_delivery_retracts_removed_trips(spark, tmp_path):
    table = get_analytical_table(spark, str(tmp_path / "table"))
    state_dir = str(tmp_path / "state")
    merge_delivery(make_df(spark, LATE_TRIPS), JANUARY, table.root, state_dir)
    report = merge_delivery(
        make_df(spark, [make_trip("2022-01-09 10:00")]), JANUARY, table.root, state_dir
    )
    assert collect_row_counts(table.read(), "month", "day") == Counter([(1, 9)])
    assert report.trips_set_aside == 0


def test_revalidation_overwrites_accepted_and_quarantined_partitions(spark, tmp_path):
    zones = make_df(spark, [{"locationid": 10}], ZONE_COLUMNS)
    rows = [
        make_trip("2021-11-05 10:00", origin=None),
        make_trip("2021-12-05 10:00", origin=999),
        make_trip("2021-12-05 10:00", destination=None, lasts=None, fare_amount=-1.0),
    ]
    tables = screen_trips(make_df(spark, rows), zones, str(tmp_path))
    reasons = collect_row_counts(tables.quarantined.read(), "reason")
    assert reasons == Counter([("no_origin",), ("unknown_origin",)])
    assert set(tables.accepted.read().columns) >= {"airport_fee", "vendorid"}

    tables = screen_trips(
        make_df(spark, [make_trip("2021-12-06 10:00")] * 2), zones, str(tmp_path)
    )
    assert collect_row_counts(tables.quarantined.read(), "month") == Counter([(11,)])
    assert collect_row_counts(tables.accepted.read(), "month") == Counter(
        [(12,), (12,)]
    )


def test_unified_table_overwrites_only_matching_dataset_and_month(spark, tmp_path):
    yellow = make_df(
        spark, [make_trip("2021-11-05 10:00"), make_trip("2021-12-05 10:00")]
    )
    fhv_trip = {"dispatching_base_num": " b01 ", "file_year": 2021, "file_month": 12}
    fhv = make_df(spark, [fhv_trip], FHV.delivery_columns)
    publish_unified({"yellow": yellow, "fhv": fhv}, str(tmp_path))
    table = publish_unified(
        {"yellow": make_df(spark, [make_trip("2021-12-06 10:00")] * 2)}, str(tmp_path)
    )
    assert collect_row_counts(table, "dataset", "file_month", "base_number") == Counter(
        {("yellow", 11, None): 1, ("yellow", 12, None): 2, ("fhv", 12, "B01"): 1}
    )
