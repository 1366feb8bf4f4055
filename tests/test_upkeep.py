"""Tests for compaction, syncing from an external lake, and quarantining incomplete revisions."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from curbline.feeds import YELLOW
from curbline.months import Month
from curbline.plans.aggregation import AggregationReport
from curbline.plans.compaction import CompactionReport, compact
from curbline.plans.following import ADDED, REFRESHED, UNCHANGED, follow_lake
from curbline.plans.publishing import CoverageResult, publish_revisions
from curbline.plans.reissues import land_editions
from curbline.sources.errors import MonthUnusable
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MonthlyTable
from tests.builders import (
    get_file_mtimes,
    make_df,
    collect_row_counts,
    stopped_after_commit,
    make_trip,
    write_parquet,
)

NOVEMBER = Month(2021, 11)
DECEMBER = Month(2021, 12)
JANUARY = Month(2022, 1)


def make_revision_df(spark, revision, num_days):
    rows = [
        make_trip(datetime(2021, 11, day), revision=revision)
        for day in range(1, num_days + 1)
    ]
    rows += [
        make_trip(pickup, file="2021-11", revision=revision)
        for pickup in (None, "2021-12-30")
    ]
    return make_df(spark, rows, f"{YELLOW.delivery_columns}, revision int")


@pytest.fixture
def pieces(spark, tmp_path):
    """Create three monthly partitions: five small files, one oversized file, and files within limits."""
    table = MonthlyTable(spark, str(tmp_path / "raw"))
    for month, rows_per_file in {
        NOVEMBER: [1] * 5,
        DECEMBER: [7],
        JANUARY: [3, 1],
    }.items():
        for file_index, num_rows in enumerate(rows_per_file):
            rows = [make_trip(datetime(*month, 1 + file_index))] * num_rows
            write_parquet(
                Path(table.folder(month), f"{file_index}.parquet"), rows, YELLOW.columns
            )
    return table


def test_compaction_rewrites_only_partitions_outside_limits(spark, pieces):
    expected_rows = collect_row_counts(pieces.read())
    january_mtimes = get_file_mtimes(pieces.folder(JANUARY))
    assert compact(spark, pieces.root, 3) == [
        CompactionReport(NOVEMBER, 5, 5, 2),
        CompactionReport(DECEMBER, 7, 1, 3),
        CompactionReport(JANUARY, 4, 2, 2),
    ]
    assert collect_row_counts(pieces.read()) == expected_rows
    assert get_file_mtimes(pieces.folder(JANUARY)) == january_mtimes
    assert get_file_mtimes(f"{pieces.root}/_compaction") == {}
    mtimes_before = get_file_mtimes(pieces.root)
    compact(spark, pieces.root, 3)
    assert get_file_mtimes(pieces.root) == mtimes_before


def test_partition_lost_during_swap_is_restored_from_staging(spark, pieces):
    expected_rows = collect_row_counts(pieces.read())
    with stopped_after_commit():
        compact(spark, pieces.root, 3)
    for path in Path(pieces.folder(NOVEMBER)).iterdir():
        path.unlink()
    with pytest.raises(MonthUnusable, match="2021-11"):
        pieces.read()
    compact(spark, pieces.root, 3)
    assert collect_row_counts(pieces.read()) == expected_rows


def test_compaction_preserves_partition_revision(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    land_editions(make_revision_df(spark, 2, 10).repartition(3), table.root)
    assert compact(spark, table.root) == [CompactionReport(NOVEMBER, 12, 3, 1)]
    assert table.revision(NOVEMBER) == 2


def test_syncs_from_external_lake_without_modifying_it(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    analytical_root = str(tmp_path / "analytical")
    schema = """TPEP_PICKUP_DATETIME string, tpep_dropoff_datetime string, PULocationID int,
        DOLocationID int"""
    string_timestamp_rows = [
        {"TPEP_PICKUP_DATETIME": pickup, "tpep_dropoff_datetime": "", "PULocationID": 7}
        for pickup in ("2021-11-05 10:00:00", " 2021-11-05 10:00:00")
    ]
    write_parquet(
        lake_dir / "year=2021/month=11/a.parquet", string_timestamp_rows, schema
    )
    assert follow_lake(spark, str(lake_dir), analytical_root) == [
        AggregationReport(NOVEMBER, ADDED, 1, 1)
    ]

    december_path = lake_dir / "year=2021/month=12/a.parquet"
    unchanged_reports = [
        AggregationReport(NOVEMBER, UNCHANGED),
        AggregationReport(DECEMBER, UNCHANGED),
    ]
    for num_rows, action in ((1, ADDED), (2, REFRESHED)):
        write_parquet(
            december_path, [make_trip("2021-12-05 10:00")] * num_rows, YELLOW.columns
        )
        mtimes_before = get_file_mtimes(lake_dir)
        december_report = AggregationReport(DECEMBER, action, 1, 0)
        assert follow_lake(spark, str(lake_dir), analytical_root) == [
            unchanged_reports[0],
            december_report,
        ]
        assert (
            follow_lake(spark, str(lake_dir), analytical_root) == unchanged_reports
            and get_file_mtimes(lake_dir) == mtimes_before
        )
    summary_df = get_analytical_table(spark, analytical_root).read()
    assert collect_row_counts(summary_df, "month", "pulocationid", "qty") == Counter(
        [(11, 7, 1), (12, 10, 2)]
    )

    # Simulate a corrupt Parquet file.
    december_path.write_bytes(b"not parquet")
    with pytest.raises(MonthUnusable, match="2021-12"):
        follow_lake(spark, str(lake_dir), analytical_root)


def test_incomplete_revision_is_quarantined(spark, tmp_path):
    raw_table = MonthlyTable(spark, str(tmp_path / "raw"))
    quarantine_root = str(tmp_path / "held")
    assert publish_revisions(
        make_revision_df(spark, 1, 27), raw_table.root, quarantine_root
    ) == [CoverageResult(NOVEMBER, 1, 29, 27, True)]
    mtimes_before = get_file_mtimes(raw_table.root)
    for _ in range(2):
        incoming_df = make_revision_df(spark, 2, 26).union(
            make_revision_df(spark, 1, 27)
        )
        assert publish_revisions(incoming_df, raw_table.root, quarantine_root)[
            1
        ] == CoverageResult(NOVEMBER, 2, 28, 26, False)
    assert get_file_mtimes(raw_table.root) == mtimes_before
    assert collect_row_counts(
        spark.read.parquet(quarantine_root), "revision", "covered_days"
    ) == {(2, 26): 28}

    publish_revisions(
        make_revision_df(spark, 2, 26),
        raw_table.root,
        quarantine_root,
        required_share=0.8,
    )
    assert collect_row_counts(raw_table.read(), "revision") == {(2,): 28}


def test_published_revision_preserves_columns_not_in_feed_schema(spark, tmp_path):
    raw_table = MonthlyTable(spark, str(tmp_path / "raw"))
    incoming_df = make_revision_df(spark, 1, 30).withColumns(
        {"cbd_fee": lit(0.75), "meter.model": lit("M2")}
    )
    publish_revisions(incoming_df, raw_table.root, str(tmp_path / "held"))
    assert collect_row_counts(
        raw_table.read(), "revision", "cbd_fee", "`meter.model`"
    ) == {(1, 0.75, "M2"): 32}
