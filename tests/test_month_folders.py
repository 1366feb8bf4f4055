"""Test that month partitions resolve correctly when another tool zero-pads their directory names."""

from collections import Counter
from pathlib import Path

import pytest

from curbline.frames import create_small_df
from curbline.months import Month
from curbline.plans.compaction import CompactionReport, compact
from curbline.sources.errors import MonthWriteIncomplete, MonthUnusable
from curbline.sources.tables import MonthlyTable
from tests.builders import (
    get_file_mtimes,
    collect_row_counts,
    stopped_after_commit,
    write_parquet,
)

COLUMNS = "value bigint, year int, month int"
MARCH, APRIL, MAY = Month(2022, 3).through(Month(2022, 5))
ZERO_PADDED_PARTITIONS = ["year=2022/month=03", "year=2022/month=04"]


@pytest.fixture
def rows(spark):
    return lambda *values, columns=COLUMNS: create_small_df(spark, values, columns)


@pytest.fixture
def table(spark, tmp_path):
    for name, value in (("month=03/a", 1), ("month=03/b", 2), ("month=04/a", 3)):
        write_parquet(
            tmp_path / f"year=2022/{name}.parquet", [{"value": value}], "value bigint"
        )
    return MonthlyTable(spark, str(tmp_path))


def list_partition_dirs(table):
    return sorted(
        str(path.relative_to(table.root)) for path in Path(table.root).glob("year=*/*")
    )


def read_sorted_rows(table, months=None):
    return sorted(collect_row_counts(table.read(months), "month", "value").elements())


def test_zero_padded_partition_is_replaced_in_place(table, rows):
    april_mtimes = get_file_mtimes(table.folder(APRIL))
    assert table.replace(rows((9, 2022, 3)), [MARCH]) == {MARCH: 1}
    assert (
        list_partition_dirs(table) == ZERO_PADDED_PARTITIONS
        and get_file_mtimes(table.folder(APRIL)) == april_mtimes
    )
    assert read_sorted_rows(table) == [(3, 9), (4, 3)] and read_sorted_rows(
        table, [MARCH]
    ) == [(3, 9)]


def test_single_write_replaces_truncates_and_adds_partitions_with_mixed_padding(
    table, rows
):
    row_counts = table.replace(rows((8, 2022, 3), (9, 2022, 5)), [MARCH, APRIL, MAY])
    assert row_counts == {MARCH: 1, APRIL: 0, MAY: 1}
    assert list_partition_dirs(table) == [*ZERO_PADDED_PARTITIONS, "year=2022/month=5"]
    assert read_sorted_rows(table) == [(3, 8), (5, 9)]


def test_dynamic_overwrite_resolves_zero_padded_partitions(table, rows):
    assert table.overwrite(rows((8, 2022, 3), (9, 2022, 5))) == {MARCH: 1, MAY: 1}
    assert list_partition_dirs(table) == [*ZERO_PADDED_PARTITIONS, "year=2022/month=5"]
    assert read_sorted_rows(table) == [(3, 8), (4, 3), (5, 9)]


def test_replaces_day_partitions_under_zero_padded_year_and_month(
    spark, tmp_path, rows
):
    for day in (5, 6):
        path = tmp_path / f"year=02022/month=003/day={day}/a.parquet"
        write_parquet(path, [{"value": day}], "value bigint")
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_slices(
        rows((9, 2022, 3, 5), columns=f"{COLUMNS}, day int"), [(2022, 3, 5)]
    )
    assert (
        list_partition_dirs(table) == ["year=02022/month=003"]
        and table.file_count(MARCH) == 2
    )
    assert collect_row_counts(table.read([MARCH]), "day", "value") == Counter(
        [(5, 9), (6, 6)]
    )


def test_zero_padded_partition_is_compacted_in_place_after_interruption(spark, table):
    with stopped_after_commit():
        compact(spark, table.root)
    with pytest.raises(MonthWriteIncomplete, match="2022-03"):
        table.read()
    assert compact(spark, table.root) == [
        CompactionReport(MARCH, 2, 1, 1),
        CompactionReport(APRIL, 1, 1, 1),
    ]
    assert list_partition_dirs(table) == ZERO_PADDED_PARTITIONS and read_sorted_rows(
        table
    ) == [(3, 1), (3, 2), (4, 3)]


def test_duplicate_partition_dirs_block_reads_and_writes(tmp_path, table, rows):
    write_parquet(
        tmp_path / "year=2022/month=3/a.parquet", [{"value": 7}], "value bigint"
    )
    mtimes_before = get_file_mtimes(tmp_path)
    operations = (
        table.read,
        table.months,
        lambda: table.read([MARCH]),
        lambda: table.replace(rows((9, 2022, 3)), [MARCH]),
        lambda: table.overwrite(rows((9, 2022, 3))),
    )
    for operation in operations:
        with pytest.raises(MonthUnusable, match="2022-03 is stored twice"):
            operation()
    assert (
        read_sorted_rows(table, [APRIL]) == [(4, 3)]
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_empty_duplicate_partition_dir_is_ignored(tmp_path, table, rows):
    (tmp_path / "year=2022/month=3").mkdir()
    table.replace(rows((9, 2022, 3)), [MARCH])
    assert read_sorted_rows(table) == [(3, 9), (4, 3)] and table.folder(MARCH).endswith(
        "month=03"
    )


def test_year_partition_is_not_matched_by_suffix(tmp_path, table):
    write_parquet(
        tmp_path / "year=12022/month=3/a.parquet", [{"value": 7}], "value bigint"
    )
    assert read_sorted_rows(table, [MARCH]) == [(3, 1), (3, 2)]
