"""Tests for staging monthly partitions as drafts and then publishing them."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from curbline.months import Month
from curbline.sources.errors import MonthWriteIncomplete
from curbline.sources.files import FileSystemClient
from curbline.sources.tables import MonthlyTable
from tests.builders import get_file_mtimes, stopped_after_commit

JANUARY, FEBRUARY = Month(2022, 1), Month(2022, 2)


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(2), [JANUARY])
    return table


def ids(df):
    return sorted(row.id for row in df.collect())


def data_files(directory):
    return sorted(path.name for path in Path(directory).glob("part-*"))


def test_unpublished_draft_is_invisible_to_readers_and_cleaned_up(spark, table):
    mtimes_before = get_file_mtimes(table.root)
    with table.draft(spark.range(5, 8), JANUARY) as draft:
        assert draft.row_count == 3 and ids(draft.read()) == [5, 6, 7]
        assert ids(table.read()) == ids(spark.read.parquet(table.root)) == [0, 1]
    assert get_file_mtimes(table.root) == mtimes_before


def test_publish_moves_staged_files_into_new_partition(spark, table):
    with table.draft(spark.range(5, 8), FEBRUARY) as draft:
        staged_files = data_files(draft.folder)
        table.publish(draft, {"by": "test"})
    assert data_files(table.folder(FEBRUARY)) == staged_files
    assert ids(table.read()) == [0, 1, 5, 6, 7] and table.note(FEBRUARY) == {
        "by": "test"
    }


@pytest.mark.parametrize(
    "month", [JANUARY, FEBRUARY], ids=["stored month", "new month"]
)
@pytest.mark.parametrize("stop", [5, 8], ids=["no rows", "rows"])
def test_publish_overwrites_entire_partition(spark, table, month, stop):
    with table.draft(spark.range(5, stop), month) as draft:
        table.publish(draft)
    assert (
        ids(table.read([month])) == list(range(5, stop)) and draft.row_count == stop - 5
    )
    assert get_file_mtimes(f"{table.root}/_incoming") == {}


def test_crash_after_rename_leaves_partition_incomplete(spark, table):
    with stopped_after_commit(), table.draft(spark.range(3), FEBRUARY) as draft:
        table.publish(draft)
    with pytest.raises(MonthWriteIncomplete, match="2022-02"):
        table.read()


def test_move_does_not_leave_source_nested_in_concurrently_created_target(spark, table):
    fs_client = FileSystemClient(spark)
    fs, target = fs_client.resolve(table.folder(JANUARY))
    exists_results = iter([False])
    stale_fs = Mock(mkdirs=fs.mkdirs, rename=fs.rename)
    stale_fs.exists = lambda path: next(exists_results, True) and fs.exists(path)
    with table.draft(spark.range(5, 8), JANUARY) as draft:
        with patch.object(fs_client, "resolve", return_value=(stale_fs, target)):
            assert not fs_client.move_if_free(draft.folder, table.folder(JANUARY))
        assert ids(draft.read()) == [5, 6, 7] and ids(table.read()) == [0, 1]
