"""Test schema drift (columns, types and name casing) across files in a partition or delivery."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from curbline.feeds import FILE_NAME, YELLOW, YELLOW_CORE_COLUMNS, file_name
from curbline.months import Month
from curbline.plans.compaction import CompactionReport, compact
from curbline.plans.following import follow_lake
from curbline.plans.landing import FAILED, FeedLoader
from curbline.sources.errors import MonthUnusable
from curbline.sources.files import FileSystemClient
from curbline.sources.raw import get_analytical_table, read_summary
from curbline.sources.tables import MonthlyTable
from tests.builders import get_file_mtimes, collect_row_counts, make_trip, write_parquet

MARCH, APRIL = Month(2022, 3), Month(2022, 4)
STRING_TIMESTAMP_COLUMNS = YELLOW_CORE_COLUMNS.replace("timestamp_ntz", "string")

# Three part files for one month as (row, schema) pairs, followed by the expected merged result.
SCHEMA_DRIFT_FILES = [
    ({"zone": 1, "riders": 2}, "zone int, riders bigint"),
    ({"ZONE": 2**40, "riders": 0.5}, "ZONE bigint, riders double"),
    ({"meter.model": "M2", "zone": 3}, "`meter.model` string, zone smallint"),
]
SCHEMA_DRIFT_ROWS = Counter([(1, 2.0, None), (2**40, 0.5, None), (3, None, "M2")])
SCHEMA_DRIFT_TYPES = [
    ("zone", "bigint"),
    ("riders", "double"),
    ("meter.model", "string"),
]

# Part files with no lossless common type, keyed by the expected error message.
SCHEMA_CONFLICT_CASES = {
    "n is stored as bigint and as string": [
        ({"n": 1}, "n bigint"),
        ({"n": "01"}, "n string"),
    ],
    f"n holds {2**53 + 1}": [({"n": 2**53 + 1}, "n bigint"), ({"n": 0.5}, "n double")],
    f"n holds {2**63 - 1}": [({"n": 2**63 - 1}, "n bigint"), ({"n": 0.5}, "n float")],
}


def write_part_files(directory, part_files):
    for index, (row, schema) in enumerate(part_files):
        write_parquet(Path(directory, f"{index}.parquet"), [row], schema)


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path / "table"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that lands part files as the March delivery and returns (report, raw table)."""

    def land_part_files(part_files, **options):
        write_part_files(tmp_path / file_name(YELLOW, MARCH), part_files)
        paths = (f"{tmp_path}/{FILE_NAME}", f"{tmp_path}/lake")
        loader = FeedLoader(spark, YELLOW, *paths, retries=0, **options)
        return loader.settle([MARCH])[0], loader.raw

    return land_part_files


def test_read_includes_column_added_in_later_file(table):
    write_part_files(
        table.folder(MARCH),
        [({"a": 1}, "a int"), ({"a": 2, "fee": 3}, "a int, fee int")],
    )
    assert collect_row_counts(table.read().drop("year", "month")) == Counter(
        [(1, None), (2, 3)]
    )


def test_landing_includes_column_added_in_later_file(land):
    _, raw_table = land([({"a": 1}, "a int"), ({"a": 2, "fee": 3}, "a int, fee int")])
    assert collect_row_counts(raw_table.read()) == Counter(
        [(1, None, 2022, 3), (2, 3, 2022, 3)]
    )


def test_each_file_in_partition_is_read_with_its_own_schema(table):
    write_part_files(table.folder(MARCH), SCHEMA_DRIFT_FILES)
    write_part_files(table.folder(APRIL), SCHEMA_DRIFT_FILES[:1])
    columns = ("zone", "riders", "`meter.model`")
    assert collect_row_counts(table.read([MARCH]), *columns) == SCHEMA_DRIFT_ROWS
    assert collect_row_counts(table.read(), "month", "zone") == Counter(
        [(3, 1), (3, 2**40), (3, 3), (4, 1)]
    )


def test_reads_per_file_footers_only_for_mixed_schema_partitions(table):
    for month in Month(2022, 1).through(Month(2022, 6)):
        write_part_files(
            table.folder(month),
            SCHEMA_DRIFT_FILES if month == MARCH else SCHEMA_DRIFT_FILES[:1] * 3,
        )
    footer_patch = patch.object(
        FileSystemClient,
        "parquet_footer",
        autospec=True,
        side_effect=FileSystemClient.parquet_footer,
    )
    with footer_patch as footer_spy:
        assert table.read().count() == 18
    opened_paths = {Path(call.args[1]) for call in footer_spy.call_args_list}
    assert {path.parent.name for path in opened_paths if path.name != "0.parquet"} == {
        "month=3"
    }


def test_read_handles_day_partitions_and_glob_characters_in_file_names(table):
    partition_dir = Path(table.folder(MARCH))
    write_parquet(partition_dir / "day=5/a[1].parquet", [{"n": 1}], "n bigint")
    write_parquet(partition_dir / "day=5/a1.parquet", [{"n": 2.5}], "n double")
    write_parquet(partition_dir / "day=6/a.parquet", [{"n": 3}], "n bigint")
    assert collect_row_counts(table.read(), "day", "n") == Counter(
        [(5, 1.0), (5, 2.5), (6, 3.0)]
    )


def test_read_fails_fast_and_names_corrupt_file_after_valid_file(table):
    write_part_files(table.folder(MARCH), SCHEMA_DRIFT_FILES[:1])
    # Deliberately not Parquet.
    Path(table.folder(MARCH), "late.parquet").write_text("not a table")
    with pytest.raises(
        MonthUnusable, match="^2022-03 in .*: late.parquet can't be read$"
    ):
        table.read()


def test_aggregates_trips_with_mixed_string_and_typed_timestamps(
    spark, tmp_path, table
):
    typed_trip = make_trip("2022-03-05 10:00", passenger_count=1)
    string_trip = {
        **typed_trip,
        YELLOW.pickup: "2022-03-05 10:30:00",
        YELLOW.dropoff: "",
    }
    part_files = [
        (typed_trip, YELLOW.columns),
        ({**string_trip, "passenger_count": 2}, STRING_TIMESTAMP_COLUMNS),
    ]
    write_part_files(table.folder(MARCH), part_files)
    follow_lake(spark, table.root, f"{tmp_path}/analytical")
    summary_df = get_analytical_table(spark, f"{tmp_path}/analytical").read()
    assert collect_row_counts(summary_df, "hour", "qty", "avg_passenger_count") == {
        (10, 2, 1.5): 1
    }


def test_file_from_another_feed_is_rejected_instead_of_filtered_out(
    spark, tmp_path, table
):
    other_feed_file = (
        {"pickup_datetime": datetime(2022, 3, 5)},
        "pickup_datetime timestamp_ntz",
    )
    write_part_files(
        table.folder(MARCH),
        [(make_trip("2022-03-05 10:00"), YELLOW.columns), other_feed_file],
    )
    with pytest.raises(MonthUnusable, match="2022-03 in .*not a yellow delivery"):
        follow_lake(spark, table.root, f"{tmp_path}/analytical")


def test_read_summary_handles_mixed_numeric_types(spark, table):
    columns = ("day", "hour", "dow", "pulocationid", "dolocationid", "qty")
    part_files = [
        (
            dict.fromkeys(columns, value),
            ", ".join(f"{name} {dtype}" for name in columns),
        )
        for value, dtype in enumerate(("int", "bigint", "double"), 1)
    ]
    write_part_files(table.folder(MARCH), part_files)
    summary_df = read_summary(spark, table.root).select("hour", "qty")
    assert summary_df.dtypes == [("hour", "int"), ("qty", "bigint")]
    assert collect_row_counts(summary_df) == Counter([(1, 1), (2, 2), (3, 3)])


def test_delivery_with_schema_drift_lands_with_unified_schema(land):
    report, raw_table = land(SCHEMA_DRIFT_FILES)
    landed_df = raw_table.read().drop("year", "month")
    assert (report.rows, landed_df.dtypes, collect_row_counts(landed_df)) == (
        3,
        SCHEMA_DRIFT_TYPES,
        SCHEMA_DRIFT_ROWS,
    )
    assert (
        len(
            {
                str(pq.read_schema(p))
                for p in Path(raw_table.folder(MARCH)).glob("part-*")
            }
        )
        == 1
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("complaint", SCHEMA_CONFLICT_CASES)
def test_rejects_delivery_that_requires_lossy_cast(land, setting, ansi, complaint):
    setting("spark.sql.ansi.enabled", ansi)
    report, raw_table = land(SCHEMA_CONFLICT_CASES[complaint])
    assert (
        report.status == FAILED
        and complaint in report.error
        and raw_table.months() == []
    )


def test_explicit_schema_resolves_type_conflicts(land):
    part_files = [({"n": 1}, "n bigint"), ({"N": "02"}, "N string")]
    _, raw_table = land(part_files, columns="n bigint")
    assert collect_row_counts(raw_table.read(), "n") == Counter([(1,), (2,)])


def test_compaction_preserves_values_under_schema_drift(spark, table):
    write_part_files(table.folder(MARCH), SCHEMA_DRIFT_FILES)
    assert compact(spark, table.root) == [CompactionReport(MARCH, 3, 3, 1)]
    compacted_df = spark.read.parquet(table.folder(MARCH))
    assert (compacted_df.dtypes, collect_row_counts(compacted_df)) == (
        SCHEMA_DRIFT_TYPES,
        SCHEMA_DRIFT_ROWS,
    )


def test_lossy_compaction_is_rejected_without_blocking_other_partitions(spark, table):
    expected_error = f"n holds {2**53 + 1}"
    write_part_files(table.folder(MARCH), SCHEMA_CONFLICT_CASES[expected_error])
    write_part_files(
        table.folder(APRIL), [({"n": 2**60}, "n bigint"), ({"n": 0.5}, "n double")]
    )
    march_mtimes = get_file_mtimes(table.folder(MARCH))
    with pytest.raises(MonthUnusable, match=f"^2022-03 in .*{expected_error}"):
        compact(spark, table.root)
    assert (
        get_file_mtimes(table.folder(MARCH)) == march_mtimes
        and get_file_mtimes(f"{table.root}/_compaction") == {}
    )
    assert table.file_count(APRIL) == 1
    assert collect_row_counts(table.read([APRIL]), "n") == Counter([(2**60,), (0.5,)])
