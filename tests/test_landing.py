from collections import Counter
from contextlib import nullcontext
from datetime import date, datetime
from unittest.mock import patch

import pytest

from curbline.feeds import FEEDS, FILE_NAME, YELLOW, YELLOW_CORE_COLUMNS, file_name
from curbline.months import Month, monthly_run_dates
from curbline.operators.trips import DELIVERY_KEYS
from curbline.plans.landing import (
    ALREADY_LANDED,
    LANDED,
    NOT_ON_OFFER,
    SUPERSEDED,
    FeedLoader,
    DeliveryNotFound,
    land_due_month,
    land_history,
    land_runs,
    restore_raw_table,
)
from curbline.plans.reissues import land_editions
from curbline.sources.archive import Archive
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
RUNS = monthly_run_dates(date(2022, 1, 1), date(2022, 3, 1))


class LandingHarness:
    """Provide a source directory and a target table root for landing tests."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder / "host"
        self.template = f"{self.folder}/{FILE_NAME}"
        self.root = str(folder / "lake")
        self.raw = MonthlyTable(spark, f"{self.root}/dataset/yellow")
        self.folder.mkdir()

    def offer(self, month, rows, schema=YELLOW.columns):
        write_parquet(self.folder / file_name(YELLOW, month), rows, schema)

    def offer_csv(self, month, text):
        (self.folder / file_name(YELLOW, month, month.year)).write_bytes(text.encode())

    def offer_garbage(self, month):
        # Synthetic test file, deliberately corrupt.
        (self.folder / file_name(YELLOW, month)).write_bytes(b"not parquet")

    def run(self, run_date):
        return land_due_month(self.spark, "yellow", run_date, self.template, self.root)

    def catch_up(self, **options):
        reports = land_runs(
            self.spark, "yellow", RUNS, self.template, self.root, **options
        )
        return [report.status for report in reports]


@pytest.fixture
def host(spark, tmp_path):
    harness = LandingHarness(spark, tmp_path)
    harness.offer(
        NOVEMBER,
        [
            make_trip("2021-11-05 10:00"),
            make_trip("2021-11-05 10:00"),
            make_trip("2008-01-01"),
        ],
    )
    harness.offer(JANUARY, [make_trip("2022-01-05 10:00")])
    return harness


def test_run_lands_due_month_in_delivery_month_partition(host, tmp_path):
    report = host.run(date(2022, 1, 31))
    assert (report.month, report.status, report.rows) == (NOVEMBER, LANDED, 3)
    assert collect_row_counts(host.raw.read(), "year", "month") == Counter(
        {(2021, 11): 3}
    )
    host.run(date(2022, 3, 1))
    assert (tmp_path / "lake/dataset/yellow/year=2022/month=1").is_dir()


def test_rerun_overwrites_only_its_own_partition(host):
    host.catch_up()
    january_mtimes = get_file_mtimes(host.raw.folder(JANUARY))
    host.offer(NOVEMBER, [make_trip("2021-11-06 10:00")])
    host.run(date(2022, 1, 1))
    assert host.raw.row_counts([NOVEMBER, JANUARY]) == {NOVEMBER: 1, JANUARY: 1}
    assert get_file_mtimes(host.raw.folder(JANUARY)) == january_mtimes


def test_failed_runs_leave_table_unchanged(host):
    host.catch_up()
    mtimes_before = get_file_mtimes(host.root)
    with pytest.raises(DeliveryNotFound):
        host.run(date(2022, 2, 1))
    host.offer_garbage(NOVEMBER)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        host.run(date(2022, 1, 1))
    assert get_file_mtimes(host.root) == mtimes_before


def test_backfill_reports_missing_months_and_is_idempotent(host):
    assert host.catch_up() == [LANDED, NOT_ON_OFFER, LANDED]
    mtimes_before = get_file_mtimes(host.root)
    assert host.catch_up() == [ALREADY_LANDED, NOT_ON_OFFER, ALREADY_LANDED]
    assert get_file_mtimes(host.root) == mtimes_before
    assert host.catch_up(replace=True) == [LANDED, NOT_ON_OFFER, LANDED]
    assert host.raw.read().count() == 4


def test_backfill_resumes_after_partial_failure(host):
    host.offer_garbage(DECEMBER)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        host.catch_up()
    assert host.raw.months() == [NOVEMBER, JANUARY]
    host.offer(DECEMBER, [make_trip("2021-12-05 10:00")])
    assert host.catch_up() == [ALREADY_LANDED, LANDED, ALREADY_LANDED]


def test_month_is_reloaded_after_incomplete_write(spark, host):
    with stopped_after_commit():
        restore_raw_table(
            make_df(spark, [make_trip("2021-11-05 10:00")]), host.raw.root
        )
    assert host.catch_up()[0] == LANDED
    assert host.raw.row_counts([NOVEMBER]) == {NOVEMBER: 3}


def test_lands_empty_file_with_arbitrary_schema(host):
    host.offer(DECEMBER, [], "Surprise string, nothing double")
    assert host.run(date(2022, 2, 1)).rows == 0
    expected = [
        ("Surprise", "string"),
        ("nothing", "double"),
        ("year", "int"),
        ("month", "int"),
    ]
    assert host.raw.read([DECEMBER]).dtypes == expected


def test_rejects_column_that_collides_with_partition_column(host):
    host.offer(DECEMBER, [{"Month": 3}], "Month int")
    with pytest.raises(ValueError, match="Month"):
        host.run(date(2022, 2, 1))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_feed_lands_unchanged(spark, tmp_path, sample, feed):
    delivery_df = (
        Archive(spark, sample)
        .deliveries(feed)
        .filter("file_year = 2021 AND file_month = 12")
    )
    delivery_df.drop(*DELIVERY_KEYS).write.parquet(
        str(tmp_path / file_name(feed, DECEMBER))
    )
    loader = FeedLoader(
        spark, feed.name, f"{tmp_path}/{FILE_NAME}", str(tmp_path / "lake")
    )
    loader.land(DECEMBER)
    assert loader.raw.read().dtypes[:-2] == delivery_df.dtypes[:-2]
    assert collect_row_counts(loader.raw.read()) == collect_row_counts(delivery_df)


# Synthetic CSV with deliberately malformed lines.
CSV = (
    "tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID\r\n"
    "2010-12-01 08:00:00 , 2010-12-01 08:10:00,7,8,1,2.5,-3,0.5\r\n"
    "\r\n"
    ",,,,,,,\n"
    "2010-12-01,2010-12-01 08:10:00,-7,8.0,one,1e3,€3,\n"
    "too,few\rfields\n"
    '"quoted, comma",2,3,4,5,6,7,8\n'
    " tpep_pickup_datetime ,b,c,d,e,f,g,h"
)


def test_csv_landing_casts_fields_and_quarantines_malformed_lines(spark, host):
    month = Month(2010, 12)
    host.offer_csv(month, CSV)
    loader = FeedLoader(spark, YELLOW, host.template, host.root, last_csv_year=2010)
    report = loader.land(month)
    assert (report.rows, report.other_lines) == (
        3,
        {"header": 2, "blank": 1, "broken": 2},
    )
    pickup = datetime(2010, 12, 1, 8)
    dropoff = datetime(2010, 12, 1, 8, 10)
    assert collect_row_counts(loader.raw.read().drop("year", "month")) == Counter(
        [
            (pickup, dropoff, 7, 8, 1.0, 2.5, -3.0, 0.5),
            (None,) * 8,
            (None, dropoff, *(None,) * 6),
        ]
    )
    assert collect_row_counts(loader.broken_lines.read()) == Counter(
        [("too,few\rfields", 2010, 12), ('"quoted, comma",2,3,4,5,6,7,8', 2010, 12)]
    )
    host.offer_csv(month, ",,,,,,,\n")
    assert loader.land(month).rows == 1
    assert loader.broken_lines.read().isEmpty()


def test_land_history_unifies_schema_and_selects_format_by_year(spark, host):
    legacy_schema = YELLOW_CORE_COLUMNS.replace("timestamp_ntz", "string")
    legacy_schema = legacy_schema.replace(
        "passenger_count double", "passenger_count int"
    )
    legacy_trip = {
        "tpep_pickup_datetime": "2011-01-02 03:04:05",
        "tpep_dropoff_datetime": "?",
    }
    for month in (Month(2010, 12), Month(2011, 1)):
        host.offer_csv(month, CSV)
        host.offer(month, [{**legacy_trip, "passenger_count": 2}], legacy_schema)
    land_history(
        spark, Month(2010, 11).through(NOVEMBER), host.template, host.root, 2010
    )
    landed_df = spark.read.parquet(host.raw.root)
    assert collect_row_counts(landed_df, "year", "file_format") == Counter(
        {(2010, "csv"): 3, (2011, "parquet"): 1, (2021, "parquet"): 3}
    )
    columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count")
    assert collect_row_counts(landed_df.filter("year = 2011"), *columns) == Counter(
        [(datetime(2011, 1, 2, 3, 4, 5), None, 2.0)]
    )


def test_restore_loads_only_requested_months_present_in_archive(spark, tmp_path):
    archived_df = make_df(
        spark, [make_trip("2021-11-05 10:00"), make_trip("2022-01-05 10:00")]
    )
    assert restore_raw_table(archived_df, str(tmp_path), [NOVEMBER, DECEMBER]) == [
        NOVEMBER
    ]
    assert MonthlyTable(spark, str(tmp_path)).months() == [NOVEMBER]


@pytest.mark.parametrize("ending", [nullcontext, stopped_after_commit])
def test_original_delivery_does_not_overwrite_later_revision(spark, host, ending):
    host.offer(DECEMBER, [make_trip("2021-12-05 10:00")])
    revision_df = make_df(
        spark,
        [make_trip("2021-12-06 10:00", revision=2)],
        f"{YELLOW.delivery_columns}, revision int",
    )
    with ending():
        land_editions(revision_df, host.raw.root)
    assert (
        FeedLoader(spark, YELLOW, host.template, host.root).land(DECEMBER).status
        == SUPERSEDED
    )
    assert (
        restore_raw_table(
            make_df(spark, [make_trip("2021-12-05 10:00")]), host.raw.root
        )
        == []
    )
    assert collect_row_counts(spark.read.parquet(host.raw.root), "revision") == Counter(
        [(2,)]
    )


def test_failed_csv_landing_leaves_quarantine_unchanged(spark, host):
    loader = FeedLoader(spark, YELLOW, host.template, host.root, last_csv_year=2021)
    host.offer_csv(DECEMBER, "first,broken,line\n")
    loader.land(DECEMBER)
    host.offer_csv(DECEMBER, "second,broken,line\n")
    write_failure_patch = patch(
        "curbline.sources.tables.overwrite_partitions", side_effect=OSError("full")
    )
    with write_failure_patch, pytest.raises(OSError):
        loader.land(DECEMBER)
    assert DECEMBER in loader.raw
    assert collect_row_counts(loader.broken_lines.read(), "line_text") == Counter(
        [("first,broken,line",)]
    )
