"""Tests for the streaming jobs on synthetic files, including restarts and micro-batch replays."""

import os
from collections import Counter
from datetime import date, timedelta
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest

from curbline.feeds import FHV, YELLOW, YELLOW_REISSUE_COLUMNS
from curbline.frames import as_schema
from curbline.models.features import aggregate_weighted_rows
from curbline.models.forest import ForestSettings, fit_forest
from curbline.months import Month
from curbline.operators.editions import compute_hourly_counts
from curbline.operators.summary import SUMMARY_SCHEMA
from curbline.plans.aggregation import AggregationReport
from curbline.plans.following import ADDED, REFRESHED
from curbline.plans.landing import restore_raw_table
from curbline.sources.ledger import SourcePartitionedTable
from curbline.sources.model_store import ModelStore
from curbline.sources.raw import get_analytical_table
from curbline.sources.tables import MonthlyTable, open_table
from curbline.streaming import closing, running
from curbline.streaming.arrival import aggregate_arrivals
from curbline.streaming.closing import (
    REJECTED_TRIPS_SCHEMA,
    read_open_hours,
    publish_closed_hours,
)
from curbline.streaming.distinct import DeduplicationReport, store_distinct_trips
from curbline.streaming.files import Pace, for_each_batch
from curbline.streaming.landing import land_arrivals
from tests.builders import (
    to_datetime,
    get_file_mtimes,
    make_df,
    collect_row_counts,
    make_trip,
    make_trips_df,
    write_parquet,
)

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
NOVEMBER = Month(2021, 11)
DECEMBER = Month(2021, 12)
JANUARY = Month(2022, 1)


class StreamingJobHarness:
    """Manages the input, output and state directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox, self.root, self.state = (
            str(folder / name) for name in ("inbox", "table", "state")
        )
        self.table = MonthlyTable(spark, self.root)
        self._numbers = count(1)

    def deliver(self, *rows, columns=YELLOW.delivery_columns, to="inbox", days_old=0):
        """Write a Parquet file to an input directory.

        Modification times increase with each file, so files are processed in delivery order
        unless backdated with `days_old`.
        """
        file_number = next(self._numbers)
        path = self.folder / to / f"{file_number}.parquet"
        write_parquet(path, rows, columns)
        mtime = 1_700_000_000 + file_number - days_old * 86400
        os.utime(path, (mtime, mtime))

    def lose_last_commit(self, state_dir="state"):
        """Delete the last checkpoint commit to simulate a crash right after a batch's writes."""
        commits_dir = self.folder / state_dir / "checkpoint/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def read(self, *columns):
        return collect_row_counts(self.table.read(), *columns)


@pytest.fixture
def job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_late_trips_update_past_hours_exactly_once(spark, job):
    def run_stream():
        paths = (job.inbox, job.root, job.state)
        return running.maintain_hourly_stats(spark, *paths, pace=ONE_FILE_PER_BATCH)

    job.deliver(
        make_trip("2021-11-05 10:10", trip_distance=1.0), make_trip("2021-12-05 10:00")
    )
    job.deliver(make_trip(None, file="2021-12"), make_trip(None, 11, file="2021-12"))
    assert [report.rows_without_pickup for report in run_stream()] == [0, 2]
    december_mtimes = get_file_mtimes(job.table.folder(DECEMBER))

    job.deliver(
        make_trip("2021-11-05 10:50", file="2022-01", trip_distance=4.0), days_old=400
    )
    assert run_stream() == [running.UpdateReport([NOVEMBER], 0)]
    job.lose_last_commit()
    assert run_stream() == [running.UpdateReport([NOVEMBER], 0)]
    assert run_stream() == []
    assert job.read("qty", "avg_trip_distance", "last_pickup") == Counter(
        [
            (2, 2.5, to_datetime("2021-11-05 10:50")),
            (1, 2.0, to_datetime("2021-12-05 10:00")),
        ]
    )
    assert get_file_mtimes(job.table.folder(DECEMBER)) == december_mtimes


def test_sliding_windows_span_month_boundary(spark, job):
    trip_without_dropoff = make_trip("2022-01-01 00:20", lasts=None)
    job.deliver(
        make_trip("2022-01-01 00:15", passenger_count=None), trip_without_dropoff
    )
    job.deliver(make_trip("2021-12-31 23:44:59", passenger_count=3))
    running.maintain_zone_windows(
        spark, job.inbox, job.root, job.state, pace=ONE_FILE_PER_BATCH
    )
    assert job.read("window_start", "qty", "passengers") == Counter(
        [
            *(
                (to_datetime(f"2021-12-31 {start}"), 1, 3.0)
                for start in ("22:45", "23:00", "23:15")
            ),
            (to_datetime("2021-12-31 23:30"), 2, 3.0),
            (to_datetime("2021-12-31 23:45"), 1, None),
            *(
                (to_datetime(f"2022-01-01 {start}"), 1, None)
                for start in ("00:00", "00:15")
            ),
        ]
    )


def test_deduplicates_across_batches(spark, job):
    records_root = str(job.folder / "records")

    def run_stream():
        return store_distinct_trips(spark, job.inbox, records_root, job.root, job.state)

    trip = make_trip("2021-11-05 10:00", None, store_and_fwd_flag="N")
    job.deliver(trip, trip, make_trip(None, file="2021-11"))
    assert run_stream() == [DeduplicationReport(1, 1)]
    duplicate = {**trip, "file_month": 12}
    refund = {**trip, "fare_amount": -10.0}
    job.deliver(
        duplicate,
        refund,
        {**trip, "store_and_fwd_flag": "n", "tpep_dropoff_datetime": None},
    )
    assert run_stream() == [DeduplicationReport(2, 1)]
    job.lose_last_commit()
    assert run_stream() == [DeduplicationReport(2, 1)]
    assert job.read(
        "pickup_date", "pulocationid", "records", "qty", "repeats"
    ) == Counter([(date(2021, 11, 5), None, 3, 2, 2)])
    assert spark.read.parquet(records_root).count() == 3


def test_deduplication_compares_values_when_hashes_collide(spark, job):
    records_root = str(job.folder / "records")
    trip = make_trip(
        "2021-11-05 10:00", 7, None, trip_distance=float("nan"), tip_amount=0.0
    )
    # The hash skips nulls, so (7, NULL) and (NULL, 7) in adjacent columns collide.
    colliding_trip = {**trip, "pulocationid": None, "dolocationid": 7}
    job.deliver(trip)
    job.deliver(colliding_trip, {**trip, "tip_amount": -0.0})
    paths = (job.inbox, records_root, job.root, job.state)
    reports = store_distinct_trips(spark, *paths, pace=ONE_FILE_PER_BATCH)
    assert reports == [DeduplicationReport(1, 0), DeduplicationReport(1, 1)]
    assert list(
        collect_row_counts(spark.read.parquet(records_root), "fingerprint").values()
    ) == [2]


def test_latest_revision_fully_supersedes_older_revisions(spark, job):
    schema = f"{YELLOW_REISSUE_COLUMNS}, file_year int, file_month int"

    def deliver_reissue(revision, pickup, file="2021-12"):
        job.deliver(
            make_trip(pickup, file=file, revision=revision),
            columns=schema,
            to="reissues",
        )

    def run_and_read_counts():
        reissues_dir = str(job.folder / "reissues")
        running.maintain_revision_counts(
            spark, job.inbox, reissues_dir, job.root, job.state
        )
        return job.read("pickup_date", "qty", "revision")

    job.deliver(make_trip("2021-11-05 10:00"))
    deliver_reissue(2, "2021-12-07 10:00")
    assert run_and_read_counts() == Counter(
        [(date(2021, 11, 5), 1, 0), (date(2021, 12, 7), 1, 2)]
    )
    job.deliver(make_trip("2021-12-05 10:00"))
    deliver_reissue(1, "2021-12-06 10:00")
    deliver_reissue(2, "2021-12-07 11:00")
    deliver_reissue(1, None, file="2021-11")
    assert run_and_read_counts() == Counter([(date(2021, 12, 7), 2, 2)])


def test_scoring_uses_cumulative_count_and_promoted_model(spark, job):
    artifacts_root = str(job.folder / "artifacts")
    model_date = date(2022, 1, 1)
    paths = (job.inbox, job.root, job.state, artifacts_root)
    train_df = aggregate_weighted_rows(
        compute_hourly_counts(make_trips_df(spark, [make_trip("2021-11-05 10:00")] * 3))
    )
    store = ModelStore(spark, artifacts_root)
    store.save(fit_forest(train_df, ForestSettings(num_trees=1)).model, model_date, {})
    out_of_month_trip = make_trip("2009-01-01", file="2021-12")
    job.deliver(
        make_trip("2021-12-05 10:00"),
        make_trip("2021-12-05 10:00", None),
        out_of_month_trip,
    )
    job.deliver(make_trip("2021-12-05 10:30"))
    with pytest.raises(FileNotFoundError, match="promoted"):
        running.maintain_scores(spark, *paths)
    store.promote(model_date)
    running.maintain_scores(spark, *paths, pace=ONE_FILE_PER_BATCH)
    assert job.read("qty", "prediction", "abs_error") == Counter([(2, 3.0, 1.0)])


def test_every_trip_is_published_once_rejected_or_pending(spark, job):
    rejected_root = str(job.folder / "set-aside")
    reports = []

    def run_and_read_counts(hours=2):
        paths = (job.inbox, job.root, rejected_root, job.state)
        watermark_delay = timedelta(hours=hours)
        reports.extend(
            publish_closed_hours(
                spark, *paths, wait=watermark_delay, pace=ONE_FILE_PER_BATCH
            )
        )
        return collect_row_counts(
            SourcePartitionedTable(spark, job.root).read(as_schema(SUMMARY_SCHEMA)),
            "hour",
            "qty",
        )

    future_trip = make_trip("2088-01-01 00:00", file="2022-03")
    undated_trip = make_trip(None, file="2022-03")
    job.deliver(
        make_trip("2022-03-13 02:30"),
        make_trip("2022-03-13 04:59"),
        future_trip,
        undated_trip,
    )
    job.deliver(make_trip("2022-03-13 02:40"), make_trip("2022-03-13 06:00"))
    job.deliver(
        make_trip("2022-03-13 02:50"),
        make_trip("2022-03-13 03:10"),
        make_trip("2022-03-13 04:00"),
    )
    assert run_and_read_counts() == Counter([(2, 2)])
    assert collect_row_counts(
        read_open_hours(spark, job.state), "hour", "trips"
    ) == Counter([(4, 2), (6, 1)])
    published_mtimes = get_file_mtimes(job.root)

    job.deliver(
        make_trip("2022-03-13 03:59"),
        make_trip("2022-03-13 04:30"),
        make_trip("2022-03-13 09:00"),
    )
    with pytest.raises(ValueError, match="wait"):
        run_and_read_counts(hours=3)
    save_failure_patch = patch.object(
        closing._WatermarkState, "save", side_effect=[None, InterruptedError("stopped")]
    )
    with save_failure_patch, pytest.raises(Exception, match="stopped"):
        run_and_read_counts()
    assert run_and_read_counts() == Counter([(2, 2), (4, 3), (6, 1)])
    assert published_mtimes.items() <= get_file_mtimes(job.root).items()
    finalized_count = sum(
        report.trips_published + sum(report.set_aside.values()) for report in reports
    )
    assert (finalized_count, reports[-1].trips_still_open) == (11, 1)
    job.lose_last_commit()
    assert (
        run_and_read_counts() == Counter([(2, 2), (4, 3), (6, 1)])
        and reports[-1] == reports[-2]
    )

    rejected_df = SourcePartitionedTable(spark, rejected_root).read(
        as_schema(REJECTED_TRIPS_SCHEMA)
    )
    assert collect_row_counts(rejected_df, "reason", "pickup_time") == Counter(
        [
            ("ahead_of_delivery", to_datetime("2088-01-01 00:00")),
            ("no_pickup", None),
            *(
                ("too_late", to_datetime(f"2022-03-13 {time}"))
                for time in ("02:50", "03:10", "03:59")
            ),
        ]
    )


def test_deduplicating_late_trip_reads_only_its_day_partition(spark, job):
    records_root = job.folder / "records"

    def run_stream():
        return store_distinct_trips(
            spark, job.inbox, str(records_root), job.root, job.state
        )

    job.deliver(make_trip("2021-11-05 10:00"), make_trip("2021-11-06 10:00"))
    run_stream()
    # Corrupt the other day's partition so that reading it would fail the batch.
    for path in records_root.glob("year=2021/month=11/day=6/*/part-*"):
        path.write_text("not a table")
    job.deliver(
        make_trip("2021-11-05 10:00", file="2022-03"), make_trip("2022-03-01 10:00")
    )
    assert run_stream() == [DeduplicationReport(1, 1)]


def test_months_are_refreshed_when_their_files_land(spark, job):
    raw_root = str(job.folder / "raw")
    table = get_analytical_table(spark, job.root)

    def run_stream():
        return aggregate_arrivals(spark, raw_root, job.root, job.state)

    restore_raw_table(
        make_df(spark, [make_trip("2021-12-05 10:00"), make_trip("2022-01-05 10:00")]),
        raw_root,
    )
    assert [report.month for report in run_stream()] == [DECEMBER, JANUARY]
    assert run_stream() == []
    january_mtimes = get_file_mtimes(table.folder(JANUARY))

    new_rows = [make_trip("2021-12-05 10:30"), make_trip("2022-01-05 10:00")]
    job.deliver(*new_rows, columns=YELLOW.columns, to="raw/year=2021/month=12")
    assert run_stream() == [AggregationReport(DECEMBER, REFRESHED, 1, 1)]
    assert job.read("month", "day", "qty") == Counter([(12, 5, 2), (1, 5, 1)])

    restore_raw_table(make_df(spark, [make_trip("2021-12-09 10:00")]), raw_root)
    run_stream()
    assert job.read("month", "day", "qty") == Counter([(12, 9, 1), (1, 5, 1)])

    MonthlyTable(spark, raw_root).replace(
        make_df(spark, [], YELLOW.raw_columns), [DECEMBER]
    )
    assert run_stream() == [AggregationReport(DECEMBER, REFRESHED, 0, 0)]
    assert job.read("month", "day", "qty") == Counter([(1, 5, 1)])
    assert get_file_mtimes(table.folder(JANUARY)) == january_mtimes


def test_month_spanning_multiple_batches_is_aggregated_once(spark, job):
    raw_root = str(job.folder / "raw")
    december_dir = "raw/year=2021/month=12"

    def run_stream():
        return aggregate_arrivals(
            spark, raw_root, job.root, job.state, pace=ONE_FILE_PER_BATCH
        )

    def deliver_trip(day):
        job.deliver(
            make_trip(f"2021-12-{day} 10:00"), columns=YELLOW.columns, to=december_dir
        )

    for day in (10, 11, 12):
        deliver_trip(day)
    assert run_stream() == [AggregationReport(DECEMBER, ADDED, 3, 0)]
    job.lose_last_commit()
    assert run_stream() == []
    deliver_trip(13)
    assert run_stream() == [AggregationReport(DECEMBER, REFRESHED, 4, 0)]


def test_streams_ingest_rows_exactly_once_for_downstream_aggregation(spark, job):
    lake_root = str(job.folder / "lake")
    input_dirs = {"yellow": job.inbox, "fhv": str(job.folder / "fhv")}
    job.deliver(
        make_trip("2021-12-05 10:00"),
        make_trip("2021-12-05 10:00"),
        make_trip(None, file="2022-01"),
    )
    job.deliver(
        {"file_year": 2021, "file_month": 11}, columns=FHV.delivery_columns, to="fhv"
    )
    land_arrivals(spark, input_dirs, lake_root)
    original_mtimes = get_file_mtimes(f"{lake_root}/dataset")
    job.lose_last_commit("lake/state/land_yellow")
    land_arrivals(spark, input_dirs, lake_root)
    land_arrivals(spark, input_dirs, lake_root)
    assert get_file_mtimes(f"{lake_root}/dataset") == original_mtimes

    orphan_file_dir = "lake/dataset/yellow/year=2021/month=12"
    job.deliver(
        make_trip("2021-12-05 10:00"), columns=YELLOW.columns, to=orphan_file_dir
    )
    yellow_table = open_table(spark, f"{lake_root}/dataset/yellow")
    assert yellow_table.row_counts(yellow_table.months()) == {DECEMBER: 2, JANUARY: 1}
    assert DECEMBER in yellow_table and NOVEMBER not in yellow_table
    assert open_table(spark, f"{lake_root}/dataset/fhv").months() == [NOVEMBER]
    with pytest.raises(RuntimeError, match="stream"):
        restore_raw_table(
            make_df(spark, [make_trip("2021-12-05 10:00")]), yellow_table.root
        )

    aggregate_arrivals(spark, yellow_table.root, job.root, job.state)
    assert job.read("month", "qty") == Counter([(12, 2)])


def test_stream_rejects_table_written_by_monthly_batch_jobs(spark, job):
    lake_root = str(job.folder / "lake")
    restore_raw_table(
        make_df(spark, [make_trip("2021-12-05 10:00")]), f"{lake_root}/dataset/yellow"
    )
    with pytest.raises(RuntimeError, match="monthly jobs"):
        land_arrivals(spark, {"yellow": job.inbox}, lake_root)


def test_long_running_stream_retains_only_latest_reports(spark, job):
    spark.range(4, numPartitions=4).write.parquet(job.inbox)
    trigger = Pace(interval="0 seconds", batch_bytes=1)
    last_batch_seen = Event()

    def process_batch(batch_df, batch_id):
        if batch_id == 3:
            last_batch_seen.set()
        return batch_id, batch_df.count()

    def stop_after_last_batch():
        last_batch_seen.wait(timeout=120)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    Thread(target=stop_after_last_batch, daemon=True).start()
    stream_df = trigger.reader(spark, "id long").parquet(job.inbox)
    with patch("curbline.streaming.files.KEPT_REPORTS", 2):
        assert for_each_batch(stream_df, job.state, trigger, process_batch) == [
            (2, 1),
            (3, 1),
        ]
