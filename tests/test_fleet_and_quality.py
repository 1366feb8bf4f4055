"""Boundary tests for the time-based fleet and data quality operators, using synthetic trips."""

from collections import Counter
from datetime import date, timedelta

import pytest

from curbline.operators.fleet import compute_peak_concurrency
from curbline.operators.quality import detect_pickup_gaps, find_duplicates
from tests.builders import to_datetime, collect_row_counts, make_trip, make_trips_df


def test_back_to_back_trips_do_not_overlap(spark):
    rows = [
        make_trip("2022-01-31 22:30", lasts=timedelta(minutes=10)),
        make_trip("2022-01-31 22:40", lasts=timedelta(hours=2, minutes=20)),
        make_trip("2022-02-01 00:15:00.000002", lasts=timedelta(microseconds=2)),
        make_trip("2022-02-01 00:15:00.000003", lasts=timedelta(microseconds=2)),
    ]
    assert collect_row_counts(
        compute_peak_concurrency(make_trips_df(spark, rows))
    ) == Counter(
        [
            (to_datetime("2022-01-31 22:00"), 2, 1, to_datetime("2022-01-31 22:30")),
            (to_datetime("2022-01-31 23:00"), 1, 1, to_datetime("2022-01-31 23:00")),
            (
                to_datetime("2022-02-01 00:00"),
                3,
                3,
                to_datetime("2022-02-01 00:15:00.000003"),
            ),
        ]
    )


def test_gap_must_strictly_exceed_threshold_in_wall_clock_time(spark):
    pickups = [
        "2022-01-31 23:00",
        "2022-03-13 00:00",
        "2022-03-13 02:00",
        "2022-03-13 04:00:00.5",
    ]
    gaps_df = detect_pickup_gaps(
        make_trips_df(spark, [make_trip(pickup) for pickup in pickups])
    )
    assert collect_row_counts(gaps_df) == Counter(
        [
            (to_datetime(pickups[0]), to_datetime(pickups[1]), (40 * 24 + 1) * 3600),
            (to_datetime(pickups[2]), to_datetime(pickups[3]), 7200),
        ]
    )


def test_rejects_gap_threshold_below_one_hour(spark):
    with pytest.raises(ValueError):
        detect_pickup_gaps(make_trips_df(spark, []), timedelta(minutes=30))


def test_distinct_file_count_is_exact_across_distant_months(spark):
    file_months = ["2011-01", "2016-05", "2016-05", "2021-09", "2021-04", "2021-05"]
    duplicates_df = find_duplicates(
        make_trips_df(
            spark,
            [make_trip("2011-01-05 10:00", None, file=month) for month in file_months],
        )
    )
    assert collect_row_counts(
        duplicates_df, "copies", "files", "first_file", "last_file"
    ) == Counter([(6, 5, date(2011, 1, 1), date(2021, 9, 1))])
