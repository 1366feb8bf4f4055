"""Test wait time and driver pay metrics against manually calculated results."""

import math
from collections import Counter
from datetime import datetime, timedelta

from curbline.feeds import FHVHV
from curbline.operators.for_hire import FOR_HIRE_COLUMNS, compute_wait_and_pay_metrics
from curbline.operators.trips import normalize_trips
from tests.builders import make_df, collect_row_counts

# 30 seconds after daylight saving time starts in the test session's time zone.
PICKUP = datetime(2022, 3, 13, 3, 0, 30)


def make_for_hire_trip(
    wait_seconds=None,
    company="A",
    zone=1,
    pay=None,
    fare=10.0,
    seconds=600,
    pickup=PICKUP,
):
    return {
        "hvfhs_license_num": company,
        "pulocationid": zone,
        "pickup_datetime": pickup,
        "request_datetime": (
            None if wait_seconds is None else pickup - timedelta(seconds=wait_seconds)
        ),
        "driver_pay": pay,
        "base_passenger_fare": fare,
        "trip_time": seconds,
        "file_year": 2022,
        "file_month": 3,
    }


def report(spark, trips, *columns):
    trips_df = normalize_trips(
        make_df(spark, trips, FHVHV.delivery_columns), FHVHV, *FOR_HIRE_COLUMNS
    )
    return collect_row_counts(compute_wait_and_pay_metrics(trips_df), *columns)


def test_wait_times_are_floored_and_exclude_negative_values(spark):
    trips = [make_for_hire_trip(wait) for wait in (None, -0.5, -60, 0, 59.9, 59.9, 300)]
    trips += [
        make_for_hire_trip(5, pickup=datetime(2022, 2, 28)),
        make_for_hire_trip(None, company="a", zone=None),
    ]
    columns = (
        "hvfhs_license_num",
        "trips",
        "waits",
        "p50_wait_seconds",
        "p90_wait_seconds",
    )
    expected = [("A", 7, 4, 59, 300), ("a", 1, 0, None, None)]
    assert report(spark, trips, *columns) == Counter(expected)


def test_pay_metrics_are_ratios_of_sums_over_valid_trips(spark):
    trips = [
        make_for_hire_trip(pay=6.0),
        make_for_hire_trip(-5, pay=24.0, fare=30.0, seconds=3000),
        make_for_hire_trip(company=None),
    ]
    trips += [make_for_hire_trip(pay=pay) for pay in (0.0, -1.0, math.nan, math.inf)]
    trips += [
        make_for_hire_trip(pay=5.0, fare=None),
        make_for_hire_trip(pay=5.0, seconds=0),
    ]
    columns = ("hvfhs_license_num", "paid_trips", "pay_per_hour", "driver_share")
    assert report(spark, trips, *columns) == Counter(
        [("A", 2, 30.0, 0.75), (None, 0, None, None)]
    )


def test_percentiles_are_exact_for_group_spanning_many_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trips = [
        make_for_hire_trip(wait * wait, company=None, zone=None)
        for wait in range(1, 1002)
    ]
    columns = ("waits", "p50_wait_seconds", "p90_wait_seconds")
    assert report(spark, trips, *columns) == {(1001, 501**2, 901**2): 1}


def test_empty_input_returns_no_rows(spark):
    assert report(spark, []) == {}
