"""Tests that compare reports on small inputs against hand-calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from curbline.feeds import FEEDS, FHV, YELLOW_CORE_COLUMNS
from curbline.queries import demand, models, quality, routes, summaries
from tests.builders import (
    ZONE_COLUMNS,
    to_datetime,
    collect_row_counts,
    make_trip,
    write_parquet,
)

PROBE_COLUMNS = (
    "probe_id long, probed_at timestamp_ntz, file_name string, http_status int"
)
ZONES = [(1, "North", "Park"), (2, "north", "Park"), (3, None, None)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on an archive of the given yellow rows and tables.

    The zone lookup is built from ZONES. Any other table that is not supplied is empty.
    """

    def run_report(query, yellow_rows, **tables):
        schemas = {f"{feed.name}_trips": feed.delivery_columns for feed in FEEDS} | {
            "taxi_zones": ZONE_COLUMNS,
            "yellow_early_trips": f"{YELLOW_CORE_COLUMNS}, file_year int, file_month int",
            "yellow_csv_lines": "line_id bigint, line_text string, file_year int, file_month int",
            "feed_probes": PROBE_COLUMNS,
        }
        zones = [
            {"locationid": zone_id, "borough": borough, "zone_name": name}
            for zone_id, borough, name in ZONES
        ]
        tables |= {"yellow_trips": yellow_rows, "taxi_zones": zones}
        for name, schema in schemas.items():
            write_parquet(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
        return query(spark, str(tmp_path))

    return run_report


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


def test_top_routes_break_ties_by_zone_ids(report):
    zone_pairs = [(2, 1), (2, 1), (1, 9), (1, 2), (None, 1)]
    yellow_rows = [make_trip("2022-01-05 10:00", *pair) for pair in zone_pairs]
    yellow_rows += [
        make_trip("2022-01-05 10:00", 3, 3, lasts=None),
        make_trip("2021-12-05", 3, 3, file="2022-01"),
    ]
    assert_rows(
        report(routes.top_routes, yellow_rows),
        [
            (2022, 1, 1, 2, 1, "Park", "Park", 2, 0.5),
            (2022, 1, 2, 1, 2, "Park", "Park", 1, 0.25),
            (2022, 1, 3, 1, 9, "Park", None, 1, 0.25),
        ],
    )


def test_borough_flows_keep_trips_without_a_borough(report):
    yellow_rows = [
        make_trip("2022-01-05 10:00", 1, 2),
        make_trip("2022-01-05 10:00", None, 1, trip_distance=1.0, fare_amount=0.0),
        make_trip(
            "2022-01-06 10:00", 3, 1, trip_distance=5.0, fare_amount=-4.0, lasts=None
        ),
        make_trip("2022-01-07 10:00", 9, 1, trip_distance=None, fare_amount=2.0),
    ]
    assert_rows(
        report(routes.borough_flows, yellow_rows),
        [
            (2022, 1, "North", "north", 1, 2.0, 0.2),
            (2022, 1, None, "North", 2, 3.0, 0.25),
        ],
    )


def test_rollup_averages_are_weighted_by_trip_count(report):
    yellow_rows = [
        make_trip(f"2022-01-0{day} 10:00", None, trip_distance=distance)
        for day, distance in ((5, 1.0), (5, 2.0), (6, 6.0))
    ]
    assert_rows(
        report(summaries.summary_rollup, yellow_rows),
        [
            ("day", 2022, 1, 5, None, 2, 1.0, 1.5, 0.2),
            ("day", 2022, 1, 6, None, 1, 1.0, 6.0, 0.2),
            ("month", 2022, 1, None, None, 3, 1.0, 3.0, 0.2),
            ("year", 2022, None, None, None, 3, 1.0, 3.0, 0.2),
            ("all", None, None, None, None, 3, 1.0, 3.0, 0.2),
        ],
    )


def test_weekly_peak_ranks_by_mean_then_weekday(report):
    # January 2022 has five Sundays, four Tuesdays and four Wednesdays.
    yellow_rows = [
        make_trip(f"2022-01-0{day} {hour}:00", 1)
        for day, hour in ((2, "08"), (4, "09"), (5, "07"))
    ]
    assert_rows(
        report(demand.weekly_demand_profile, yellow_rows),
        [
            (1, 1, 8, 1, 5, 0.2, 1 / 3, False),
            (1, 3, 9, 1, 4, 0.25, 1 / 3, True),
            (1, 4, 7, 1, 4, 0.25, 1 / 3, False),
        ],
    )


def test_monthly_growth_is_null_after_missing_month(report):
    pickups = [
        ("2021-11-05", 1),
        ("2021-11-05", 2),
        ("2022-01-05", 1),
        ("2022-02-05", 1),
        ("2022-02-06", 2),
    ]
    assert_rows(
        report(
            demand.zone_monthly_growth, [make_trip(day, zone) for day, zone in pickups]
        ),
        [
            (2021, 11, 1, 1, 1 / 30, 1, None, None),
            (2021, 11, 2, 1, 1 / 30, 1, None, None),
            (2022, 1, 1, 1, 1 / 31, 1, None, None),
            (2022, 1, 2, 0, 0.0, 2, None, None),
            (2022, 2, 1, 1, 1 / 28, 1, 1, 31 / 28),
            (2022, 2, 2, 1, 1 / 28, 1, 0, None),
        ],
    )


def test_demand_trend_treats_missing_month_as_unknown(report):
    yellow_rows = [
        make_trip(day, 1)
        for day in ("2021-11-30", "2022-01-01", "2022-01-31", "2022-02-01")
    ]
    trend_by_date = {
        row.pickup_date: row[2:]
        for row in report(demand.zone_demand_trend, yellow_rows).collect()
    }
    assert len(trend_by_date) == 30 + 31 + 28
    assert trend_by_date[date(2022, 1, 2)] == (0, 2, 0.5, None)
    assert trend_by_date[date(2022, 1, 8)] == (0, 7, 0.0, 1)
    assert trend_by_date[date(2022, 2, 1)] == pytest.approx((1, 7, 2 / 7, 0))


def test_unusual_demand_days_interpolate_median_for_even_counts(report):
    # Four Tuesdays: the median is 5.5. The absolute deviations are 4.5, 0.5, 0.5 and 14.5,
    # so the median absolute deviation is 2.5.
    counts_by_day = {1: 1, 8: 5, 15: 6, 22: 20, 2: 4, 9: 4, 16: 4}
    yellow_rows = [
        make_trip(datetime(2022, 2, day), 1)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    assert collect_row_counts(
        report(demand.unusual_demand_days, yellow_rows)
    ) == Counter(
        [
            (1, date(2022, 2, 22), 20, 5.5, 2.5, 5.8, "surge"),
            (1, date(2022, 2, 23), 0, 4.0, 1.0, -4.0, "drop"),
        ]
    )


def test_feed_share_breaks_ties_by_name_including_null_zone(report):
    timestamps = {
        FHV.pickup: to_datetime("2022-01-05"),
        FHV.dropoff: to_datetime("2022-01-06"),
    }
    fhv_rows = [{**timestamps, "file_year": 2022, "file_month": 1}]
    yellow_rows = [make_trip("2022-01-05", None), make_trip("2022-01-05", 1)]
    assert_rows(
        report(demand.feed_share_by_zone, yellow_rows, fhv_trips=fhv_rows),
        [
            (2022, 1, None, "fhv", 1, 0.5, True),
            (2022, 1, None, "yellow", 1, 0.5, False),
            (2022, 1, 1, "yellow", 1, 1.0, True),
        ],
    )


def test_cumulative_net_flow_resets_at_midnight(report):
    yellow_rows = [
        make_trip("2022-01-31 22:00", 2, 2),
        make_trip("2022-01-31 21:00", 2, 1),
        make_trip("2022-01-31 23:55", 1, 2),
    ]
    yellow_rows.append(
        make_trip("2022-01-31 10:00", 1, 2, lasts=timedelta(hours=6, seconds=1))
    )
    assert collect_row_counts(report(demand.zone_net_flow, yellow_rows)) == Counter(
        [
            (1, to_datetime("2022-01-31 21:00"), 0, 1, 1, 1),
            (1, to_datetime("2022-01-31 23:00"), 1, 0, -1, 0),
            (2, to_datetime("2022-01-31 21:00"), 1, 0, -1, -1),
            (2, to_datetime("2022-01-31 22:00"), 1, 1, 0, -1),
            (2, to_datetime("2022-02-01 00:00"), 0, 1, 1, 1),
        ]
    )


def test_travel_time_percentiles_are_observed_durations(report):
    yellow_rows = [
        make_trip("2022-01-05 10:00", 1, 2, lasts=timedelta(seconds=s))
        for s in (0.9, 10, 20.9, 30, 100)
    ]
    assert_rows(
        report(routes.route_travel_times, yellow_rows), [(1, 2, 10, 4, 40.0, 20, 100)]
    )


def test_feed_availability_uses_latest_probe(report):
    responses = [
        (1, "01", 404),
        (2, "02", 404),
        (3, "02", 200),
        (4, "03", 200),
        (5, "03", None),
    ]
    probes = [
        {
            "probe_id": probe_id,
            "probed_at": to_datetime("2022-04-01"),
            "file_name": f"yellow_tripdata_2022-{month}.parquet",
            "http_status": status,
        }
        for probe_id, month, status in responses
    ]
    availability_df = report(
        quality.feed_availability, [make_trip("2022-01-05")], feed_probes=probes
    )
    yellow_2022_df = availability_df.filter("dataset = 'yellow' AND year = 2022")
    assert collect_row_counts(
        yellow_2022_df, "month", "probes", "http_status", "state"
    ) == Counter(
        [(1, 1, 404, "landed"), (2, 2, 200, "to_fetch"), (3, 2, None, "unavailable")]
    )


def test_baselines_fall_back_to_next_coarser_grain(report):
    # Training rows have 1 and 3 trips in zone 1, and 8 in zone 2. Each test row has one trip.
    yellow_rows = (
        [make_trip("2022-01-04 10:00", 1)]
        + [make_trip("2022-01-04 11:00", 1)] * 3
        + [make_trip("2022-01-04 10:00", 2)] * 8
    )
    yellow_rows += [
        make_trip("2022-02-01 11:00", 1),
        make_trip("2022-02-01 12:00", 1),
        make_trip("2022-02-01 10:00", 3),
    ]
    assert_rows(
        report(models.baseline_demand_error, yellow_rows),
        [
            ("overall", 3, 0, 3.0, 3.0),
            ("zone", 3, 1, 5 / 3, (11 / 3) ** 0.5),
            ("zone_hour_dow", 3, 2, 2.0, (14 / 3) ** 0.5),
        ],
    )


def test_feature_drift_compares_month_with_all_prior_months(report):
    yellow_rows = [
        make_trip("2021-11-02 10:00", 1),
        make_trip("2021-11-02 10:00", 2),
        make_trip("2021-11-02 10:00", None),
    ]
    yellow_rows += [
        make_trip("2022-01-04 10:00", 1),
        make_trip("2022-01-04 11:00", 3),
        make_trip("2022-01-04 11:00", 3),
    ]
    assert_rows(
        report(models.demand_feature_drift, yellow_rows),
        [
            (2022, 1, "pulocationid", 2, 2, 1, 0.5),
            (2022, 1, "hour", 2, 2, 1, 0.5),
            (2022, 1, "dow", 2, 2, 0, 0.0),
            (2022, 1, "qty", 2, 2, 1, 0.5),
        ],
    )


def test_hash_collisions_are_not_counted_as_duplicates(report):
    # The hash skips nulls, so (1, NULL) and (NULL, 1) in adjacent columns collide.
    yellow_rows = [
        make_trip("2022-01-05", 1, None),
        make_trip("2022-01-05", None, 1),
        *[make_trip("2022-01-06", 1, 2)] * 3,
    ]
    quality_df = report(quality.delivery_quality_report, yellow_rows)
    assert collect_row_counts(
        quality_df, "row_count", "null_zones", "repeated_rows"
    ) == Counter([(5, 2, 2)])


def test_refund_cancels_one_charge_for_same_trip(report):
    def make_transaction(fare, total, **overrides):
        return make_trip(
            "2022-01-05 10:00", None, fare_amount=fare, total_amount=total, **overrides
        )

    yellow_rows = [
        make_transaction(10.0, 1.005),
        make_transaction(10.0, 1.005, file="2022-02"),
        make_transaction(10.0, 2.0),
        make_transaction(None, 0.125),
    ]
    yellow_rows += [
        make_transaction(-10.0, -0.125),
        make_transaction(-10.0, -1.0, vendorid=2),
        make_transaction(-9.0, -3.0),
    ]
    yellow_rows += [make_transaction(10.0, float("nan")), make_transaction(10.0, None)]
    assert collect_row_counts(
        report(summaries.daily_net_revenue, yellow_rows)
    ) == Counter(
        [(date(2022, 1, 5), None, 3, 3, 2, 2, 101 + 200 + 13, -13 - 100 - 300, -99)]
    )
