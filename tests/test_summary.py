"""Tests for hourly summary metrics, using synthetic rows that each exercise one rule."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from curbline.feeds import YELLOW
from curbline.frames import create_small_df
from curbline.functions.parsing import parse
from curbline.operators.summary import (
    combine_summaries,
    build_partial_summary,
    summarize,
)
from curbline.operators.trips import normalize_trips
from tests.builders import collect_row_counts

COLUMNS = """tpep_pickup_datetime string, tpep_dropoff_datetime string, PULocationID bigint,
    DOLocationID int, passenger_count bigint, trip_distance double, fare_amount double,
    tip_amount double"""

ROWS = [
    ("2024-01-07 08:05:00", "2024-01-07 08:20:00", 10, 20, 1, 2.0, 10.0, 2.0),
    ("2024-01-07 08:59:59", "2024-01-07 09:30:00", 10, 20, 3, 4.0, 40.0, 2.0),
    ("2024-01-07 08:30:00", None, 10, 20, None, 6.0, 0.0, 1.0),
    ("2024-01-07 09:00:00", None, 10, 20, 2, 1.0, 0.0, 0.0),
    ("2024-01-07 08:10:00", "unreadable", 10, 30, 1, 3.0, -8.0, 2.0),
    ("2024-01-13 23:59:59", "2024-01-14 00:10:00", None, 20, 1, 5.0, 20.0, 5.0),
    ("2024-03-10 02:30:00", "2024-03-10 03:05:00", 10, 20, 2, 1.5, 10.0, 0.0),
    ("1969-12-31 23:30:00", "1970-01-01 00:05:00", 10, 20, 2, 1.5, 10.0, 0.0),
    ("not a date", "2024-01-09 10:00:00", 10, 20, 1, 1.0, 5.0, 1.0),
]

EXPECTED = Counter(
    [
        (2024, 1, 7, 8, 1, 10, 20, 2, 2.0, 4.0, 0.125),
        (2024, 1, 7, 9, 1, 10, 20, 0, 2.0, 1.0, None),
        (2024, 1, 7, 8, 1, 10, 30, 1, 1.0, 3.0, -0.25),
        (2024, 1, 13, 23, 7, None, 20, 1, 1.0, 5.0, 0.25),
        (2024, 3, 10, 2, 1, 10, 20, 1, 2.0, 1.5, 0.0),
        (1969, 12, 31, 23, 4, 10, 20, 1, 2.0, 1.5, 0.0),
        (None, None, None, None, None, 10, 20, 1, 1.0, 1.0, 0.2),
    ]
)


@pytest.fixture
def delivery(spark):
    file_month_columns = {"file_year": lit(2024), "file_month": lit(1)}
    return create_small_df(spark, ROWS, COLUMNS).withColumns(file_month_columns)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("times_are_text", [True, False])
def test_summary_is_independent_of_session_config(
    delivery, setting, ansi, zone, times_are_text
):
    setting("spark.sql.ansi.enabled", ansi)
    setting("spark.sql.session.timeZone", zone)
    if not times_are_text:
        pickup_ts = col(YELLOW.pickup).try_cast("timestamp_ntz")
        delivery = delivery.withColumn(YELLOW.pickup, pickup_ts)
    assert collect_row_counts(summarize(normalize_trips(delivery))) == EXPECTED


def test_combined_partial_summaries_match_full_summary(delivery):
    trips_df = normalize_trips(delivery)
    is_short = col("trip_distance") < 3
    partials_df = build_partial_summary(trips_df.filter(is_short)).union(
        build_partial_summary(trips_df.filter(~is_short))
    )
    assert collect_row_counts(combine_summaries(partials_df)) == EXPECTED


def test_supports_custom_column_mapping(delivery):
    renamed_df = delivery.withColumnsRenamed(
        {"PULocationID": "from_zone", "tip_amount": "gratuity"}
    )
    measures = {**YELLOW.measures, "tip_amount": "gratuity"}
    feed = replace(YELLOW, origin="from_zone", measures=measures)
    assert collect_row_counts(summarize(normalize_trips(renamed_df, feed))) == EXPECTED


def test_rejects_input_missing_required_column(delivery):
    with pytest.raises(ValueError, match="lacks tpep_pickup_datetime"):
        normalize_trips(delivery.drop(YELLOW.pickup))


@pytest.mark.parametrize(
    ("target", "good", "bad"),
    [
        (
            "timestamp_ntz",
            ["2012-02-29 23:59:59", "2022-03-13 02:30:00"],
            [
                "2011-02-29 00:00:00",
                "2011-01-05 24:00:00",
                "2011-01-05 10:00:00\n",
                "2011-01-05",
            ],
        ),
        (
            "bigint",
            ["0", "007", str(2**63 - 1)],
            [str(2**63), "-1", "+1", "1.0", "٣", " 1", ""],
        ),
        ("double", ["1", "-0.50", "12.25"], "1e3 .5 5. +4 NaN Infinity 1d -".split()),
    ],
)
def test_strings_are_parsed_strictly(spark, target, good, bad):
    rows = [(text, None) for text in good + bad]
    input_df = create_small_df(spark, rows, f"text string, value {target}")
    parsed_df = input_df.withColumn(
        "value", parse(col("text"), input_df.schema["value"].dataType)
    )
    assert sorted(
        row.text for row in parsed_df.filter("value IS NOT NULL").collect()
    ) == sorted(good)
