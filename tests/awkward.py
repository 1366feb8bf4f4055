"""A small synthetic archive of edge cases.

It uses few zones and clustered timestamps, so ties and overlaps are common. It also covers the
DST gap, month ends and microseconds; NaN, infinities and negative zero; zone ids that are
negative or exceed double precision; a missing month; an empty feed; and malformed text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from curbline.feeds import FHV, FHVHV, GREEN, YELLOW, YELLOW_REISSUE_COLUMNS
from curbline.months import Month
from tests.builders import ZONE_COLUMNS, to_datetime, make_trip, write_parquet

_FILE_MONTH_COLUMNS = "file_year int, file_month int"
_YELLOW_MONTHS = ["2021-09", "2021-11", "2021-12", "2022-01", "2022-02", "2022-03"]
_ZONES = [1, 1, 1, 2, 2, 3, 4, 5, 0, -7, 2**53 + 1, None]
_AMOUNTS = [5.0, 10.0, 10.0, 12.5, 0.0, -0.0, 0.01, -10.0, 1e9, None]
_NON_FINITE_VALUES = [float("nan"), float("inf"), float("-inf")]
_DURATIONS = [
    *(
        timedelta(minutes=minutes)
        for minutes in (5, 5, 10, 15, 30, 60, 61, 120, 360, -3, 0)
    ),
    timedelta(microseconds=999_999),
    timedelta(seconds=1),
    timedelta(hours=6, microseconds=1),
    timedelta(hours=6, seconds=1),
    timedelta(days=70),
    None,
]
_TIMESTAMP_STRINGS = [
    "2011-01-05 10:00:00",
    "2011-01-05 10:59:59",
    "2011-03-13 02:30:00",
    "2012-02-29 23:00:00",
    "2011-02-29 10:00:00",
    "2011-01-05 24:00:00",
    "2011-01-05 10:00:60",
    "2011-1-5 10:00:00",
    "2011-01-05T10:00:00",
    "2011-01-05 10:00:00.5",
    " 2011-01-05 10:00:00",
    "2011-01-05 10:00:00\t",
    "0000-01-01 00:00:00",
    "٢٠١١-٠١-٠٥ ١٠:٠٠:٠٠",
    "2011-01-05",
    "",
]
_NUMERIC_STRINGS = [*"1 007 2.50 -3 -0.5 1e3 .5 5. +4 NaN ٣".split(), "9" * 19, ""]


def _random_pickup(rng: random.Random, month: Month) -> datetime | None:
    start = datetime(month.year, month.month, 1)
    day = rng.choice([1, 2, 6, 13, 13, 13, 20, month.days])
    hour = rng.choice([0, 1, 2, 2, 3, 23])
    offset = timedelta(
        minutes=rng.choice([0, 0, 15, 30, 59]), microseconds=rng.choice([0, 0, 7])
    )
    in_month = start.replace(day=day, hour=hour) + offset
    out_of_month = [
        None,
        in_month - timedelta(days=30),
        in_month + timedelta(days=31),
        to_datetime("2088-01-01"),
    ]
    return rng.choice(out_of_month) if rng.random() < 0.12 else in_month


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(_NON_FINITE_VALUES if rng.random() < 0.01 else _AMOUNTS)


def _trips(rng: random.Random, file_month: str, count: int, **columns) -> list[dict]:
    rows = [
        make_trip(
            _random_pickup(rng, Month.parse(file_month)),
            rng.choice(_ZONES),
            rng.choice(_ZONES),
            lasts=rng.choice(_DURATIONS),
            file=file_month,
            vendorid=rng.choice([1, 2, None]),
            passenger_count=rng.choice([0, 1, 4, None]),
            trip_distance=_random_amount(rng),
            fare_amount=_random_amount(rng),
            tip_amount=rng.choice(
                [0.0, 1.0, 2.0, 2.5, -1.0, None, _random_amount(rng)]
            ),
            payment_type=rng.choice([1, 2, None]),
            store_and_fwd_flag=rng.choice(["Y", "n", " ", "", "\t", None]),
            **columns,
        )
        for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 10)


def _generate_for_hire_trips(rng: random.Random, file_month: str) -> list[dict]:
    bases = ["B01", "b01  ", " bß1\t", "ıé", "  ", "", None]
    return [
        {
            **row,
            "pickup_datetime": row["tpep_pickup_datetime"],
            "dropoff_datetime": row["tpep_dropoff_datetime"],
            "dispatching_base_num": rng.choice(bases),
            "affiliated_base_number": rng.choice(bases),
            "trip_miles": row["trip_distance"],
            "base_passenger_fare": row["fare_amount"],
            "tips": row["tip_amount"],
        }
        for row in _trips(rng, file_month, 40)
    ]


def _generate_yellow_trips(rng: random.Random) -> list[dict]:
    rows = [
        row for file_month in _YELLOW_MONTHS for row in _trips(rng, file_month, 250)
    ]
    redelivered = [
        {**row, "file_year": 2022, "file_month": 3} for row in rng.sample(rows, 30)
    ]
    refunds = [{**row, "fare_amount": -5.0} for row in rng.sample(rows, 30)]
    for i, row in enumerate(rows + refunds):
        row["total_amount"] = (0.125, -1.005, 12.0, None, float("inf"))[i % 5]
    surge = [make_trip("2022-02-15 12:00:00", 5, 5) for _ in range(40)]
    out_of_month_only = [
        make_trip("2021-11-13 02:00:00", file="2022-04"),
        make_trip(None, file="2022-04"),
    ]
    return rows + redelivered + refunds + surge + out_of_month_only


def _generate_reissues(rng: random.Random) -> list[dict]:
    return [
        *_trips(rng, "2021-12", 200, revision=2),
        *_trips(rng, "2021-12", 50, revision=1),
        *_trips(rng, "2021-10", 100, revision=1),
        *_trips(rng, "2022-02", 50, revision=1),
        make_trip("2021-01-01 00:00:00", file="2022-02", revision=3),
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = [
            *rng.choices(_TIMESTAMP_STRINGS, k=2),
            *rng.choices(_NUMERIC_STRINGS, k=6),
        ]
        padded = ",".join(
            rng.choice(["{}", "{}", " {} ", "{}\r"]).format(f) for f in fields
        )
        malformed = [
            "",
            " \r",
            ",,,,,,,",
            " tpep_pickup_datetime ,x",
            f"{padded},",
            "a\rb",
            '"a,b",1',
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else padded

    months = [(2010, 11), (2010, 12), (2011, 1)] * 80
    return [
        {
            "line_id": line_id,
            "line_text": generate_line(),
            "file_year": year,
            "file_month": month,
        }
        for line_id, (year, month) in enumerate(months)
    ]


def _generate_early_trips(rng: random.Random) -> list[dict]:
    timestamps = [*_TIMESTAMP_STRINGS, "2011-01-05 10:00:00\n", None]
    return [
        {
            **row,
            YELLOW.pickup: rng.choice(timestamps),
            YELLOW.dropoff: rng.choice(timestamps),
        }
        for file_month in ("2010-12", "2011-01", "2021-09")
        for row in _trips(rng, file_month, 60)
    ]


def _generate_probes() -> list[dict]:
    responses = [
        ("green_tripdata_2020-01.parquet", "2022-01-01", 404),
        ("green_tripdata_2020-01.parquet", "2022-01-01", 302),
        ("green_tripdata_2020-02.parquet", "2022-02-01", None),
        ("green_tripdata_2020-02.parquet", "2022-01-01", 200),
        ("Green_tripdata_2020-03.parquet", "2022-01-01", 200),
        ("green_tripdata_2020-04.parquet ", "2022-01-01", 200),
        ("yellow_tripdata_2010-12.csv", "2022-01-01", 400),
    ]
    return [
        {
            "probe_id": probe_id,
            "file_name": name,
            "probed_at": to_datetime(day),
            "http_status": status,
        }
        for probe_id, (name, day, status) in enumerate(responses)
    ]


def write_edge_case_archive(folder: Path) -> str:
    rng = random.Random(7)
    zones = [
        (1, "North", "Mill"),
        (2, "north ", "Mill"),
        (3, None, None),
        (4, "Süd", "Quay"),
    ]
    for_hire_months = ["2018-11", "2021-01", "2021-11", "2021-12", "2022-04"]
    write_parquet(folder / "yellow_trips.parquet", _generate_yellow_trips(rng))
    tables = {
        "yellow_reissues": (
            _generate_reissues(rng),
            f"{YELLOW_REISSUE_COLUMNS}, {_FILE_MONTH_COLUMNS}",
        ),
        "yellow_csv_lines": (
            _generate_csv_lines(rng),
            f"line_id bigint, line_text string, {_FILE_MONTH_COLUMNS}",
        ),
        "yellow_early_trips": (
            _generate_early_trips(rng),
            f"""tpep_pickup_datetime string, tpep_dropoff_datetime string, pulocationid bigint,
            dolocationid bigint, passenger_count bigint, trip_distance double, fare_amount double,
            tip_amount double, {_FILE_MONTH_COLUMNS}""",
        ),
        "green_trips": ([], GREEN.delivery_columns),
        "fhv_trips": (
            [r for m in for_hire_months for r in _generate_for_hire_trips(rng, m)],
            FHV.delivery_columns,
        ),
        "fhvhv_trips": (
            [r for m in for_hire_months for r in _generate_for_hire_trips(rng, m)],
            FHVHV.delivery_columns,
        ),
        "taxi_zones": (
            [dict(zip(("locationid", "borough", "zone_name"), zone)) for zone in zones],
            ZONE_COLUMNS,
        ),
        "feed_probes": (
            _generate_probes(),
            "probe_id bigint, file_name string, probed_at timestamp_ntz, http_status int",
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, schema)
    return str(folder)
