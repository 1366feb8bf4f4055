"""Synthetic trip data for a small town, with a learnable demand pattern and edge-case rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from curbline.months import Month
from tests.builders import ZONE_COLUMNS, make_trip, write_parquet

_MONTHS = [Month(2021, 11), Month(2022, 1), Month(2022, 2), Month(2022, 3)]

# Mean hourly trips per zone = zone weight * hour weight, halved on weekends.
_ZONE_DEMAND_WEIGHTS = {1: 0.3, 2: 5.0, 3: 0.6, 4: 2.5, 5: 1.2, 999: 0.8}
_HOUR_DEMAND_WEIGHTS = {2: 0.2, 8: 1.6, 12: 0.8, 18: 2.0, 23: 0.5}

# Zone 999 has trips but is missing from the lookup table; zone 6 is in the table but has no trips.
_LOOKUP_ZONE_IDS = range(1, 7)


def _generate_regular_trips(rng: np.random.Generator, month: Month) -> list[dict]:
    rows = []
    for day in range(1, month.days + 1):
        for hour, hour_weight in _HOUR_DEMAND_WEIGHTS.items():
            hour_start = datetime(month.year, month.month, day, hour)
            day_weight = 0.5 if hour_start.weekday() >= 5 else 1.0
            for zone, zone_weight in _ZONE_DEMAND_WEIGHTS.items():
                minute_offsets = rng.integers(
                    60, size=rng.poisson(zone_weight * hour_weight * day_weight)
                )
                rows += [
                    make_trip(hour_start + timedelta(minutes=int(m)), zone, 1)
                    for m in minute_offsets
                ]
    return rows


def _generate_edge_case_trips(month: Month) -> list[dict]:
    file_month = str(month)
    noon = datetime(month.year, month.month, 15, 12)
    return [
        make_trip(None, 2, file=file_month),
        make_trip(noon, None),
        make_trip(noon, 2, None),
        make_trip(noon, 3, 4, lasts=None),
        make_trip(noon - timedelta(days=40), 2, file=file_month),
        make_trip("2088-01-01 00:00", 7, file=file_month),
        *[make_trip(noon, 1, 5, fare_amount=0.0, trip_distance=float("nan"))] * 3,
    ]


def write_town_archive(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    rows = [
        row
        for month in _MONTHS
        for row in _generate_regular_trips(rng, month)
        + _generate_edge_case_trips(month)
    ]
    write_parquet(output_dir / "yellow_trips.parquet", rows)
    zones = [{"locationid": zone} for zone in _LOOKUP_ZONE_IDS]
    write_parquet(output_dir / "taxi_zones.parquet", zones, ZONE_COLUMNS)
    return str(output_dir)
