"""Builders for small synthetic test datasets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.feeds import YELLOW
from curbline.frames import as_schema
from curbline.months import Month
from curbline.operators.trips import normalize_trips
from curbline.sources.journal import Journal

ZONE_COLUMNS = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_trip(
    pickup: str | datetime | None,
    origin: int | None = 10,
    destination: int | None = 20,
    *,
    lasts: timedelta | None = timedelta(minutes=10),
    file: str | None = None,
    **columns,
) -> dict:
    """Build a yellow trip row. The delivery month, ``file``, defaults to the pickup month."""
    pickup = to_datetime(pickup)
    delivery_month = Month.parse(file) if file else Month.of(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if pickup is None or lasts is None else pickup + lasts
        ),
        "pulocationid": origin,
        "dolocationid": destination,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "payment_type": 1,
        "file_year": delivery_month.year,
        "file_month": delivery_month.month,
        **columns,
    }


def make_arrow_table(
    rows: Iterable[dict], columns: str = YELLOW.delivery_columns
) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(as_schema(columns)))


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: str = YELLOW.delivery_columns
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), as_schema(columns))


def make_trips_df(
    spark: SparkSession, rows: Iterable[dict], *extra_columns: str
) -> DataFrame:
    return normalize_trips(make_df(spark, rows), YELLOW, *extra_columns)


def write_parquet(
    path: Path, rows: Iterable[dict], columns: str = YELLOW.delivery_columns
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the mtime of every file under ``folder``, to check that none was modified."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Interrupt the first monthly table write after its data is committed, before finalization."""
    failing_finish = patch.object(
        Journal, "_finish", side_effect=InterruptedError("stopped")
    )
    with failing_finish, pytest.raises(InterruptedError):
        yield
