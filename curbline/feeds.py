"""Definitions of the four trip feeds: start months, file naming and schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from curbline.months import Month

# The publisher's naming template for monthly files.
FILE_NAME = "{dataset}_tripdata_{year}-{month:02}.{file_format}"

# The last year for which the publisher's files were CSV rather than Parquet.
LAST_CSV_YEAR = 2010

# Canonical names of the numeric trip measures, used by all operators.
MEASURES = ("passenger_count", "trip_distance", "fare_amount", "tip_amount")


@dataclass(frozen=True)
class Feed:
    """Schema and column mapping for a trip feed.

    ``measures`` maps each of :data:`MEASURES` that the feed has to its source column. ``columns``
    is the feed's current schema, for readers that need an explicit one; batch ingestion uses
    each delivery's own schema. Use :func:`dataclasses.replace` to define a variant.
    """

    name: str
    first_month: Month
    pickup: str
    dropoff: str
    measures: Mapping[str, str]
    columns: str
    origin: str = "pulocationid"
    destination: str = "dolocationid"
    base: str | None = None

    @property
    def trip_columns(self) -> tuple[str, ...]:
        """The names of the source columns used in aggregations."""
        return (
            self.pickup,
            self.dropoff,
            self.origin,
            self.destination,
            *self.measures.values(),
        )

    @property
    def delivery_columns(self) -> str:
        """The DDL schema of archived or incoming files, including the delivery month columns."""
        return f"{self.columns}, file_year int, file_month int"

    @property
    def raw_columns(self) -> str:
        """The DDL schema of the raw table, which is partitioned by delivery month."""
        return f"{self.columns}, year int, month int"


YELLOW = Feed(
    name="yellow",
    first_month=Month(2010, 11),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    measures={name: name for name in MEASURES},
    columns="""
        vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count double, trip_distance double, ratecodeid double,
        store_and_fwd_flag string, pulocationid bigint, dolocationid bigint, payment_type bigint,
        fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
        improvement_surcharge double, total_amount double, congestion_surcharge double,
        airport_fee double
    """,
)

GREEN = Feed(
    name="green",
    first_month=Month(2013, 11),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    measures={name: name for name in MEASURES},
    columns="""
        vendorid bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,
        store_and_fwd_flag string, ratecodeid double, pulocationid bigint, dolocationid bigint,
        passenger_count double, trip_distance double, fare_amount double, extra double,
        mta_tax double, tip_amount double, tolls_amount double, ehail_fee double,
        improvement_surcharge double, total_amount double, payment_type double, trip_type double,
        congestion_surcharge double
    """,
)

FHV = Feed(
    name="fhv",
    first_month=Month(2018, 12),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    measures={},
    base="dispatching_base_num",
    columns="""
        dispatching_base_num string, pickup_datetime timestamp_ntz,
        dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, sr_flag int,
        affiliated_base_number string
    """,
)

FHVHV = Feed(
    name="fhvhv",
    first_month=Month(2018, 12),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    measures={
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "tips",
    },
    base="dispatching_base_num",
    columns="""
        hvfhs_license_num string, dispatching_base_num string, request_datetime timestamp_ntz,
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid bigint,
        dolocationid bigint, trip_miles double, trip_time bigint, base_passenger_fare double,
        tolls double, tips double, driver_pay double, shared_request_flag string
    """,
)

FEEDS = (YELLOW, GREEN, FHV, FHVHV)

# Columns of the oldest yellow taxi files, in file order. All later yellow schemas include them.
YELLOW_CORE_COLUMNS = """
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid bigint,
    dolocationid bigint, passenger_count double, trip_distance double, fare_amount double,
    tip_amount double
"""

# Republished yellow taxi months have an integer passenger_count and no airport_fee column.
YELLOW_REISSUE_COLUMNS = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double,
    extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, revision int
"""


def feed_named(dataset: str | Feed) -> Feed:
    """Look up a feed by name, or return a :class:`Feed` argument unchanged."""
    if isinstance(dataset, Feed):
        return dataset
    for feed in FEEDS:
        if feed.name == dataset:
            return feed
    valid_names = ", ".join(feed.name for feed in FEEDS)
    raise ValueError(f"unknown dataset {dataset!r}; expected one of {valid_names}")


def get_file_format(month: Month, last_csv_year: int | None) -> str:
    """Return ``"csv"`` for months through ``last_csv_year``, otherwise ``"parquet"``."""
    return (
        "csv"
        if last_csv_year is not None and month.year <= last_csv_year
        else "parquet"
    )


def file_name(
    feed: Feed,
    month: Month,
    last_csv_year: int | None = None,
    template: str = FILE_NAME,
) -> str:
    """Format a file name template with ``dataset``, ``year``, ``month`` and ``file_format``."""
    file_format = get_file_format(month, last_csv_year)
    return template.format(
        dataset=feed.name, year=month.year, month=month.month, file_format=file_format
    )
