"""Read the source deliveries used to build reports.

An archive is a directory with one Parquet table per feed, such as ``yellow_trips.parquet``. Each
table has the feed's own columns plus ``file_year`` and ``file_month``, which identify the row's
delivery month. The root of a :class:`~curbline.sources.layout.Lake` can also be used as an
archive: a feed with no archive table falls back to its raw table in the lake.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.concurrency import run_concurrently
from curbline.feeds import FEEDS, YELLOW, Feed
from curbline.frames import create_empty_df, union_all
from curbline.operators.trips import to_delivery_columns, normalize_trips
from curbline.sources.files import FileSystemClient
from curbline.sources.layout import Lake
from curbline.sources.tables import Transform, open_table


class Archive:
    """Reads the tables in an archive directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def deliveries(self, feed: Feed = YELLOW) -> DataFrame:
        """Read a feed's rows in their source schema."""
        return self._read(feed, lambda df: df)

    def trips(self, feed: Feed = YELLOW, *extra_columns: str) -> DataFrame:
        """Read a feed in the common trip schema, plus any feed-specific ``extra_columns``."""
        return self._read(feed, lambda df: normalize_trips(df, feed, *extra_columns))

    def all_trips(self) -> DataFrame:
        """Read the trips of all four feeds, with a ``dataset`` column identifying the feed."""
        return self.of_each_feed(self.trips)

    def of_each_feed(self, build_df: Callable[[Feed], DataFrame]) -> DataFrame:
        """Union the results of ``build_df`` per feed, prepending the feed name as ``dataset``."""

        def build_labeled_df(feed: Feed) -> DataFrame:
            return build_df(feed).select(lit(feed.name).alias("dataset"), "*")

        return union_all(run_concurrently(self.spark, build_labeled_df, FEEDS))

    def reissues(self) -> DataFrame:
        """Read the reissued yellow months in their source schema, with a ``revision`` column."""
        return self.table("yellow_reissues")

    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, feed: Feed, transform: Transform) -> DataFrame:
        name = f"{feed.name}_trips"
        lake = Lake(self.folder)
        if self._files.exists(self._path(name)) or not self._files.exists(
            lake.raw_tables
        ):
            return transform(self.table(name))
        raw_table = open_table(self.spark, lake.raw(feed.name))
        raw_table.require_finished()
        if not raw_table.months():
            return transform(create_empty_df(self.spark, feed.delivery_columns))
        return raw_table.read(prepare=lambda df: transform(to_delivery_columns(df)))
