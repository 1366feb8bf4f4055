"""Locate and read a publisher's monthly source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbline.feeds import Feed, get_file_format, file_name
from curbline.months import Month
from curbline.sources import csv_lines
from curbline.sources.files import FileSystemClient, compute_digest
from curbline.sources.footers import read_by_schema


@dataclass(frozen=True)
class Delivery:
    """The source files or directories available for one month of a feed."""

    feed: Feed
    month: Month
    file_format: str
    paths: tuple[str, ...]


class Publisher:
    """Locates deliveries using path templates.

    Templates may reference ``dataset``, ``year``, ``month`` and ``file_format``. Months through
    ``last_csv_year`` are CSV, and later ones are Parquet. With several templates, a delivery
    includes the files matched by any of them. Subclass this to ingest from another kind of source.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: str | Sequence[str],
        last_csv_year: int | None = None,
    ):
        self.spark = spark
        self._templates = [templates] if isinstance(templates, str) else list(templates)
        self._last_csv_year = last_csv_year
        self._files = FileSystemClient(spark)

    def offer(self, feed: Feed, month: Month) -> Delivery | None:
        """Return the delivery for a month, or None if no source files exist."""
        candidate_paths = (
            file_name(feed, month, self._last_csv_year, t) for t in self._templates
        )
        paths = tuple(filter(self._files.exists, candidate_paths))
        file_format = get_file_format(month, self._last_csv_year)
        return Delivery(feed, month, file_format, paths) if paths else None

    def read(self, delivery: Delivery) -> list[DataFrame]:
        """Read one DataFrame per Parquet path and schema, or one DataFrame of all CSV lines."""
        if delivery.file_format == "csv":
            return [csv_lines.read_lines(self.spark, delivery.paths)]
        return [
            df for path in delivery.paths for df in read_by_schema(self._files, path)
        ]

    def fingerprint(self, delivery: Delivery) -> str:
        """Return a digest that changes when the delivery is republished."""
        return compute_digest(map(self._files.fingerprint, delivery.paths))
