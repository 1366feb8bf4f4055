"""Stage a complete partition so that it can be validated before it is visible to readers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from curbline.months import Month
from curbline.sources.files import STRICT_READ_OPTIONS, FileSystemClient


@dataclass(frozen=True)
class StagedPartition:
    """A ``folder`` of Parquet files containing ``row_count`` rows staged for one month."""

    spark: SparkSession
    month: Month
    folder: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(**STRICT_READ_OPTIONS)
            .parquet(self.folder)
        )


@contextmanager
def drafted(
    files: FileSystemClient, root: str, rows: DataFrame, month: Month
) -> Iterator[StagedPartition]:
    """Write ``rows`` to a hidden staging directory under ``root`` and clean it up on exit.

    Staging on the table's own file system allows the partition to be published with a rename.
    """
    staging_dir = f"{root}/_incoming/_{month}-{uuid.uuid4().hex}"
    observation = Observation()
    try:
        rows.observe(observation, count("*").alias("rows")).write.parquet(staging_dir)
        yield StagedPartition(
            files.spark, month, staging_dir, rows.schema, observation.get.get("rows", 0)
        )
    finally:
        files.take_back(staging_dir)
