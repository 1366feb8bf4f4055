"""Shared helpers for corpus operators: reading tables, deduplicating by id and checkpointing."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from curbline.frames import quoted
from curbline.session import switched
from curbline.sources.scratch import broadcast_if_small, materialize

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and delete its upstream shuffle files.

    Otherwise those files remain until the next garbage collection, and a multi-step job needs
    enough disk space to hold all of them at once.

    Aggregates are also checkpointed before being joined back to their source rows, because Spark
    only splits a skewed key across tasks if both sides of the join come directly from a shuffle.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    return switched(spark, _SHUFFLE_CLEANUP_CONF, "true")


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Deduplicate on ``id_col`` so that operators can use it as a unique key in their results.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``value_col`` is
    kept. Only ids are shuffled to detect duplicates, so clean tables pass through unchanged.
    """
    valid_rows = df.filter(col(id_col).isNotNull())
    counts = valid_rows.groupBy(col(id_col).alias("id")).count()
    duplicate_ids = broadcast_if_small(
        counts.filter("count > 1").select(col("id").alias(id_col))
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    row = struct("*")
    deduplicated = (
        valid_rows.join(duplicate_ids, id_col, "left_semi")
        .select(*map(quoted, df.columns))
        .groupBy(col(id_col).alias("id"))
        .agg(max_by(row, struct(value_col, to_json(row))).alias("row"))
    )
    unique_rows = valid_rows.join(duplicate_ids, id_col, "left_anti").select(
        *map(quoted, df.columns)
    )
    return unique_rows.unionByName(deduplicated.select("row.*"))


def to_document_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per ``doc_id`` with its text as UTF-8 bytes in ``body`` (empty if null)."""
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        null_to_empty(text_col).cast("binary").alias("body"),
    )
    return deduplicate_by_id(texts, "doc_id", "body")
