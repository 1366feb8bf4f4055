"""Small-file compaction for monthly tables.

Each month is copied to a staging directory and then overwritten from that copy. The journal's
commit metadata records the staging path, so the next run can recover a partially written month.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from curbline.months import Month
from curbline.operators.reconciling import union_with_schema_merge
from curbline.retrying import run_with_retries, format_error
from curbline.sources.errors import InvalidMonths
from curbline.sources.files import STRICT_READ_OPTIONS, FileSystemClient
from curbline.sources.footers import read_by_schema
from curbline.sources.journal import CommitMetadata
from curbline.sources.scratch import broadcast_if_small
from curbline.sources.tables import MonthlyTable, open_table

log = logging.getLogger(__name__)

TARGET_ROWS_PER_FILE = 1_000_000

_COMPACTED_FROM_KEY = "compacted_from"


@dataclass(frozen=True)
class CompactionReport:
    """A month's row count and its data file counts before and after compaction."""

    month: Month
    rows: int
    files_before: int
    files_after: int


def compact(
    spark: SparkSession,
    root: str,
    target_rows: int = TARGET_ROWS_PER_FILE,
    through: Month | None = None,
) -> list[CompactionReport]:
    """Rewrite months that have too many files or an oversized file, oldest first.

    A month qualifies if it has more files than needed at ``target_rows`` rows each, or a file with
    more than twice that many rows. Months after ``through`` are skipped. Concurrent writes to a
    month are not allowed during its compaction.

    Files with different schemas are merged with
    :func:`~curbline.operators.reconciling.union_with_schema_merge`. A month that can't be read or
    merged losslessly is left unchanged and listed in an error raised after the others finish.
    """
    table = open_table(spark, root)
    reports = []
    errors = {}
    interrupted = {
        month: commits[0]
        for month, commits in table.unfinished().items()
        if all(_COMPACTED_FROM_KEY in commit for commit in commits)
    }
    for month in sorted({*table.months(), *interrupted}):
        if through is not None and month > through:
            break
        task = partial(
            _compact_month, table, month, interrupted.get(month), target_rows
        )
        outcome = run_with_retries(f"the compaction of {month}", task, retries=0)
        if outcome.failure:
            errors[month] = format_error(outcome.failure)
        else:
            reports.append(outcome.result)
            log.info("%s", outcome.result)
    if errors:
        raise InvalidMonths(table.root, errors)
    return reports


def _compact_month(
    table: MonthlyTable, month: Month, stopped: CommitMetadata | None, target_rows: int
) -> CompactionReport:
    """Compact a month if needed, or resume from the staging copy recorded in ``stopped``."""
    fs = FileSystemClient(table.spark)
    files_before = table.file_count(month)
    source_path = stopped[_COMPACTED_FROM_KEY] if stopped else table.folder(month)
    # Read a dummy column that no file contains, so rows can be counted regardless of schema.
    dummy_df = (
        table.spark.read.schema("_blank int")
        .options(**STRICT_READ_OPTIONS)
        .parquet(source_path)
    )
    stats = _count_rows_per_file(dummy_df).agg(F.sum("count"), F.max("count")).first()
    row_count, max_file_rows = (value or 0 for value in stats)
    target_files = max(1, -(-row_count // target_rows))
    if stopped:
        _rewrite_partition(table, month, stopped, target_files, target_rows)
    elif files_before > target_files or max_file_rows > 2 * target_rows:
        staging_path = f"{table.root}/_compaction/{month}-{uuid.uuid4().hex}"
        union_with_schema_merge(read_by_schema(fs, source_path)).write.parquet(
            staging_path
        )
        _rewrite_partition(
            table,
            month,
            {**table.note(month), _COMPACTED_FROM_KEY: staging_path},
            target_files,
            target_rows,
        )
        fs.take_back(staging_path)
    return CompactionReport(month, row_count, files_before, table.file_count(month))


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy(col("_metadata.file_path").alias("_file")).count()


def _rewrite_partition(
    table: MonthlyTable,
    month: Month,
    metadata: CommitMetadata,
    num_files: int,
    target_rows: int,
) -> None:
    """Rewrite a month from staging, repartitioning by global row index for exact rows per file."""
    staged_df = table.spark.read.options(**STRICT_READ_OPTIONS).parquet(
        metadata[_COMPACTED_FROM_KEY]
    )
    # The unpartitioned window only processes one row per file.
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = broadcast_if_small(
        _count_rows_per_file(staged_df).select("_file", row_offset.alias("_first"))
    )
    indexed_df = staged_df.withColumns(
        {"_file": col("_metadata.file_path"), "_place": col("_metadata.row_index")}
    ).join(offsets_df, "_file")
    partition_id = floor((col("_first") + col("_place")) / target_rows).cast("int")
    repartitioned_df = indexed_df.repartitionById(num_files, partition_id).drop(
        "_file", "_place", "_first"
    )
    table.replace(repartitioned_df, [month], {month: metadata})
