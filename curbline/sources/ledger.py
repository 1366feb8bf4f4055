"""Tables built incrementally from many inputs, each of which must be applied exactly once.

Tables are partitioned by month, or by day within each month. An input is one delivery or one
micro-batch, and only the partitions it has rows for are read or written. Updates are idempotent,
so a job interrupted at any point can safely be rerun.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.types import StructType

from curbline.months import Month
from curbline.sources.files import FileSystemClient
from curbline.sources.folders import slice_folder
from curbline.sources.scratch import materialize
from curbline.sources.tables import (
    MONTH_KEYS,
    MonthlyTable,
    Partition,
    Transform,
    emptying_unwritten,
    get_partition_months,
    overwrite_partitions,
    scan_partitions,
)

_SOURCE_COLUMN = "source"


def collect_partitions(df: DataFrame, partition_keys: Sequence[str]) -> list[Partition]:
    """Return the partitions in ``df`` in chronological order, collecting one row for each."""
    return sorted(map(tuple, df.select(*partition_keys).dropna().distinct().collect()))


def make_sum_combiner(*group_keys: str, **aggregates: Column) -> Transform:
    """Build a transform that merges partial aggregates by ``group_keys``.

    Every other column is summed unless ``aggregates`` provides an expression for it.
    """

    def combine(df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in group_keys)
        return df.groupBy(*group_keys).agg(
            *(aggregates.get(c, F.sum(c)).alias(c) for c in value_columns)
        )

    return combine


class SourcePartitionedTable:
    """A table subpartitioned by ``source=NAME``. Writing a source again replaces its rows."""

    def __init__(
        self, spark: SparkSession, root: str, partition_keys: Sequence[str] = MONTH_KEYS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(partition_keys)
        self._files = FileSystemClient(spark)
        self._all_slices = f"{self.root}/{slice_folder(['*'] * len(partition_keys))}"

    def record(self, source: str, df: DataFrame) -> list[Partition]:
        """Replace all rows from ``source`` with ``df`` and return the affected partitions.

        These include partitions from which an earlier version of the source's rows is removed.
        """
        source_glob = f"{self._all_slices}/{_SOURCE_COLUMN}={source}"
        with emptying_unwritten(
            self._files, self._files.glob(source_glob), df.schema, self.keys
        ):
            tagged_df = df.hint("rebalance", *self.keys).withColumn(
                _SOURCE_COLUMN, lit(source)
            )
            overwrite_partitions(tagged_df, self.root, (*self.keys, _SOURCE_COLUMN))
        partition_regex = re.compile(
            f"/{slice_folder(['(-?[0-9]+)'] * len(self.keys))}/[^/]+$"
        )
        matches = filter(
            None, map(partition_regex.search, self._files.glob(source_glob))
        )
        return sorted(tuple(map(int, match.groups())) for match in matches)

    def read(
        self,
        schema: StructType,
        partitions: Iterable[Partition] | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default), excluding the source named by ``without``."""
        if partitions is None:
            paths = self._files.glob(self._all_slices)
        else:
            requested_paths = (
                f"{self.root}/{slice_folder(partition)}" for partition in partitions
            )
            paths = [path for path in requested_paths if self._files.exists(path)]
        df = self._scan(paths, schema)
        return (
            df if without is None else df.filter(col(_SOURCE_COLUMN) != without)
        ).drop(_SOURCE_COLUMN)

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        stored_schema = StructType(list(schema)).add(_SOURCE_COLUMN, "string")
        return scan_partitions(self.spark, self.root, paths, stored_schema)


class RevisableTable:
    """A table computed by applying ``combine`` to the latest rows from every source.

    Each source is stored separately so that it can be replaced. This suits tables with a few
    sources per partition, such as monthly deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_root: str,
        ledger_root: str,
        combine: Transform,
        partition_keys: Sequence[str] = MONTH_KEYS,
    ):
        self.table = MonthlyTable(spark, table_root)
        self.ledger = SourcePartitionedTable(spark, ledger_root, partition_keys)
        self._combine = combine

    def merge(self, source: str, source_df: DataFrame) -> list[Month]:
        """Upsert the groups affected by ``source_df`` and return their months."""
        partitions = self.ledger.record(source, source_df)
        combined_df = self._combine(self.ledger.read(source_df.schema, partitions))
        self.table.replace_slices(combined_df, partitions)
        return get_partition_months(partitions)


class IncrementalTable:
    """A table computed by applying ``finalize`` to the running aggregates of all batches.

    Each partition keeps one set of aggregates, merged by ``combine``, so the cost of a batch does
    not depend on how many preceded it. State is double-buffered: new aggregates are written to the
    partition's inactive ``side`` directory, then a single metadata write activates them and commits
    the batch ID. A batch retried before the commit starts from the same state, and one replayed
    after it is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_root: str,
        state_root: str,
        combine: Transform,
        finalize: Transform,
        partition_keys: Sequence[str] = MONTH_KEYS,
    ):
        self.table = MonthlyTable(spark, table_root)
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._keys = tuple(partition_keys)
        self._root = state_root.rstrip("/")
        self._add_up = combine
        self._present = finalize

    def merge(self, batch_id: int, batch_df: DataFrame) -> list[Month]:
        """Merge a batch's partial aggregates and return the affected months.

        ``batch_df`` is evaluated twice.
        """
        partitions = collect_partitions(batch_df, self._keys)
        commit_path = f"{self._root}/_current.json"
        last_commit = self._files.read_note(commit_path) or {"batch": -1, "sides": {}}
        if batch_id <= last_commit["batch"] or not partitions:
            return get_partition_months(partitions)

        partition_dirs, buffer_ids = (
            list(map(slice_folder, partitions)),
            last_commit["sides"],
        )
        state_paths = [
            f"{self._root}/{name}/side={buffer_ids[name]}"
            for name in partition_dirs
            if name in buffer_ids
        ]
        state_schema = StructType(list(batch_df.schema)).add("side", "integer")
        previous_df = scan_partitions(
            self._spark, self._root, state_paths, state_schema
        ).drop("side")
        merged_df = materialize(
            self._add_up(previous_df.unionByName(batch_df.dropna(subset=self._keys)))
        )

        buffer_ids |= {name: 1 - buffer_ids.get(name, 1) for name in partition_dirs}
        partition_dir_col = format_string(
            slice_folder(["%d"] * len(self._keys)), *self._keys
        )
        buffer_id_col = partition_dir_col.isin(
            [name for name in partition_dirs if buffer_ids[name]]
        ).cast("int")
        state_df = merged_df.hint("rebalance", *self._keys).withColumn(
            "side", buffer_id_col
        )
        overwrite_partitions(state_df, self._root, (*self._keys, "side"))
        self.table.replace_slices(self._present(merged_df), partitions)
        self._files.write_note(commit_path, {"batch": batch_id, "sides": buffer_ids})
        return get_partition_months(partitions)
