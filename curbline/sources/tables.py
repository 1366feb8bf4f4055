"""Parquet tables partitioned as ``year=Y/month=M`` and overwritten a whole month at a time.

Writes use Spark's dynamic partition overwrite: tasks write to a hidden staging directory, and the
partition is swapped in only after all of them have succeeded, so a failed job leaves the old data
in place. The :mod:`~curbline.sources.journal` tracks writes that were interrupted during or after
the swap, and reading such a month is an error. Any other partition with data is valid, regardless
of which writer produced it, and reads never write to the table.

Different months can be written and read concurrently. A read sees each month as it was either
before or after a write, or it fails; see :func:`read_consistent_snapshot`.
"""

from __future__ import annotations

import posixpath
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from typing import NoReturn, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from curbline.concurrency import map_io_concurrently
from curbline.frames import as_schema, create_empty_df, quoted, union_all
from curbline.functions.clock import in_months
from curbline.months import Month, parse_partition_month, format_months
from curbline.session import unsorted_writes
from curbline.sources.counting import MonthCounter
from curbline.sources.drafts import StagedPartition, drafted
from curbline.sources.errors import (
    MonthWriteIncomplete,
    MonthMissing,
    InvalidMonths,
    WriteRolledBack,
)
from curbline.sources.files import STRICT_READ_OPTIONS, FileSystemClient, compute_digest
from curbline.sources.folders import (
    DAY_KEYS,
    MONTH_KEYS,
    MonthPartitions,
    Listing,
    month_named,
    match_partition_names,
)
from curbline.sources.footers import group_paths_by_schema
from curbline.sources.journal import Journal, CommitMetadata

Result = TypeVar("Result")
Transform = Callable[[DataFrame], DataFrame]
# A month or day partition, given as the values of MONTH_KEYS or DAY_KEYS.
Partition = Month | tuple[int, ...]

# Backoff delays, in seconds, for a read that is waiting for a partition swap to finish.
_READ_RETRY_DELAYS = (0.02, 0.05, 0.1, 0.2, 0.4)


def _get_partition_keys(partitions: Sequence[Partition]) -> Sequence[str]:
    return DAY_KEYS[: len(tuple(partitions[0]))] if partitions else MONTH_KEYS


def get_partition_months(partitions: Iterable[Partition]) -> list[Month]:
    return sorted({Month(year, month) for year, month, *_ in partitions})


def write_partitioned(
    df: DataFrame, root: str, keys: Sequence[str] = MONTH_KEYS, **options: str | int
) -> None:
    """Write ``df`` partitioned by ``keys``, without buffering rows for a sort.

    ``options`` are passed to ``DataFrameWriter.save``. The format defaults to Parquet.
    """
    with unsorted_writes(df.sparkSession):
        df.write.partitionBy(*keys).save(root, **{"format": "parquet", **options})


def overwrite_partitions(
    df: DataFrame, root: str, keys: Sequence[str] = MONTH_KEYS
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others unchanged.

    The overwrite mode is set per write, because the session default would truncate the table.
    """
    write_partitioned(
        df, root, keys, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def assign_month(df: DataFrame, month: Month) -> DataFrame:
    """Set ``year`` and ``month`` to literals, which lets Spark skip the partition sort on write."""
    return df.withColumns({"year": lit(month.year), "month": lit(month.month)})


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance shuffled rows so that each month is written as a few evenly sized files.

    Otherwise every task would write a small file for every month. Adaptive query execution
    splits a large month across many tasks.
    """
    return df.hint("rebalance", *MONTH_KEYS)


@contextmanager
def emptying_unwritten(
    files: FileSystemClient,
    folders: Iterable[str],
    schema: StructType,
    keys: Sequence[str] = MONTH_KEYS,
) -> Iterator[None]:
    """Wrap a partition overwrite and truncate any of ``folders`` that it did not write to.

    Spark leaves such partitions unchanged, which would retain rows that were deleted upstream.
    """
    before = files.outlines(folders)
    yield
    for folder, signature in files.outlines(before).items():
        if signature == before[folder]:
            empty_df = create_empty_df(files.spark, schema).drop(*keys)
            empty_df.write.mode("overwrite").parquet(folder)


def scan_partitions(
    spark: SparkSession, root: str, folders: list[str], schema: StructType
) -> DataFrame:
    """Read the given partitions of the table at ``root``, with the columns in schema order."""
    if not folders:
        return create_empty_df(spark, schema)
    df = (
        spark.read.schema(schema)
        .options(basePath=root, **STRICT_READ_OPTIONS)
        .parquet(*folders)
    )
    return df.selectExpr(*map(quoted, schema.names))


class MonthlyTable:
    """A table partitioned by ``year`` and ``month``.

    Given a ``schema``, which must include both partition columns, all months are read in one scan.
    Otherwise each file is read with the schema it was written with.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = None if schema is None else as_schema(schema)
        self._files = FileSystemClient(spark)
        self._folders = MonthPartitions(self._files, self.root)
        self._journal = Journal(self._files, self._folders)

    def __contains__(self, month: Month) -> bool:
        return bool(self._folders.listing([month])) and not self.unfinished([month])

    def folder(self, month: Month) -> str:
        """Return the month's partition path, whether or not it exists yet."""
        return f"{self.root}/{self._folders.homes([month])[month]}"

    def months(self) -> list[Month]:
        """Return the fully written months in chronological order."""
        stored = self._folders.by_month(self._folders.listing())
        return sorted(stored.keys() - self.unfinished().keys())

    def all_months(self, through: Month | None = None) -> list[Month]:
        """Like :meth:`months`, but retry and then raise rather than skip an incomplete month."""

        def list_months() -> list[Month]:
            first_listing = self._folders.listing()
            incomplete = self.unfinished()
            months = {
                *self._folders.by_month(first_listing | self._folders.listing()),
                *incomplete,
            }
            selected = {
                month for month in months if through is None or month <= through
            }
            self._refuse_in_flux(selected & incomplete.keys())
            return sorted(selected)

        return _retry_read(list_months)

    def unfinished(
        self, months: Iterable[Month] | None = None
    ) -> dict[Month, list[CommitMetadata]]:
        """Return the months modified by interrupted or running writes, with their metadata."""
        return self._journal.unfinished(months)

    def notes(self, months: Iterable[Month]) -> dict[Month, CommitMetadata]:
        """Return the commit metadata for each of ``months`` that is fully written."""
        months = list(months)
        stored = self._folders.by_month(self._folders.listing(months))
        incomplete = self.unfinished(months)
        metadata = self._journal.notes(months)
        return {
            month: metadata.get(month, {})
            for month in stored
            if month not in incomplete
        }

    def note(self, month: Month) -> CommitMetadata:
        return self.notes([month]).get(month, {})

    def revisions(self, months: Iterable[Month]) -> dict[Month, int]:
        """Return each month's latest revision, including incomplete writes, or 0 if it has none."""
        months = list(months)
        # Read pending writes first, so one that commits in between is seen at least once.
        pending = self.unfinished(months)
        committed = self._journal.notes(months)
        return {
            month: max(
                meta.get("revision", 0)
                for meta in (committed.get(month, {}), *pending.get(month, ()))
            )
            for month in months
        }

    def revision(self, month: Month) -> int:
        return self.revisions([month])[month]

    def takes(self, month: Month, revision: int) -> bool:
        """Return whether ``revision`` is newer than the month's, or retries an incomplete write."""
        stored = self.revision(month)
        return revision > stored or (revision == stored and month not in self)

    def read(
        self, months: Iterable[Month] | None = None, prepare: Transform | None = None
    ) -> DataFrame:
        """Read the given months, or all by default, without listing any other month's files.

        Raises :class:`MonthMissing`, or a subclass, rather than return partial data. ``prepare``
        is applied to each scan before the union, so it can reconcile schema drift between files.
        If it rejects a schema with a ``ValueError``, :class:`InvalidMonths` lists the months.
        """
        return read_consistent_snapshot([self], months, prepare)[0]

    def require(self, month: Month) -> None:
        """Raise :class:`MonthMissing` unless the given month is fully written."""
        if month not in self:
            raise MonthMissing(f"{month} is missing or incomplete in {self.root}")

    def require_finished(self, months: Iterable[Month] | None = None) -> None:
        """Raise :class:`MonthWriteIncomplete` if any of ``months`` (default: all) is incomplete."""
        self._refuse_in_flux(self.unfinished(months))

    def file_count(self, month: Month) -> int:
        (file_names,) = self._files.data_files([self.folder(month)]).values()
        return len(file_names)

    def fingerprints(self, months: Iterable[Month]) -> dict[Month, str]:
        """Return a fingerprint per month that changes with its files, even if their names don't."""
        partition_dirs = self._folders.homes(months)
        return map_io_concurrently(
            lambda month: self._files.fingerprint(
                f"{self.root}/{partition_dirs[month]}"
            ),
            partition_dirs,
        )

    def row_counts(self, months: Sequence[Month]) -> dict[Month, int]:
        """Return the row count per month, taken from the Parquet footers."""
        keys_only = type(self)(self.spark, self.root, "year int, month int")
        count_rows = keys_only.read(months).groupBy(*MONTH_KEYS).count().collect()
        counts = {Month(row.year, row.month): row["count"] for row in count_rows}
        return {month: counts.get(month, 0) for month in months}

    def replace(
        self,
        df: DataFrame,
        months: Sequence[Month],
        notes: Mapping[Month, CommitMetadata] | None = None,
    ) -> dict[Month, int]:
        """Overwrite ``months`` with ``df``, truncating any month that it has no rows for.

        Every row must belong to one of the months. Returns the number of rows written per month.
        """
        if not months:
            return {}
        if len(months) == 1:
            df = assign_month(df, months[0])
        with self.replacing(months, df.schema, notes) as partition_dirs:
            row_counts = self._write(df, partition_dirs)
        return {month: row_counts[month] for month in months}

    def draft(
        self, df: DataFrame, month: Month
    ) -> AbstractContextManager[StagedPartition]:
        """Stage a month's data, hidden from readers. ``df`` must omit ``year`` and ``month``."""
        return drafted(self._files, self.root, df, month)

    def publish(
        self, staged: StagedPartition, metadata: CommitMetadata | None = None
    ) -> None:
        """Replace a month with its staged partition.

        A new month needs only a rename. The data is rewritten only if the partition already exists.
        """
        month = staged.month
        with self.replacing(
            [month], staged.schema, {month: metadata or {}}
        ) as partition_dirs:
            if not self._files.move_if_free(
                staged.folder, f"{self.root}/{partition_dirs[month]}"
            ):
                self._write(assign_month(staged.read(), month), partition_dirs)

    def replace_slices(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Like :meth:`replace`, for month partitions or the day partitions nested within them."""
        if partitions:
            keys = _get_partition_keys(partitions)
            with self.replacing(partitions, df.schema) as partition_dirs:
                rebalanced_df = match_partition_names(df, partition_dirs).hint(
                    "rebalance", *keys
                )
                overwrite_partitions(rebalanced_df, self.root, keys)

    @contextmanager
    def replacing(
        self,
        partitions: Sequence[Partition],
        schema: StructType,
        notes: Mapping[Month, CommitMetadata] | None = None,
        linked_tables: Sequence[MonthlyTable] = (),
    ) -> Iterator[dict[Month, str]]:
        """Wrap a custom write with the journaling and truncation that :meth:`replace` performs.

        Yields each month's partition directory name. A month counts as incomplete as soon as its
        partition changes in this table or in any of the ``linked_tables``.
        """
        partition_dirs = self._folders.homes(get_partition_months(partitions))
        relative_paths = defaultdict(list)
        for year, month_of_year, *day in partitions:
            month = Month(year, month_of_year)
            relative_paths[month].append(
                "/".join([partition_dirs[month], *(f"day={value}" for value in day)])
            )
        target_paths = [
            f"{self.root}/{path}"
            for month in relative_paths
            for path in relative_paths[month]
        ]
        for table in linked_tables:
            for month in partition_dirs:
                relative_paths[month].append(
                    posixpath.relpath(table.folder(month), self.root)
                )
        with (
            self._journal.writing(relative_paths, notes or {}),
            emptying_unwritten(
                self._files, target_paths, schema, _get_partition_keys(partitions)
            ),
        ):
            yield partition_dirs

    def overwrite(self, df: DataFrame) -> dict[Month, int]:
        """Overwrite the months present in ``df`` and return the number of rows written to each.

        Rows with a null month go to a separate partition, which is overwritten in the same way.
        There must be no concurrent writes to the table.
        """
        partition_dirs = self._folders.by_month(self._folders.listing())
        with self._journal.writing_anywhere():
            return dict(self._write(df, partition_dirs))

    def _write(
        self, df: DataFrame, partition_dirs: Mapping[Month, str]
    ) -> Counter[Month]:
        counter = MonthCounter()
        overwrite_partitions(
            match_partition_names(counter.watch(df), partition_dirs), self.root
        )
        return counter.counts()

    @contextmanager
    def _spare_copy(self, month: Month, schema: StructType) -> Iterator[DataFrame]:
        """Yield a backup of the month for rollback; empty if the month is missing or incomplete."""
        if month in self:
            with self.draft(self.read([month]).drop(*MONTH_KEYS), month) as backup:
                yield assign_month(backup.read(), month)
        else:
            yield create_empty_df(self.spark, schema)

    def _put_back(
        self, backup_df: DataFrame, partition_dirs: Mapping[Month, str]
    ) -> None:
        folders = [f"{self.root}/{name}" for name in partition_dirs.values()]
        with emptying_unwritten(self._files, folders, backup_df.schema):
            self._write(backup_df, partition_dirs)

    def _refuse_in_flux(self, months: Iterable[Month | str]) -> None:
        if names := format_months(months):
            raise MonthWriteIncomplete(
                f"a write of {names} in {self.root} has not finished"
            )

    def _require_same(
        self, listing: Listing, current: Mapping[str, str | None]
    ) -> None:
        self._refuse_in_flux(
            {month_named(name) or name for name, _ in listing.items() ^ current.items()}
        )

    def _settled_listing(self, months: Sequence[Month] | None) -> Listing:
        """List the partitions, checking that every requested month is present and complete.

        A partition swap that overlaps the first listing is always detected: either the journal
        still shows it as incomplete, or it has finished and the second listing differs.
        """
        listing = self._folders.listing(months)
        self.require_finished(months)
        missing = set(months or ()) - self._folders.by_month(listing).keys()
        if months is None or missing:
            self._require_same(listing, self._folders.listing(months))
        if missing:
            raise MonthMissing(f"{self.root} lacks {format_months(missing)}")
        return listing

    def _scan(self, listing: Listing, prepare: Transform | None) -> DataFrame:
        """Build one scan per distinct file schema, apply ``prepare`` and union the results."""
        paths_by_schema = self._by_layout([f"{self.root}/{name}" for name in listing])
        scans = []
        errors = {
            parse_partition_month(path)
            or path: f"{posixpath.basename(path)} can't be read"
            for path in paths_by_schema.pop(None, ())
        }
        for schema, paths in paths_by_schema.items():
            try:
                df = scan_partitions(self.spark, self.root, paths, schema)
                scans.append(prepare(df) if prepare else df)
            except ValueError as exc:
                errors |= {
                    parse_partition_month(path) or path: str(exc) for path in paths
                }
        if errors:
            raise InvalidMonths(self.root, errors)
        return union_all(scans)

    def _by_layout(self, folders: list[str]) -> dict[StructType | None, list[str]]:
        if self.schema is not None:
            return {self.schema: folders}
        if not folders:
            raise MonthMissing(f"there are no months in {self.root}")
        paths_by_schema = defaultdict(list)
        for file_schema, paths in group_paths_by_schema(self._files, folders).items():
            paths_by_schema[
                None if file_schema is None else _add_month_keys(file_schema)
            ] += paths
        return paths_by_schema


def _add_month_keys(file_schema: StructType) -> StructType:
    """Append the partition columns to a file schema, replacing data columns of the same name."""
    data_fields = (
        field for field in file_schema if field.name.lower() not in MONTH_KEYS
    )
    return StructType(
        [*data_fields, *(StructField(key, IntegerType()) for key in MONTH_KEYS)]
    )


def _retry_read(read_fn: Callable[[], Result]) -> Result:
    for delay in _READ_RETRY_DELAYS:
        with suppress(MonthWriteIncomplete):
            return read_fn()
        time.sleep(delay)
    return read_fn()


def read_consistent_snapshot(
    tables: Sequence[MonthlyTable],
    months: Iterable[Month] | None = None,
    prepare: Transform | None = None,
) -> list[DataFrame]:
    """Read a consistent snapshot of the same months across several tables.

    Spark lists a directory only once, when the scan is created. The partitions are therefore
    checked before and after that, and the read is retried if a concurrent write changed them.
    Raises :class:`MonthWriteIncomplete` once the retries are exhausted. Overwriting a month after
    this returns deletes the listed files, which fails the job that reads them.
    """
    months = None if months is None else list(months)

    def read_snapshot() -> list[DataFrame]:
        listings = [(table, table._settled_listing(months)) for table in tables]
        try:
            return [table._scan(listing, prepare) for table, listing in listings]
        finally:
            for table, listing in listings:
                table._require_same(listing, table._folders.outlines(listing))

    return _retry_read(read_snapshot)


def replace_month_in_tables(
    dfs_by_table: Mapping[MonthlyTable, DataFrame],
    month: Month,
    metadata: CommitMetadata | None = None,
) -> list[int]:
    """Overwrite one month in several tables on the same file system and return their row counts.

    The month counts as incomplete in all tables from the first partition swap until the last one
    finishes, so readers never see new data in one table and old data in another.

    The first table should be the largest. It is written and committed last, so if it has the
    month, they all do. The other tables are backed up and rolled back if a write fails; a table
    that lacked the month is then left with an empty partition. The month stays incomplete only if
    the last swap itself fails, the rollback also fails, or the run is interrupted.
    """
    dfs = {table: assign_month(df, month) for table, df in dfs_by_table.items()}
    primary, *secondaries = dfs
    try:
        with ExitStack() as stack:
            partition_dirs, row_counts = {}, {}
            for table in dfs:
                linked_tables = [other for other in dfs if other is not table]
                write_context = table.replacing(
                    [month], dfs[table].schema, {month: metadata or {}}, linked_tables
                )
                partition_dirs[table] = stack.enter_context(write_context)
            backups = {
                t: stack.enter_context(t._spare_copy(month, dfs[t].schema))
                for t in secondaries
            }
            before = {table: table._folders.listing([month]) for table in dfs}
            try:
                for table in (*secondaries, primary):
                    row_counts[table] = table._write(dfs[table], partition_dirs[table])[
                        month
                    ]
            except Exception as exc:
                changed = [t for t in dfs if t._folders.listing([month]) != before[t]]
                if primary in changed:
                    raise
                for table in changed:
                    table._put_back(backups[table], partition_dirs[table])
                raise WriteRolledBack from exc
    except WriteRolledBack as rollback:
        raise rollback.__cause__ from None
    return [row_counts[table] for table in dfs]


class StreamedTable(MonthlyTable):
    """A monthly table that a streaming file sink appends to.

    The sink's metadata log, not the directory listing, determines which files belong to the table,
    so it must be read from its root path, and months cannot be overwritten.
    """

    LOG = "_spark_metadata"

    def __contains__(self, month: Month) -> bool:
        return not self.read([month]).isEmpty()

    def months(self) -> list[Month]:
        return sorted(filter(None, self._logged_files()))

    def all_months(self, through: Month | None = None) -> list[Month]:
        return [month for month in self.months() if through is None or month <= through]

    def fingerprints(self, months: Iterable[Month]) -> dict[Month, str]:
        files_by_month = self._logged_files()
        return {month: compute_digest(files_by_month[month]) for month in months}

    def read(
        self, months: Iterable[Month] | None = None, prepare: Transform | None = None
    ) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        df = reader.options(**STRICT_READ_OPTIONS).parquet(self.root)
        if months is not None:
            df = df.filter(in_months(months))
        return prepare(df) if prepare else df

    def replacing(
        self,
        partitions: Sequence[Partition],
        schema: StructType,
        notes: Mapping[Month, CommitMetadata] | None = None,
        linked_tables: Sequence[MonthlyTable] = (),
    ) -> NoReturn:
        self._refuse()

    def draft(self, df: DataFrame, month: Month) -> NoReturn:
        self._refuse()

    def overwrite(self, df: DataFrame) -> NoReturn:
        self._refuse()

    def _refuse(self) -> NoReturn:
        raise RuntimeError(
            f"{self.root} is filled by a stream, and only that may write to it"
        )

    def _logged_files(self) -> defaultdict[Month | None, list[str]]:
        files_by_month = defaultdict(list)
        for path in self.read().inputFiles():
            files_by_month[parse_partition_month(path)].append(path.rpartition("/")[2])
        return files_by_month


def open_table(
    spark: SparkSession, root: str, schema: StructType | str | None = None
) -> MonthlyTable:
    """Open the monthly table at ``root``, whether it is written by batch jobs or by a stream."""
    is_streamed = FileSystemClient(spark).exists(f"{root}/{StreamedTable.LOG}")
    return (StreamedTable if is_streamed else MonthlyTable)(spark, root, schema)
