"""Group Parquet files by schema so that each file is read with its own schema.

By default, Spark infers a directory's schema from one of its files. It then drops columns that
exist only in other files, and fails on columns that they store with a different type. Both happen
in months that were written incrementally or by several tools.

To avoid this, directories are grouped by the footer of their first file, and one Spark job per
group merges all its footers. That resolves nearly every group. A group with mixed schemas is
bisected to isolate the directories responsible, and only their files are opened individually.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.concurrency import map_io_concurrently, run_concurrently
from curbline.retrying import format_error
from curbline.sources.files import STRICT_READ_OPTIONS, FileSystemClient, ParquetFooter

log = logging.getLogger(__name__)

_MAX_CONCURRENT_JOBS = 8
# Characters that Spark's readers interpret as glob syntax.
_WILDCARD_PATTERN = re.compile(r"[\\{}\[\]*?]")


class _FooterGroup(NamedTuple):
    """Files that share a ``footer``, or directories whose first files share it."""

    footer: ParquetFooter | None
    paths: list[str]


def group_paths_by_schema(
    fs: FileSystemClient, paths: Sequence[str]
) -> dict[StructType | None, list[str]]:
    """Group files or directories by their full schema, or under None if it can't be inferred.

    A directory with mixed schemas is expanded into its files. A file that only lacks some columns
    of its directory's first file may stay in the same group, and reads as null in those columns.
    """
    spark = fs.spark
    paths_by_schema = defaultdict(list)
    mixed_paths = []
    pending = _group_by_footer(
        map_io_concurrently(lambda path: fs.parquet_footer(fs.first_file(path)), paths)
    )
    while pending:
        groups, pending = pending, []
        schemas = run_concurrently(
            spark,
            lambda group: _infer_schema(spark, group.paths),
            groups,
            _MAX_CONCURRENT_JOBS,
        )
        for (footer, group_paths), schema in zip(groups, schemas, strict=True):
            if schema is not None and (footer is None or len(schema) == footer.width):
                paths_by_schema[schema] += group_paths
            elif mid := len(group_paths) // 2:
                pending += [
                    _FooterGroup(footer, group_paths[:mid]),
                    _FooterGroup(footer, group_paths[mid:]),
                ]
            else:
                mixed_paths += group_paths
    for schema, file_paths in _group_files_by_schema(fs, mixed_paths):
        paths_by_schema[schema] += file_paths
    return dict(paths_by_schema)


def read_by_schema(fs: FileSystemClient, path: str) -> list[DataFrame]:
    """Read a file or directory as one DataFrame per schema. Spark's error names any bad file."""
    path = path.rstrip("/")

    def read_group(schema: StructType | None, paths: list[str]) -> DataFrame:
        reader = fs.spark.read.options(mergeSchema=True, **STRICT_READ_OPTIONS)
        reader = reader if paths == [path] else reader.option("basePath", path)
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    return [
        read_group(schema, paths)
        for schema, paths in group_paths_by_schema(fs, [path]).items()
    ]


def _group_files_by_schema(
    fs: FileSystemClient, directories: Sequence[str]
) -> Iterator[tuple[StructType | None, list[str]]]:
    """Yield each schema found in the directories, with the files that have it."""
    dirs_by_file = {}
    for directory, file_names in fs.data_files(directories).items():
        dirs_by_file |= {f"{directory}/{name}": directory for name in file_names}
        if not file_names:
            yield None, [directory]

    def infer_group_schema(group: _FooterGroup) -> tuple[StructType | None, list[str]]:
        escaped_paths = [
            _WILDCARD_PATTERN.sub(r"\\\g<0>", path) for path in group.paths
        ]
        if group.footer is None:
            return None, escaped_paths
        return (
            _infer_schema(
                fs.spark, escaped_paths[:1], basePath=dirs_by_file[group.paths[0]]
            ),
            escaped_paths,
        )

    groups = _group_by_footer(map_io_concurrently(fs.parquet_footer, dirs_by_file))
    yield from run_concurrently(
        fs.spark, infer_group_schema, groups, _MAX_CONCURRENT_JOBS
    )


def _group_by_footer(footers: Mapping[str, ParquetFooter | None]) -> list[_FooterGroup]:
    """Group paths by footer. A path without one has an unknown schema, so it gets its own group."""
    groups = {}
    for path, footer in footers.items():
        groups.setdefault(footer or path, _FooterGroup(footer, [])).paths.append(path)
    return list(groups.values())


def _infer_schema(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> StructType | None:
    """Return the merged schema of all files, or None if one is unreadable or types conflict."""
    try:
        reader = spark.read.options(mergeSchema=True, **STRICT_READ_OPTIONS, **options)
        return reader.parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as exc:
        log.info(
            "%d paths from %s on share no schema: %s",
            len(paths),
            paths[0],
            format_error(exc),
        )
        return None
