"""File system operations that jobs need in addition to Spark's readers and writers.

Other jobs may add or remove files concurrently, so paths are used without first checking that they
exist. A missing path is treated as empty, and all other errors are raised.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property
from typing import Any, NamedTuple

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from curbline.concurrency import map_io_concurrently

# Corrupt or missing files must fail the read, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# Like Spark's readers, ignore names that start with a dot or an underscore.
_DATA_FILE_GLOB = "[^_.]*"
# Spark, like most engines, includes a UUID in each file name, so names are never reused.
_UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# Enough trailing bytes of a Parquet file to cover the sizes and statistics of its last row groups.
_TAIL_BYTES = 2**16
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


class ParquetFooter(NamedTuple):
    """The column count and serialized schema from a Parquet file's footer."""

    width: int
    columns: str


def compute_digest(values: Iterable) -> str:
    """Return a short, order-independent hash of ``values``."""
    return hashlib.sha256(json.dumps(sorted(values)).encode()).hexdigest()[:32]


class FileSystemClient:
    """Inspects paths and stores small JSON metadata files via the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, fetched from the JVM as a single string."""
        statuses = self._statuses(pattern)
        if not statuses:
            return []
        to_paths, to_sequence = self._path_converters
        return sorted(to_sequence(to_paths(statuses)).mkString("\0").split("\0"))

    def data_files(self, directories: Iterable[str]) -> dict[str, list[str]]:
        """List the data file names in each directory, including its partition subdirectories."""
        names_by_parent = defaultdict(list)
        files_by_dir = {}
        for directory in directories:
            parent, _, name = directory.rpartition("/")
            names_by_parent[parent].append(name)
            files_by_dir[directory] = []

        def list_children(parent: str) -> list[str]:
            return self.glob(
                f"{parent}/{{{','.join(names_by_parent[parent])}}}/{_DATA_FILE_GLOB}"
            )

        partitions = []
        for parent, paths in map_io_concurrently(
            list_children, names_by_parent
        ).items():
            for _, name, child in (path.rsplit("/", 2) for path in paths):
                if "=" in child and "." not in child:
                    partitions.append(f"{parent}/{name}/{child}")
                else:
                    files_by_dir[f"{parent}/{name}"].append(child)
        for partition, names in (
            self.data_files(partitions) if partitions else {}
        ).items():
            directory, _, child = partition.rpartition("/")
            files_by_dir[directory] += [f"{child}/{name}" for name in names]
        return files_by_dir

    def outlines(self, directories: Iterable[str]) -> dict[str, str | None]:
        """Return a digest of each directory's data file names, or None if it has no data files.

        Every write generates new file names, so adding, replacing or removing a file changes the
        digest.
        """
        files_by_dir = self.data_files(directories)
        return {
            directory: compute_digest(names) if names else None
            for directory, names in files_by_dir.items()
        }

    def fingerprint(self, path: str) -> str:
        """Return a digest that detects changes by any writer to a file or a directory's data files.

        It covers names, sizes and modification times. An overwrite can leave all three unchanged,
        so it also covers the store's ETag or, if there is none, the file's trailing bytes.
        """
        statuses = self._statuses(path)
        if statuses and statuses[0].isDirectory():
            statuses = self._statuses(f"{path}/{_DATA_FILE_GLOB}")
        return compute_digest(map(self._facts, statuses))

    def first_file(self, path: str) -> str:
        """Return a directory's first data file or partition, or ``path`` itself if it is a file."""
        return next(iter(self.glob(f"{path}/{_DATA_FILE_GLOB}")), path)

    def parquet_footer(self, path: str) -> ParquetFooter | None:
        """Return a file's Parquet footer, or None if it can't be read.

        Spark infers the same schema for files with equal footers, but runs a job for each one.
        """
        try:
            input_file_cls = self._java(
                "org.apache.parquet.hadoop.util.HadoopInputFile"
            )
            reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
            with closing(
                reader_cls.open(
                    input_file_cls.fromPath(self._path(path), self._settings)
                )
            ) as reader:
                footer = reader.getFileMetaData()
        except Py4JJavaError:
            return None
        schema = footer.getSchema()
        spark_schema = footer.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)
        return ParquetFooter(
            schema.getFieldCount(), f"{schema.toString()}{spark_schema}"
        )

    def write_note(self, path: str, metadata: dict[str, Any]) -> None:
        """Write JSON to a hidden temp file and rename it, so readers never see a partial write."""
        fs, hadoop_path = self._resolve_bare(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(metadata).encode())
        if not fs.rename(temp_path, hadoop_path):
            self._rename_over(temp_path, hadoop_path)

    def read_note(self, path: str) -> dict[str, Any]:
        """Read a JSON metadata file; return ``{}`` if it is empty, missing or deleted mid-read."""
        fs, hadoop_path = self._resolve_bare(path)
        try:
            with closing(fs.open(hadoop_path)) as stream:
                return json.loads(stream.readAllBytes() or "{}")
        except Py4JJavaError as error:
            # The local file system also reports permission errors as FileNotFoundException.
            is_not_found = self._is_a(
                error.java_exception, "java.io.FileNotFoundException"
            )
            if is_not_found and "Permission denied" not in str(
                error.java_exception.getMessage()
            ):
                return {}
            raise

    def move_if_free(self, staging_dir: str, target: str) -> bool:
        """Rename this run's hidden staging directory; return False if ``target`` already exists."""
        fs, target_path = self.resolve(target)
        if fs.exists(target_path):
            return False
        source_path = self._path(staging_dir)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"{staging_dir} could not be renamed to {target}")
        # If the target was created concurrently, the rename moved the source inside it.
        nested_path = self._path(target_path, source_path.getName())
        if has_conflict := fs.exists(nested_path):
            fs.rename(nested_path, source_path)
        return not has_conflict

    def take_back(self, path: str) -> None:
        """Delete a metadata file or temporary copy written by this run."""
        fs, hadoop_path = self.resolve(path)
        fs.delete(hadoop_path, True)

    def _statuses(self, pattern: str) -> Any:
        fs, hadoop_path = self.resolve(pattern)
        try:
            return fs.globStatus(hadoop_path) or ()
        except Py4JJavaError:
            # A directory deleted during listing causes a transient, generic I/O error. Retry once.
            return fs.globStatus(hadoop_path) or ()

    def _facts(self, status: Any) -> tuple:
        name = status.getPath().getName()
        metadata = (name, status.getLen(), status.getModificationTime())
        if _UUID_PATTERN.search(name):
            return metadata
        if status.isDirectory():
            return (name, self.fingerprint(status.getPath().toString()))
        if self._is_a(status, "org.apache.hadoop.fs.EtagSource") and status.getEtag():
            return (*metadata, status.getEtag())
        fs, hadoop_path = self._resolve_bare(status.getPath().toString())
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(max(0, status.getLen() - _TAIL_BYTES))
            return (
                *metadata,
                hashlib.sha256(stream.readNBytes(_TAIL_BYTES)).hexdigest(),
            )

    def _resolve_bare(self, path: str) -> tuple[Any, Any]:
        """Like :meth:`resolve`, but bypass local checksum files, which make renames non-atomic."""
        fs, hadoop_path = self.resolve(path)
        return self._bare_local_system if fs.getScheme() == "file" else fs, hadoop_path

    @cached_property
    def _bare_local_system(self) -> Any:
        fs = self._java("org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(fs.getUri(), self._settings)
        return fs

    @cached_property
    def _path_converters(self) -> tuple[Any, Any]:
        to_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths
        return to_paths, self._java("scala.Predef").genericWrapArray

    def _rename_over(self, source: Any, target: Any) -> None:
        """Rename with overwrite, which HDFS and similar stores only support via ``FileContext``."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._settings).rename(
            source, target, options
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    def _is_a(self, java_object: Any, class_name: str) -> bool:
        return is_instance_of(self.spark.sparkContext._gateway, java_object, class_name)
