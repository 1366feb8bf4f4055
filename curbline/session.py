"""Spark session setup for the CLI, and config overrides that the library needs in any session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Active overrides: (session, config key) -> (reference count across threads, original value).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_CONF_LOCK = threading.Lock()

_DEFAULT_CONF = {
    # Checkpoints are only needed while the DataFrame that created them is still referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each task holds one sketch per zone and month. Above the default of 128, Spark would fall
    # back to sort-based aggregation and sort all of the task's trips.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Each task writes only a few months. One open writer per month avoids sorting rows by month.
    _MAX_WRITERS_KEY: "16",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide config value. The last thread to exit restores it."""
    key = (spark, name)
    with _CONF_LOCK:
        if key not in _CONF_OVERRIDES:
            _CONF_OVERRIDES[key] = (0, spark.conf.get(name))
            spark.conf.set(name, value)
        ref_count, original_value = _CONF_OVERRIDES[key]
        _CONF_OVERRIDES[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            ref_count, original_value = _CONF_OVERRIDES.pop(key)
            if ref_count > 1:
                _CONF_OVERRIDES[key] = (ref_count - 1, original_value)
            else:
                spark.conf.set(name, original_value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables concurrent output writers for a partitioned write.

    By default, a task buffers all its rows to sort them by partition. With concurrent writers, it
    buffers one encoded row group per file and sorts the remaining rows only if it exceeds the open
    file limit. A limit already configured on the session takes precedence.
    """
    max_writers = spark.conf.get(_MAX_WRITERS_KEY)
    return switched(
        spark,
        _MAX_WRITERS_KEY,
        max_writers if int(max_writers) > 0 else _DEFAULT_CONF[_MAX_WRITERS_KEY],
    )
