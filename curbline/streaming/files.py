"""Helpers for streaming new files from a directory and processing them in micro-batches."""

from __future__ import annotations

import logging
import threading
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

log = logging.getLogger(__name__)

Report = TypeVar("Report")

# By default Spark ignores files more than a week older than the newest one it has seen, which
# could skip a delivery that was copied with its original modification time.
_ANY_FILE_AGE = "36500d"

# A long-running stream retains only its latest reports in memory. All reports are logged.
KEPT_REPORTS = 100


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    Without an ``interval``, such as ``"6 hours"``, the stream processes available data and stops.
    ``batch_bytes`` limits the micro-batch size, and therefore the work lost on an interruption.
    """

    interval: str | None = None
    batch_bytes: int = 256 * 2**30

    def seconds(self, spark: SparkSession) -> float | None:
        """Return the interval in seconds as parsed by Spark (at least 1), or None if unset."""
        if self.interval is None:
            return None
        trigger = getattr(spark._jvm, "org.apache.spark.sql.streaming.Trigger")
        return max(1.0, trigger.ProcessingTime(self.interval).intervalMs() / 1000)

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        options = {"maxBytesPerTrigger": self.batch_bytes, "maxFileAge": _ANY_FILE_AGE}
        return spark.readStream.schema(schema).options(**options)

    def writer(self, stream_df: DataFrame, state_root: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{state_root}/checkpoint"
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )


def read_file_stream(
    spark: SparkSession, inbox: str, columns: str, trigger_config: Pace
) -> DataFrame:
    """Stream Parquet files with a feed's ``columns`` from ``inbox`` and its subdirectories."""
    reader = trigger_config.reader(spark, f"{columns}, file_year int, file_month int")
    return reader.option("recursiveFileLookup", True).parquet(inbox)


def for_each_batch(
    stream_df: DataFrame,
    state_root: str,
    trigger_config: Pace,
    process_batch: Callable[[DataFrame, int], Report],
    between: Callable[[], Report] | None = None,
) -> list[Report]:
    """Run ``process_batch`` on every micro-batch, logging and returning its reports.

    After a failure Spark replays the same rows with the same batch ID, so ``process_batch`` must be
    idempotent. ``between`` is a callback for work that is not triggered by new files. It runs after
    the last batch, and once per interval in a long-running stream, never concurrently with a batch.
    """
    reports = deque(maxlen=KEPT_REPORTS if trigger_config.interval else None)
    lock = threading.Lock()

    def process_and_report(batch_df: DataFrame, batch_id: int) -> None:
        with lock:
            reports.append(process_batch(batch_df, batch_id))
            log.info("batch %d: %s", batch_id, reports[-1])

    def run_between_batches() -> None:
        with lock:
            if between and (report := between()):
                reports.append(report)
                log.info("between batches: %s", report)

    interval_seconds = (
        trigger_config.seconds(stream_df.sparkSession) if between else None
    )
    query = (
        trigger_config.writer(stream_df, state_root)
        .foreachBatch(process_and_report)
        .start()
    )
    try:
        while interval_seconds and not query.awaitTermination(interval_seconds):
            run_between_batches()
        query.awaitTermination()
        run_between_batches()
    finally:
        query.stop()
    return list(reports)
