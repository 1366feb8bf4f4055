"""Ingest files into the raw tables as they arrive, rather than in monthly batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbline.feeds import feed_named
from curbline.operators.trips import to_raw_partition_columns
from curbline.session import unsorted_writes
from curbline.sources.layout import Lake
from curbline.sources.tables import MONTH_KEYS, StreamedTable, open_table
from curbline.streaming.files import Pace, read_file_stream

_POLL_INTERVAL_SECONDS = 1


def land_arrivals(
    spark: SparkSession,
    inboxes: Mapping[str, str],
    table_root: str,
    trigger_config: Pace = Pace(),
) -> None:
    """Append the files in each feed's inbox to its raw table, unchanged and exactly once.

    ``inboxes`` maps dataset names to directories. The feeds run concurrently; if one fails, all are
    stopped. A raw table must be written by either this stream or the monthly jobs, never both: the
    file sink's metadata log would hide the monthly jobs' partitions from all readers.
    """
    lake = Lake(table_root)
    queries: list[StreamingQuery] = []
    # The file sink re-reads the session config on every batch.
    with unsorted_writes(spark):
        try:
            for dataset, inbox in inboxes.items():
                feed = feed_named(dataset)
                table = open_table(spark, lake.raw(feed.name))
                if not isinstance(table, StreamedTable) and (
                    table.months() or table.unfinished()
                ):
                    raise RuntimeError(
                        f"{lake.raw(feed.name)} is filled by the monthly jobs"
                    )
                stream_df = to_raw_partition_columns(
                    read_file_stream(spark, inbox, feed.columns, trigger_config)
                )
                writer = trigger_config.writer(
                    stream_df, lake.state(f"land_{feed.name}")
                ).format("parquet")
                queries.append(
                    writer.partitionBy(*MONTH_KEYS).start(lake.raw(feed.name))
                )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
