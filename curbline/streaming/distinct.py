"""Deduplicate a stream in which records may be redelivered.

A duplicate can arrive arbitrarily late, so ``dropDuplicates`` would have to keep every record in
a state store. However, a duplicate has the same pickup time as its original, so a batch only needs
to be compared with the day partitions it covers. Rows are first matched by hash, against both the
stored records and each other, and only the matches are compared column by column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    xxhash64,
)

from curbline.feeds import YELLOW, Feed
from curbline.frames import as_schema, union_all
from curbline.functions.clock import month_number, month_parts, month_start
from curbline.operators.trips import DELIVERY_KEYS
from curbline.sources.ledger import (
    SourcePartitionedTable,
    IncrementalTable,
    make_sum_combiner,
    collect_partitions,
)
from curbline.sources.scratch import broadcast_if_small, materialize
from curbline.sources.tables import DAY_KEYS, MONTH_KEYS, Partition
from curbline.streaming.files import Pace, read_file_stream, for_each_batch

_ZONE_DAY_KEYS = (*MONTH_KEYS, "pickup_date", "pulocationid")


@dataclass(frozen=True)
class DeduplicationReport:
    """Counts of new and duplicate records in one micro-batch."""

    new_records: int
    repeats: int


def _day_parts(timestamp: Column) -> dict[str, Column]:
    return {**month_parts(timestamp), "day": dayofmonth(timestamp.cast("date"))}


def _aggregate_daily_counts(days: DataFrame) -> DataFrame:
    records, qty, rows = (
        coalesce(F.sum(name), lit(0)) for name in ("records", "qty", "rows")
    )
    return days.groupBy(*_ZONE_DAY_KEYS).agg(
        records.alias("records"), qty.alias("qty"), (rows - records).alias("repeats")
    )


def _find_candidate_fingerprints(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return incoming fingerprints that match another incoming or stored row, or lack a delivery."""
    incoming_fingerprints_df = incoming_df.select(
        "fingerprint", col("delivery").isNotNull().alias("filed")
    )
    return (
        union_all([incoming_fingerprints_df, stored_df.select("fingerprint")])
        .groupBy("fingerprint")
        .agg(count("*").alias("rows"), bool_and("filed").alias("filed"))
        .filter("filed IS NOT NULL AND (rows > 1 OR NOT filed)")
        .select("fingerprint")
    )


class _RecordStore:
    """Table of distinct records, partitioned by pickup day and source batch."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._ledger = SourcePartitionedTable(spark, root, DAY_KEYS)
        self._feed = feed
        self._columns = as_schema(feed.columns).names
        self._fingerprint = xxhash64(*self._columns).alias("fingerprint")
        self._schema = as_schema(
            f"{feed.columns}, fingerprint bigint, first_file date, year int, month int, day int"
        )

    def add(self, batch_df: DataFrame, days: list[Partition], source: str) -> DataFrame:
        """Write and return the batch's distinct records not already stored by another batch.

        ``days`` lists the batch's pickup-day partitions. A row with a unique fingerprint is new
        and skips the full comparison, so no task builds a hash table of all its rows. For the
        remaining rows, a single null-safe aggregation removes duplicates both within the batch
        and against stored records.
        """
        delivery = month_number(*DELIVERY_KEYS).alias("delivery")
        incoming_df = batch_df.select(*self._columns, delivery, self._fingerprint)
        stored_df = self._ledger.read(self._schema, days, without=source)
        candidates_df = broadcast_if_small(
            _find_candidate_fingerprints(incoming_df, stored_df)
        )
        combined_df = union_all(
            [incoming_df, stored_df.select(*self._columns, "fingerprint")]
        )
        deduplicated_df = (
            combined_df.join(candidates_df, "fingerprint", "left_semi")
            .groupBy(*self._columns)
            .agg(
                bool_and(col("delivery").isNotNull()).alias("is_new"),
                F.min("delivery").alias("delivery"),
            )
            .filter("is_new")
            .select(*self._columns, "delivery", self._fingerprint)
        )
        new_df = (
            incoming_df.join(candidates_df, "fingerprint", "left_anti")
            .unionByName(deduplicated_df)
            .withColumn("first_file", month_start(col("delivery")))
            .withColumns(_day_parts(col(self._feed.pickup)))
        )
        new_df = materialize(new_df.select(*self._schema.names))
        self._ledger.record(source, new_df)
        return new_df


def store_distinct_trips(
    spark: SparkSession,
    inbox: str,
    records_root: str,
    counts_root: str,
    state_root: str,
    *,
    feed: Feed = YELLOW,
    pace: Pace = Pace(),
) -> list[DeduplicationReport]:
    """Maintain a table of distinct records and their daily counts per pickup zone.

    Rows are duplicates if they match on all of the feed's columns. Each record is stored with its
    ``fingerprint`` and ``first_file``, the month of the file that first delivered it. Rows without
    a pickup time are ignored.
    """
    record_store = _RecordStore(spark, records_root, feed)
    counts_table = IncrementalTable(
        spark,
        counts_root,
        f"{state_root}/sums",
        make_sum_combiner(*_ZONE_DAY_KEYS),
        _aggregate_daily_counts,
    )

    def count_by_zone_day(trips_df: DataFrame, **count_columns: str) -> DataFrame:
        pickup_date = col(feed.pickup).cast("date").alias("pickup_date")
        daily_counts_df = trips_df.groupBy(
            pickup_date, col(feed.origin).alias("pulocationid")
        ).agg(*(count(column).alias(name) for name, column in count_columns.items()))
        return daily_counts_df.withColumns(month_parts(col("pickup_date")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> DeduplicationReport:
        incoming_counts_df = materialize(count_by_zone_day(batch_df, rows="*"))
        days = collect_partitions(
            incoming_counts_df.withColumns(_day_parts(col("pickup_date"))), DAY_KEYS
        )
        new_counts_df = count_by_zone_day(
            record_store.add(batch_df, days, str(batch_id)),
            records="*",
            qty=feed.dropoff,
        )
        batch_counts_df = materialize(union_all([incoming_counts_df, new_counts_df]))
        counts_table.merge(batch_id, batch_counts_df)
        row_count, new_count = (
            total or 0
            for total in batch_counts_df.agg(F.sum("rows"), F.sum("records")).first()
        )
        return DeduplicationReport(new_count, row_count - new_count)

    stream_df = read_file_stream(spark, inbox, feed.columns, pace).filter(
        col(feed.pickup).isNotNull()
    )
    return for_each_batch(stream_df, state_root, pace, process_batch)
