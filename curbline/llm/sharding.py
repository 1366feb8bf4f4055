"""Partition rows into shards of nearly equal byte size using histogram sort.

Each row's key is a hash of its text followed by a hash of its id. Each pass over the keys counts
the exact bytes between probes (candidate boundaries). More probes are added near each target shard
boundary until one is within tolerance. The rows are then shuffled once.

The key ranges between probes also partition that shuffle. Their row counts are known, so many
tasks can sort and number a single shard, or a heavily duplicated text, in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from curbline.frames import create_small_df
from curbline.llm.corpus import (
    null_to_empty,
    get_shuffle_partitions,
    unique_column_name,
    checkpoint_and_cleanup,
)

# Bucketizer operates on doubles, so the combined key must fit in a double's mantissa.
_TEXT_BITS, _ID_BITS = 32, 20
_FAN_OUT = 64


class KeyRange(NamedTuple):
    """Row count, byte size and min/max key of the rows between two consecutive probes."""

    start: int
    rows: int = 0
    size: int = 0
    low: int = 0
    high: int = 0

    def inner_probes(self) -> set[int]:
        """Return probes that split this range by text hash, or by id hash if it has one text."""
        is_single_text = self.low >> _ID_BITS == self.high >> _ID_BITS
        shift = 0 if is_single_text else _ID_BITS
        low, high = self.low >> shift, self.high >> shift
        steps = range(_FAN_OUT + 1) if high > low else ()
        return {
            (low + 1 + (high - low - 1) * step // _FAN_OUT) << shift for step in steps
        }


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.002,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    A row's size is its text length in UTF-8 bytes plus one. Each shard boundary falls within
    ``tolerance`` (a fraction of the target shard size) of its ideal position, or else at the
    nearest row. Identical texts are adjacent and are split only when needed to meet the tolerance.

    All input rows are returned, including duplicates and rows with nulls; a null text has size 1.
    A text larger than the target shard size can leave other shards empty. Existing columns with
    the output names are replaced, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, range_col, first_slot_col = (
        unique_column_name(docs, name) for name in ("key", "cell", "first_slot")
    )
    text = null_to_empty(text_col)
    keyed_df = docs.withColumns(
        {
            key_col: _shard_key(text, col(id_col)),
            "size": octet_length(text).cast("long") + 1,
        }
    ).drop("shard", "slot")

    key_sizes = checkpoint_and_cleanup(
        keyed_df.select(col(key_col).alias("key"), "size")
    )
    ranges, splitters = _find_splitters(
        key_sizes, num_shards, tolerance, 4 * get_shuffle_partitions(docs)
    )
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_starts = [0, *splitters]
    layout_rows = []
    for index in range(len(ranges)):
        shard = bisect_right(splitters, index)
        layout_rows.append(
            (index, shard, row_offsets[index] - row_offsets[shard_starts[shard]])
        )
    # Safe to broadcast: a few rows per shard and shuffle partition, regardless of corpus size.
    layout_df = create_small_df(
        docs.sparkSession,
        layout_rows,
        f"{range_col} int, shard int, {first_slot_col} long",
    )

    bucketed_df = _assign_key_ranges(
        keyed_df, [key_range.start for key_range in ranges], key_col, range_col
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, id_col, "size")
    )
    return (
        bucketed_df.join(broadcast(layout_df), range_col)
        .withColumn("slot", col(first_slot_col) + row_number - 1)
        .drop(key_col, range_col, first_slot_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to ``path/shard=N``, sorting each file by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_key(text: Column, row_id: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64(text), 64 - _TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64(row_id), 64 - _ID_BITS)
    return (shiftleft(text_hash, _ID_BITS) + id_hash).cast("double")


def _assign_key_ranges(
    df: DataFrame, probes: Sequence[int], key_col: str, range_col: str
) -> DataFrame:
    """Add ``range_col``, the index of the last probe less than or equal to the key."""
    splits = [*map(float, probes), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol=range_col
    ).transform(df)
    return bucketed_df.withColumn(
        range_col, col(range_col).cast("int").alias(range_col, metadata={})
    )


def _compute_histogram(key_sizes: DataFrame, probes: Sequence[int]) -> list[KeyRange]:
    key = col("key").cast("long")
    stats_df = (
        _assign_key_ranges(key_sizes, probes, "key", "cell")
        .groupBy("cell")
        .agg(count("*"), F.sum("size"), F.min(key), F.max(key))
    )
    stats_by_range = {index: stats for index, *stats in stats_df.collect()}
    return [
        KeyRange(start, *stats_by_range.get(index, ()))
        for index, start in enumerate(probes)
    ]


def _find_splitters(
    key_sizes: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> tuple[list[KeyRange], list[int]]:
    """Return the final histogram and the starting range index of each shard after the first."""
    num_ranges = max(num_tasks, 8 * num_shards)
    probes = {
        (step * 2**_TEXT_BITS // num_ranges) << _ID_BITS for step in range(num_ranges)
    }
    while True:
        ranges = _compute_histogram(key_sizes, sorted(probes))
        byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        shard_size = byte_offsets[-1] / num_shards
        to_split = [
            key_range
            for key_range in ranges
            if key_range.size > 4 * byte_offsets[-1] / num_ranges
            and key_range.rows > 256
        ]
        splitters = []
        for shard in range(1, num_shards):
            target = shard * shard_size
            upper = max(1, bisect_left(byte_offsets, target))
            nearest = min(
                upper - 1, upper, key=lambda index: abs(byte_offsets[index] - target)
            )
            splitters.append(nearest)
            if abs(byte_offsets[nearest] - target) > tolerance * shard_size:
                to_split.append(ranges[upper - 1])
        new_probes = (
            set().union(*(key_range.inner_probes() for key_range in to_split)) - probes
        )
        if not new_probes:
            return ranges, splitters
        probes |= new_probes
