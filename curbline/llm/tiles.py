"""Split blocks of rows that need pairwise comparison into tiles that fit in one task.

A block is identified by its leader, the smallest id that shares a key with its members. Similar
rows share many keys but few leaders, so each row is replicated to only a few blocks. Large blocks
are hash-partitioned into chunks, and a tile is a pair of chunks, which bounds the data a task
handles at once regardless of block size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbline.llm.batches import rebatch_by_group
from curbline.llm.corpus import checkpoint_and_cleanup

TILE_KEYS = ["block", "row", "column"]


def assign_chunks(memberships: DataFrame, capacity: int) -> DataFrame:
    """Split each ``block`` into ``chunks`` by total ``weight`` and assign members a ``chunk``.

    ``memberships`` may contain duplicates and excludes the block leaders, which are added here.
    """
    members = checkpoint_and_cleanup(
        memberships.groupBy("block", "member").agg(F.max("weight").alias("weight"))
    )
    num_chunks = least(ceil(F.sum("weight") / capacity), count("*")).cast("int")
    blocks = checkpoint_and_cleanup(
        members.groupBy("block").agg(num_chunks.alias("chunks"))
    )
    leaders = blocks.withColumn("member", col("block"))
    return (
        members.drop("weight")
        .join(blocks, "block")
        .unionByName(leaders)
        .withColumn("chunk", pmod(xxhash64("member"), col("chunks")).cast("int"))
    )


def assign_tiles(members: DataFrame, row: Column, column: Column) -> DataFrame:
    """Assign members to tiles, flagging whether each is in the row chunk, column chunk or both."""
    return members.select(
        "member",
        "block",
        row.alias("row"),
        column.alias("column"),
        (row == col("chunk")).alias("in_row"),
        (column == col("chunk")).alias("in_column"),
    )


def explode_chunks(members: DataFrame) -> DataFrame:
    """Replicate each member once per chunk of its block, with the chunk index in ``other``."""
    return members.withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))


def assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each pair of members in a block is compared in exactly one tile."""
    return assign_tiles(
        explode_chunks(members), least("chunk", "other"), greatest("chunk", "other")
    )


def map_tiles(
    tiled_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. Most tiles are tiny, so they are batched together."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, *TILE_KEYS):
            slices = zip(offsets[:-1], offsets[1:] - offsets[:-1], strict=True)
            yield pa.concat_batches(
                [func(batch.slice(start, size)) for start, size in slices]
            )

    return (
        tiled_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(process_batches, schema)
    )
