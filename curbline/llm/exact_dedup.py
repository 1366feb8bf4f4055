"""Exact deduplication using an extendible hash index in shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket with
too many distinct hashes is split, doubling the directory if necessary. Splitting cannot separate
duplicates of the same text, so a bucket with too many rows gets overflow pages instead. Each page
is processed by one task, which resolves hash collisions by chaining and comparing the text bytes.

Only DataFrame functions are used, and each text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    first,
    length,
    lit,
    pmod,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from curbline.frames import create_small_df
from curbline.llm.corpus import WHITE_SPACE, null_to_empty, get_shuffle_partitions
from curbline.sources.scratch import make_scratch_path

# Cap the directory at 2 ** MAX_DEPTH slots so that it is small enough to broadcast.
MAX_DEPTH = 20

_INDEX_ENTRY_COLUMNS = ["bucket", "page", "key", "link"]


@dataclass(frozen=True)
class Bucket:
    """A bucket holding the hashes whose first ``depth`` bits equal ``prefix``."""

    prefix: int
    depth: int

    def slots(self, depth: int) -> range:
        """Return the slots that point to this bucket in a directory of the given depth."""
        extra_bits = depth - self.depth
        return range(self.prefix << extra_bits, (self.prefix + 1) << extra_bits)

    def halves(self) -> list[Bucket]:
        return [Bucket(2 * self.prefix + bit, self.depth + 1) for bit in (0, 1)]


def grow_directory(keys_per_prefix: Sequence[int], capacity: int) -> list[Bucket]:
    """Split buckets with more than ``capacity`` distinct hashes and return each slot's bucket.

    ``keys_per_prefix`` holds the hash counts at the maximum directory depth, where splitting stops.
    """
    max_depth = len(keys_per_prefix).bit_length() - 1
    cumulative_keys = [0, *accumulate(keys_per_prefix)]
    global_depth, directory, pending = 0, [Bucket(0, 0)], [Bucket(0, 0)]
    while pending:
        bucket = pending.pop()
        span = bucket.slots(max_depth)
        if (
            bucket.depth == max_depth
            or cumulative_keys[span.stop] - cumulative_keys[span.start] <= capacity
        ):
            continue
        if bucket.depth == global_depth:
            global_depth, directory = global_depth + 1, [
                entry for entry in directory for _ in range(2)
            ]
        for child in bucket.halves():
            slots = child.slots(global_depth)
            directory[slots.start : slots.stop] = [child] * len(slots)
            pending.append(child)
    return directory


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char), lit("")), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    hasher: Callable[[Column], Column] = xxhash64,
    index_path: str | None = None,
) -> DataFrame:
    """Group rows whose texts are equal after ``normalize`` and mark one row per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalized
    text) for every input row. The row with the longest original text is kept, with ties broken by
    smallest id. The index is written to ``index_path``, or to shared scratch storage by default.

    Null texts are treated as empty, and all empty texts form one group. Null ids sort last in ties.
    Identical rows count as separate duplicates, so exactly one row per group is ``kept``. Texts are
    compared in full, extra columns are ignored, and empty input produces empty output. ``hasher``
    only controls placement in the index: hash collisions never merge different texts.
    """
    spark = docs.sparkSession
    text = null_to_empty(text_col)
    hashed_docs = docs.select(
        col(id_col).alias("doc_id"),
        length(text).alias("chars"),
        normalize(text).alias("body"),
    ).withColumn("key", hasher(col("body")).cast("long"))

    base_path = index_path or make_scratch_path(spark, "hash-index")
    directory, global_depth = _build_directory(
        hashed_docs, buckets=2 * get_shuffle_partitions(docs)
    )
    directory.write.parquet(f"{base_path}/directory")
    entries = _build_index_entries(
        hashed_docs.withColumn("slot", _hash_prefix(global_depth)).join(
            broadcast(directory), "slot"
        )
    )
    entries.write.parquet(f"{base_path}/pages")
    return _merge_overflow(
        spark.read.schema(entries.schema).parquet(f"{base_path}/pages")
    )


def _hash_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth) if depth else lit(0).cast("long")


def _build_directory(hashed_docs: DataFrame, buckets: int) -> tuple[DataFrame, int]:
    """Build a directory with roughly the given number of buckets.

    Returns a DataFrame mapping each slot to its bucket and page count, and the global depth.
    """
    max_depth = min(MAX_DEPTH, buckets.bit_length() + 3)
    prefix_counts = (
        hashed_docs.groupBy("key")
        .count()
        .groupBy(_hash_prefix(max_depth))
        .agg(count("*"), F.sum("count"))
    )
    key_counts = [0] * 2**max_depth
    row_counts = [0] * 2**max_depth
    for prefix, n_keys, n_rows in prefix_counts.collect():
        key_counts[prefix], row_counts[prefix] = n_keys, n_rows

    directory = grow_directory(key_counts, capacity=sum(key_counts) // buckets + 1)
    rows_per_page = 2 * (sum(row_counts) // buckets + 1)
    cumulative_rows = [0, *accumulate(row_counts)]
    slots = []
    for slot, bucket in enumerate(directory):
        span = bucket.slots(max_depth)
        n_pages = (
            cumulative_rows[span.stop] - cumulative_rows[span.start]
        ) // rows_per_page + 1
        slots.append((slot, span.start, bucket.depth, n_pages))
    schema = "slot long, bucket int, local_depth int, pages int"
    return (
        create_small_df(hashed_docs.sparkSession, slots, schema),
        len(directory).bit_length() - 1,
    )


def _dedup_sort_order() -> list[Column]:
    return [desc("chars"), asc_nulls_last("doc_id")]


def _build_index_entries(bucketed_docs: DataFrame) -> DataFrame:
    """Build the index entries. ``link`` numbers the distinct texts sharing a hash within a page."""
    page = pmod(xxhash64("doc_id"), col("pages"))
    partitioned = bucketed_docs.withColumn("page", page).repartition("bucket", "page")
    group_window = Window.partitionBy("bucket", "page", "key", "body").orderBy(
        *_dedup_sort_order()
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("body")
    ranked = partitioned.select(
        "*",
        (row_number().over(group_window) == 1).alias("kept"),
        first("doc_id").over(full_group_window).alias("keep_id"),
        count("*").over(full_group_window).alias("group_size"),
    ).withColumn("link", dense_rank().over(chain_window))
    has_overflow = col("pages") > 1
    return ranked.select(
        *_INDEX_ENTRY_COLUMNS,
        "doc_id",
        "chars",
        "keep_id",
        "group_size",
        "kept",
        sha2("body", 256).alias("text_sha256"),
        has_overflow.alias("overflows"),
        # Retain one copy of each text per page so that a bucket's pages can be compared later.
        when(has_overflow & col("kept"), col("body")).alias("body"),
    )


def _merge_overflow(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups that span multiple overflow pages."""
    group_window = Window.partitionBy("bucket", "key", "body").orderBy(
        *_dedup_sort_order(), "page"
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_groups = entries.filter("overflows AND kept").select(
        *_INDEX_ENTRY_COLUMNS,
        first("doc_id").over(full_group_window).alias("keep_id"),
        F.sum("group_size").over(full_group_window).alias("group_size"),
        (row_number().over(group_window) == 1).alias("best_page"),
    )
    overflow_entries = (
        entries.filter("overflows")
        .drop("keep_id", "group_size")
        .join(merged_groups, _INDEX_ENTRY_COLUMNS)
        .withColumn("kept", col("kept") & col("best_page"))
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        entries.filter("NOT overflows")
        .select(output_cols)
        .unionByName(overflow_entries.select(output_cols))
    )
