"""Pack tokenized documents into fixed-length sequences using shortest-pack-first packing.

Documents are split into chunks no longer than a sequence. The algorithm uses only the histogram of
chunk lengths (Krell et al., 2021), so its cost does not grow with the corpus. It operates on
patterns, each representing many sequences with the same layout so far. Each chunk is then assigned
a position based on its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from curbline.frames import create_small_df
from curbline.llm.batches import to_binary_array, rebatch_by_size, concat_ranges
from curbline.llm.corpus import (
    to_document_bytes,
    unique_column_name,
    checkpoint_and_cleanup,
)
from curbline.llm.word_tokens import WordEncoder
from curbline.sources.scratch import broadcast_if_small

# Salt buckets used when ranking chunks. Avoids skew when most chunks have the same length.
_NUM_BUCKETS = 512


class Placement(NamedTuple):
    """Assignment of same-length chunks to sequences, ``each`` per sequence from ``first_rank``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``max_length``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    A null or empty text produces only ``end_id``, and long texts are not truncated. Rows with a
    null id are dropped, and duplicate ids keep the maximum text. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_size(batches, "body", 2**21):
            encoder = encoder or WordEncoder(tokenizer_config.value)
            ids, offsets = encoder.encode(batch["body"].cast(pa.string()))
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            start = max_length * concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            length = np.minimum(token_counts[row_indices] - start, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy()[row_indices],
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[row_indices],
                    "ids": to_binary_array(
                        ids.astype("<u4"), np.append(0, np.cumsum(length))
                    ),
                }
            )
        # The worker is reused by other tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return to_document_bytes(docs, id_col, text_col).mapInArrow(
        tokenize_partition, schema
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[Placement]:
    """Assign chunks, longest first, to the shortest existing sequences, or new ones if none fit.

    A pattern is a range of sequences with the same used length. It is split when only some of its
    sequences receive a chunk.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, next_sequence_id = [], 0
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {max_length}"
            )
        rank, total = 0, histogram[length]
        while rank < total:
            if patterns and patterns[0][0] + length <= max_length:
                used_length, first_id, count = heapq.heappop(patterns)
                num_filled = min(count, total - rank)
                per_sequence = 1
                if num_filled < count:
                    heapq.heappush(
                        patterns,
                        (used_length, first_id + num_filled, count - num_filled),
                    )
            else:
                per_sequence = min(max_length // length, total - rank)
                used_length = 0
                first_id = next_sequence_id
                num_filled = (total - rank) // per_sequence
                next_sequence_id += num_filled
            placements.append(
                Placement(length, rank, first_id, num_filled, per_sequence, used_length)
            )
            heapq.heappush(
                patterns, (used_length + per_sequence * length, first_id, num_filled)
            )
            rank += num_filled * per_sequence
    return placements


def pack(chunks: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ordered by a
    hash of ``doc_id`` and ``start``. Other columns are preserved and shuffled once, and existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input produces empty output.
    """
    bucket_col, rank_col, placement_col = (
        unique_column_name(chunks, name) for name in ("lane", "rank", "plan")
    )
    bucketed = checkpoint_and_cleanup(
        chunks.drop("sequence_id", "offset").withColumn(
            bucket_col, pmod(xxhash64("doc_id", "start"), lit(_NUM_BUCKETS))
        )
    )
    bucket_counts = checkpoint_and_cleanup(
        bucketed.groupBy("length", bucket_col).count()
    )
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("count")).collect())
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    placements = create_small_df(
        chunks.sparkSession, shortest_pack_first(histogram, max_length), schema
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    )
    bucket_offsets = bucket_counts.select(
        "length", bucket_col, (cumulative_count - col("count")).alias(rank_col)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", bucket_col).orderBy("doc_id", "start")
    )
    ranked = bucketed.join(bucket_offsets, ["length", bucket_col]).withColumn(
        rank_col, col(rank_col) + rank_in_bucket - 1
    )

    placement = col(placement_col)
    relative_rank = col(rank_col) - placement.first_rank
    in_range = (relative_rank >= 0) & (
        relative_rank < placement.sequences * placement.each
    )
    placement_lookup = broadcast_if_small(
        placements.select(struct("*").alias(placement_col))
    )
    return (
        ranked.join(placement_lookup, (col("length") == placement["length"]) & in_range)
        .withColumns(
            {
                "sequence_id": placement.first_sequence
                + call_function("div", relative_rank, placement.each),
                "offset": placement["offset"]
                + relative_rank % placement.each * col("length"),
            }
        )
        .drop(bucket_col, rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: unpadded ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
