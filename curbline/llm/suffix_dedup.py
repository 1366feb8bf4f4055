"""Exact substring deduplication using a sharded suffix array.

A byte is removed if it lies in a window of ``length`` bytes that also occurs earlier in the corpus.
Only the first ``length`` bytes of a suffix matter, so suffixes can be partitioned by an anchor
within those bytes (see ``anchors``) while keeping identical windows in the same shard. Each shard
sorts its suffixes with the difference-cover algorithm and compares the prefixes of adjacent ones.

Sorting every suffix would shuffle many times the corpus size. Three optimizations avoid this
without affecting the result: suffixes whose anchor is unique in the corpus are filtered out,
identical text fragments are deduplicated to their first occurrence, and sorting is skipped for
anchors with a single snippet. Hashes are used only for partitioning; removal is always decided by
comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from curbline.frames import union_all
from curbline.llm.anchors import AnchoredRuns, find_anchored_runs
from curbline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    to_list_array,
    rebatch_by_size,
    concat_ranges,
    rebatch_by_group,
)
from curbline.llm.corpus import (
    to_document_bytes,
    deduplicate_by_id,
    null_to_empty,
    get_shuffle_partitions,
    unique_column_name,
    checkpoint_and_cleanup,
)
from curbline.llm.difference_cover import build_suffix_array
from curbline.llm.words import mix64
from curbline.sources.scratch import broadcast_if_small

# Anchors with more distinct snippets than this are replaced by longer anchors to limit shard size.
MAX_SNIPPETS = 10_000

# Runs are shuffled as packed records. A task holds roughly one bucket (``lane``) at a time.
_BUCKETS_PER_PARTITION = 16
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("repeats", "?"),
    ]
)
_RUNS_SCHEMA = "doc_id long, start int, windows int"
_SNIPPETS_SCHEMA = "doc_id long, start int, sightings int, anchor long, body binary"
# Matches an incomplete UTF-8 sequence at either end of bytes decoded as ISO-8859-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"

Batches = Iterable[pa.RecordBatch]


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_snippets: int = MAX_SNIPPETS,
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and ``stop``, in bytes), ``kept_bytes`` and ``kept_text``.

    Occurrences are ordered by document id, then start offset, and may overlap. Windows never
    cross documents and are compared on the original input. ``kept_bytes`` holds exactly the
    remaining bytes; ``kept_text`` also drops partial characters left at span boundaries.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts
    are not truncated. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Existing columns with the output names are replaced, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs, id_col, text_col).drop(
        "removed_spans", "kept_bytes", "kept_text"
    )
    join_key = unique_column_name(docs, "span_owner")
    spans = find_duplicate_spans(docs, length, id_col, text_col, max_snippets).toDF(
        join_key, "removed_spans"
    )
    text = null_to_empty(text_col)
    body = text.cast("binary")
    removed_spans = col("removed_spans")

    def slice_body(start: Column, stop: Column) -> Column:
        return substring(body, start + 1, stop - start)

    def strip_partial_utf8(segment: Column) -> Column:
        stripped = regexp_replace(
            decode(segment, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        return encode(stripped, "ISO-8859-1").cast("string")

    starts = concat(array(lit(0)), removed_spans["stop"])
    segments = zip_with(
        starts, concat(removed_spans["start"], array(octet_length(text))), slice_body
    )
    has_duplicates = removed_spans.isNotNull()
    deduped_bytes = array_join(segments.cast("array<string>"), "").cast("binary")
    deduped_text = array_join(transform(segments, strip_partial_utf8), "")
    empty_spans = array().cast(spans.schema["removed_spans"].dataType)
    return (
        docs.join(spans, col(id_col).cast("long") == col(join_key), "left")
        .withColumns(
            {
                "kept_bytes": when(has_duplicates, deduped_bytes).otherwise(body),
                "kept_text": when(has_duplicates, deduped_text).otherwise(text),
                "removed_spans": coalesce(removed_spans, empty_spans),
            }
        )
        .drop(join_key)
    )


def find_duplicate_spans(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_snippets: int = MAX_SNIPPETS,
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``spans`` to remove for each document with duplicates."""
    if length < 1:
        raise ValueError("windows must have a positive length")
    bodies = to_document_bytes(docs, id_col, text_col)
    # Shorter anchors make longer runs, but repeat more often by chance.
    anchor_length = max(1, (length - 1) // 3 - 1)
    candidates = _find_candidate_runs(bodies, length, anchor_length)
    passages = bodies.join(candidates, "doc_id").mapInArrow(
        partial(_extract_passages, length=length), "doc_id long, start int, body binary"
    )
    snippets = _build_snippets(
        _keep_first_occurrences(passages, "body"), length, anchor_length
    )
    shards = _split_skewed_anchors(snippets, length, anchor_length, max_snippets)

    first_occurrences = (
        shards.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_first_windows, length=length), _RUNS_SCHEMA)
        .groupBy("doc_id")
        .agg(_collect_runs("firsts"))
    )
    schema = "doc_id long, spans array<struct<start: int, stop: int>>"
    joined_df = candidates.join(first_occurrences, "doc_id", "left")
    return checkpoint_and_cleanup(
        joined_df.mapInArrow(partial(_compute_removal_spans, length=length), schema)
    )


def _find_candidate_runs(
    bodies: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(bodies)
    assign_buckets = partial(
        _bucket_runs, length=length, anchor_length=anchor_length, lanes=num_buckets
    )
    candidates = (
        bodies.mapInArrow(assign_buckets, "lane long, runs binary")
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(_filter_repeated_anchors, _RUNS_SCHEMA)
    )
    return checkpoint_and_cleanup(
        candidates.groupBy("doc_id").agg(_collect_runs("runs"))
    )


def _collect_runs(output_col: str) -> Column:
    return collect_list(struct("start", "windows")).alias(output_col)


def _bucket_runs(
    batches: Batches, length: int, anchor_length: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's runs into ``lanes`` buckets, hash-partitioning each anchor's first run.

    The remaining runs are already known to repeat, so they are assigned round-robin to avoid skew.
    """
    for batch in rebatch_by_size(batches, "body", 2**23):
        runs = find_anchored_runs(*byte_view(batch["body"]), length, anchor_length)
        _, first_indices, counts = np.unique(
            runs.anchor, return_index=True, return_counts=True
        )
        records = np.empty(len(runs.anchor), _RUN_DTYPE)
        records["anchor"], records["doc_id"] = (
            runs.anchor,
            batch["doc_id"].to_numpy()[runs.text],
        )
        records["start"], records["windows"], records["repeats"] = (
            runs.start,
            runs.windows,
            True,
        )
        records["repeats"][first_indices] = (counts > 1) | (
            runs.sightings[first_indices] > 1
        )
        buckets = np.arange(len(records)) % lanes
        buckets[first_indices] = (
            mix64(runs.anchor[first_indices].view(np.uint64)) % lanes
        )
        unique_buckets, sizes = np.unique(buckets, return_counts=True)
        packed = records[np.argsort(buckets, kind="stable")].view(np.uint8)
        offsets = lengths_to_offsets(sizes * _RUN_DTYPE.itemsize)
        yield pa.record_batch(
            {"lane": unique_buckets, "runs": to_binary_array(packed, offsets)}
        )


def _filter_repeated_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(rebatch_by_size(batches, "runs", 2**23), "lane"):
        records = np.frombuffer(byte_view(batch["runs"])[0], _RUN_DTYPE)
        _, anchor_indices, counts = np.unique(
            records["anchor"], return_inverse=True, return_counts=True
        )
        records = records[records["repeats"] | (counts[anchor_indices] > 1)]
        yield pa.record_batch(
            {name: records[name].copy() for name in ("doc_id", "start", "windows")}
        )


def _merge_window_ranges(
    batch: pa.RecordBatch, signs: Mapping[str, int], beyond: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and stop of merged window ranges, extending each stop by ``beyond``.

    ``signs`` maps each column of runs to 1 to add its windows or -1 to subtract them. Rows are
    offset into disjoint parts of one axis so that a single sweep-line pass handles them all.
    """
    positions, deltas = [], []
    for column, sign in signs.items():
        runs = batch[column].flatten()
        counts = batch[column].value_lengths().fill_null(0)
        row_indices = np.repeat(np.arange(batch.num_rows), counts.to_numpy())
        start = (row_indices << 32) + runs.field("start").to_numpy()
        positions += [start, start + runs.field("windows").to_numpy()]
        deltas += [np.full(len(row_indices), sign), np.full(len(row_indices), -sign)]
    positions, inverse = np.unique(np.concatenate(positions), return_inverse=True)
    covered = np.flatnonzero(
        np.cumsum(np.bincount(inverse, np.concatenate(deltas))) > 0
    )
    start = positions[covered]
    stop = positions[covered + 1] + beyond
    gaps = np.flatnonzero(start[1:] > stop[:-1])
    start = np.append(start[:1], start[gaps + 1])
    stop = np.append(stop[gaps], stop[-1:])
    return start >> 32, start.astype(np.int32), stop.astype(np.int32)


def _slice_bytes(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.Array:
    data, offsets = byte_view(batch["body"])
    return to_binary_array(
        data[concat_ranges(offsets[row_indices] + starts, sizes)],
        lengths_to_offsets(sizes),
    )


def _extract_passages(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each contiguous range of candidate windows."""
    for batch in rebatch_by_size(batches, "body"):
        row_indices, start, stop = _merge_window_ranges(batch, {"runs": 1}, beyond=0)
        body = _slice_bytes(batch, row_indices, start, stop - start + length - 1)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(row_indices), "start": start, "body": body}
        )


def _split_passage_batches(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "body", 2**19):
        all_runs = find_anchored_runs(*byte_view(batch["body"]), length, anchor_length)
        for offset in range(0, len(all_runs.text), 2**14):
            runs = AnchoredRuns(
                *(column[offset : offset + 2**14] for column in all_runs)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(runs.text),
                    "start": (batch["start"].to_numpy()[runs.text] + runs.start).astype(
                        np.int32
                    ),
                    "sightings": runs.sightings.astype(np.int32),
                    "anchor": runs.anchor,
                    "body": _slice_bytes(
                        batch, runs.text, runs.start, runs.windows + length - 1
                    ),
                }
            )


def _build_snippets(passages: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split passages into deduplicated snippets, each holding the bytes of one run of windows."""
    split_passages = partial(
        _split_passage_batches, length=length, anchor_length=anchor_length
    )
    return _keep_first_occurrences(
        passages.mapInArrow(split_passages, _SNIPPETS_SCHEMA), "anchor", "body"
    )


def _keep_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the earliest fragment per key. Later copies cannot hold a window's first occurrence."""
    first = F.min(struct(*(name for name in df.columns if name not in keys))).alias(
        "first"
    )
    return checkpoint_and_cleanup(df.groupBy(*keys).agg(first).select("first.*", *keys))


def _split_skewed_anchors(
    snippets: DataFrame, length: int, anchor_length: int, max_snippets: int
) -> DataFrame:
    """Redistribute the windows of skewed anchors using progressively longer anchors.

    A phrase that appears in many contexts makes its anchor a hot key. In the worst case, the
    anchor grows to the window length, at which point all windows that share it are identical.
    """
    balanced_dfs = []
    while anchor_length < length:
        counts = snippets.groupBy("anchor").count()
        skewed_anchors = broadcast_if_small(
            counts.filter(col("count") > max_snippets).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        balanced_dfs.append(snippets.join(skewed_anchors, "anchor", "left_anti"))
        anchor_length = length - (length - anchor_length) // 4
        snippets = _build_snippets(
            snippets.join(skewed_anchors, "anchor", "left_semi"), length, anchor_length
        )
    return union_all([*balanced_dfs, snippets])


def _find_first_windows(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows, processing complete anchor groups at a time."""
    for batch, group_offsets in rebatch_by_group(batches, "anchor"):
        is_singleton = np.repeat(
            np.diff(group_offsets) == 1, np.diff(group_offsets)
        ) & (batch["sightings"].to_numpy() == 1)
        window_counts = np.diff(byte_view(batch["body"])[1]) - length + 1
        full_runs = batch.select(["doc_id", "start"]).append_column(
            "windows", pa.array(window_counts, pa.int32())
        )
        yield full_runs.filter(is_singleton)
        if not is_singleton.all():
            yield _sort_shard(batch.filter(~is_singleton), length)


def _sort_shard(snippets: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = byte_view(snippets["body"])
    doc_ids = snippets["doc_id"].to_numpy()
    starts = snippets["start"].to_numpy()
    num_snippets = len(doc_ids)
    sizes = np.diff(offsets)

    # End each snippet with a unique sentinel so that comparisons never cross into the next one.
    symbols = np.insert(
        data.astype(np.int32) + 1, offsets[1:], 257 + np.arange(num_snippets)
    )
    symbol_to_snippet = np.repeat(np.arange(num_snippets, dtype=np.int32), sizes + 1)
    symbol_offsets = offsets[:-1] + np.arange(num_snippets)
    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[concat_ranges(symbol_offsets, sizes - length + 1)] = True
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[is_window_start[suffixes]]
    snippet_ids = symbol_to_snippet[suffixes]

    # Identical windows are now adjacent.
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)
    is_group_start = np.ones(len(suffixes), bool)
    for i in range(1, len(suffixes), 2**14):
        chunk = prefixes[(suffixes[i - 1 : i + 2**14] - snippet_ids[i - 1 : i + 2**14])]
        is_group_start[i : i + 2**14] = (chunk[1:] != chunk[:-1]).any(axis=1)
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    positions = (
        (doc_ranks[snippet_ids] << 32)
        + starts[snippet_ids]
        + suffixes
        - symbol_offsets[snippet_ids]
    )
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    is_first = np.zeros(len(symbols), np.int8)
    is_first[suffixes[positions == first_positions]] = 1
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_first, prepend=0)).reshape(-1, 2).T
    )
    run_snippet_ids = symbol_to_snippet[run_starts]
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_snippet_ids],
            "start": (
                starts[run_snippet_ids] + run_starts - symbol_offsets[run_snippet_ids]
            ).astype(np.int32),
            "windows": (run_stops - run_starts).astype(np.int32),
        }
    )


def _compute_removal_spans(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Merge candidate windows that are not first occurrences into maximal byte spans."""
    for batch in batches:
        row_indices, *endpoints = _merge_window_ranges(
            batch, {"runs": 1, "firsts": -1}, beyond=length - 1
        )
        unique_rows, counts = np.unique(row_indices, return_counts=True)
        spans = to_list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "stop"]),
            lengths_to_offsets(counts),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(unique_rows), "spans": spans}
        )
