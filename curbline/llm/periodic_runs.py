"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in text.

A run is a maximal span of words, identified with its smallest period, that meets both a minimum
number of periods and a minimum word count. Each of its words occurs in every period, so a word with
fewer occurrences than the minimum number of periods in a segment cannot belong to a run there and
is a split point. Word counts drop in the shorter segments, so splitting repeats until no infrequent
words remain. Ordinary prose is pruned in a few steps; only the rest is scanned, lag by lag.

Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from curbline.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    rebatch_by_size,
    concat_ranges,
)
from curbline.llm.corpus import null_to_empty, unique_column_name
from curbline.llm.words import mix64

_FIELDS = ("n_words", "runs", "collapsed_text")
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = """n_words long, runs array<struct<start: long, length: long, period: long>>,
    collapsed_text string"""

# Adversarial input can lose just one word per step. The scan is exact on any segment, so passing it
# the segments that have not converged after this many steps bounds runtime without changing results.
_MAX_SPLIT_STEPS = 64
# Base of the rolling hash; any odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class PeriodicRuns(NamedTuple):
    """Runs in a word sequence, as half-open ranges from ``starts`` to ``stops``."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def collapse_runs(
    docs: DataFrame, min_periods: int = 4, min_words: int = 6, text_col: str = "text"
) -> DataFrame:
    """Add the ``n_words``, ``runs`` and ``collapsed_text`` columns.

    Words are split on ASCII whitespace and compared exactly. ``runs`` holds each run's zero-based
    ``start``, ``length`` and ``period``, measured in words and sorted by start, then period. Runs
    may overlap or be nested. The collapsed text drops every word that falls after the first period
    of any run containing it, and joins the remaining words with single spaces.

    All input rows are preserved, including duplicates. Null text is treated as empty, and long
    texts are processed without truncation in O(n log n). Existing columns with the output names are
    overwritten. Empty input yields empty output.
    """
    if min_periods < 3:
        raise ValueError(f"a run needs at least 3 periods, not {min_periods}")

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text", 2**19)
        results = [
            _collapse_texts(batch["text"], min_periods, min_words) for batch in batches
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark runs it once per text, however many fields are used.
    result_col = unique_column_name(docs, "found")
    result_df = docs.withColumn(
        result_col, collapse.asNondeterministic()(null_to_empty(text_col))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in _FIELDS}
    ).drop(result_col)


def split_by_frequency(
    ids: np.ndarray, bounds: np.ndarray, min_periods: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of segments in which every word is frequent enough for a run.

    ``ids`` holds the dictionary-encoded words and ``bounds`` the offsets of each text. Each
    iteration processes all segments at one recursion depth.
    """
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    converged = []
    for _ in range(_MAX_SPLIT_STEPS):
        starts = starts[lengths >= min_words]
        lengths = lengths[lengths >= min_words]
        if not lengths.any():
            break
        positions = concat_ranges(starts, lengths)
        segment_ids = np.repeat(np.arange(len(starts)), lengths)
        pair_ids = pc.dictionary_encode(
            pa.array(segment_ids << 32 | ids[positions])
        ).indices.to_numpy()
        is_frequent = np.bincount(pair_ids)[pair_ids] >= min_periods
        is_converged = (
            np.bincount(segment_ids[~is_frequent], minlength=len(starts)) == 0
        )
        converged.append((starts[is_converged], lengths[is_converged]))
        first, lengths = _find_true_runs(
            is_frequent & ~is_converged[segment_ids], segment_ids
        )
        starts = positions[first]
    starts, lengths = map(
        np.concatenate, zip(*converged, (starts, lengths), strict=True)
    )
    return starts, lengths


def scan_lags(
    ids: np.ndarray, bounds: np.ndarray, min_periods: int, min_words: int
) -> PeriodicRuns:
    """Find all runs within the segments of ``ids`` delimited by ``bounds``.

    Each segment is split into lag-sized blocks. A run with that period contains at least
    ``min_periods - 1`` complete, equal blocks, which rolling hashes detect in constant time per
    block. Words are compared directly only around these candidates, so a hash collision costs time
    but does not affect correctness.

    Lags are processed in power-of-two ranges. A span's smallest period divides its other periods,
    so it is found in an earlier range, and candidates contained in a known run can be skipped.
    """
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(ids), _HASH_BASE)))
    prefix_hashes = np.cumsum(
        np.append(np.uint64(0), mix64(ids.astype(np.uint64)) * powers[:-1])
    )
    # For each position, the maximum stop of any known run starting at or before it.
    max_stop = np.zeros(len(ids), np.int64)
    sizes = np.diff(bounds)
    results = [PeriodicRuns(*np.empty((3, 0), np.int64))]
    min_lag = 1
    while (lag_counts := np.clip(sizes // min_periods - min_lag + 1, 0, min_lag)).any():
        # One group per (segment, lag) pair, and one probe per block with enough blocks after it.
        segment_ids = np.repeat(np.arange(len(sizes)), lag_counts)
        lags = concat_ranges(np.full(len(sizes), min_lag), lag_counts)
        probe_counts = sizes[segment_ids] // lags - (min_periods - 2)
        group_ids = np.repeat(np.arange(len(lags)), probe_counts)
        lag = lags[group_ids]
        start = (
            bounds[segment_ids[group_ids]]
            + concat_ranges(np.zeros_like(probe_counts), probe_counts) * lag
        )
        end = start + (min_periods - 2) * lag
        is_match = (prefix_hashes[end] - prefix_hashes[start]) * powers[
            lag
        ] == prefix_hashes[end + lag] - prefix_hashes[start + lag]

        first, counts = _find_true_runs(is_match, group_ids)
        is_new = max_stop[start[first]] < end[first + counts - 1] + lag[first]
        first, last = first[is_new], (first + counts - 1)[is_new]
        lag = lag[first]
        match_segments = segment_ids[group_ids[first]]
        lows = np.maximum(start[first] - lag, bounds[match_segments])
        highs = np.minimum(end[last] + lag, bounds[match_segments + 1] - lag)
        runs = _find_lag_matches(ids, lows, highs, lag)

        is_long_enough = runs.stops - runs.starts >= np.maximum(
            min_words, min_periods * runs.periods
        )
        keep_mask = is_long_enough & (max_stop[runs.starts] < runs.stops)
        results.append(PeriodicRuns(*(column[keep_mask] for column in runs)))
        np.maximum.at(max_stop, results[-1].starts, results[-1].stops)
        np.maximum.accumulate(max_stop, out=max_stop)
        min_lag *= 2
    return PeriodicRuns(*map(np.concatenate, zip(*results, strict=True)))


def _find_lag_matches(
    ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, lags: np.ndarray
) -> PeriodicRuns:
    """Find the maximal spans within each range where every word equals the word one lag ahead."""
    positions = concat_ranges(lows, highs - lows)
    range_ids = np.repeat(np.arange(len(lows)), highs - lows)
    first, counts = _find_true_runs(
        ids[positions] == ids[positions + lags[range_ids]], range_ids
    )
    periods = lags[range_ids[first]]
    return PeriodicRuns(positions[first], positions[first] + counts + periods, periods)


def _find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive true values within a group."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def _collapse_texts(
    texts: pa.Array, min_periods: int, min_words: int
) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_nonempty)
    bounds = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    ids = pc.dictionary_encode(words).indices.to_numpy()

    segment_starts, lengths = split_by_frequency(ids, bounds, min_periods, min_words)
    positions = concat_ranges(segment_starts, lengths)
    runs = scan_lags(
        ids[positions], lengths_to_offsets(lengths), min_periods, min_words
    )
    order = np.lexsort((runs.periods, positions[runs.starts]))
    starts = positions[runs.starts][order]
    periods = runs.periods[order]
    lengths = (runs.stops - runs.starts)[order]

    open_counts, close_counts = (
        np.bincount(starts + n, minlength=len(ids) + 1) for n in (periods, lengths)
    )
    keep_mask = np.cumsum(open_counts - close_counts)[:-1] == 0
    collapsed = pc.binary_join(
        to_list_array(words.filter(keep_mask), lengths_to_offsets(keep_mask)[bounds]),
        " ",
    )
    relative_starts = starts - bounds[np.searchsorted(bounds, starts, "right") - 1]
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], _RUN_FIELDS
    )
    runs_by_text = to_list_array(run_structs, np.searchsorted(starts, bounds))
    return pa.StructArray.from_arrays(
        [np.diff(bounds), runs_by_text, collapsed], _FIELDS
    )
