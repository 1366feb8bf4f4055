"""Assign an anchor to each fixed-length text window, so that equal windows share an anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of a given shorter
length. Adjacent windows usually share an anchor, so they are grouped into runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curbline.llm.words import sliding_uint64

# Windows are processed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16
# The anchor never changes in periodic text, so runs are split at roughly this length.
_MAX_RUN_LENGTH = 256
# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``sightings`` counts its occurrences per run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    covered = 8 if length >= 8 else 1
    hashes = (
        sliding_uint64(data)[: len(data) - 7].copy()
        if length >= 8
        else data.astype(np.uint64)
    )
    while covered < length:
        shift = min(covered, length - covered)
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        hashes, covered = mixed, covered + shift
    return (hashes + 1) * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> AnchoredRuns:
    """Group all ``length``-byte windows of the texts delimited by ``offsets`` into runs.

    Two equal windows fall either in different runs or in a run whose anchor occurs more than once.
    """
    num_windows = len(data) - length + 1
    # Runs must not extend past the last window of a text.
    breaks = np.unique(np.concatenate((offsets, offsets - length + 1)))
    # Store positions in the low bits to locate the minimum and resolve ties to the leftmost one.
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + length).bit_length() - 1)
    positions = np.arange(_CHUNK_SIZE + length, dtype=np.uint64)
    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], anchor_length
        )
        packed = (hashes & ~position_mask) | positions[: len(hashes)]
        minima = _sliding_minimum(packed, length - anchor_length + 1)
        is_start = np.concatenate(([True], minima[1:] != minima[:-1]))
        is_start[
            breaks[
                slice(
                    *np.searchsorted(breaks, [chunk_start, chunk_start + len(minima)])
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_start)
        start_chunks.append(chunk_start + local_starts)
        anchor_chunks.append(
            hashes[(minima[local_starts] & position_mask).view(np.int64)]
        )

    starts = np.concatenate(start_chunks)
    anchors = np.concatenate(anchor_chunks)
    run_lengths = np.diff(starts, append=num_windows)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    run_lengths = run_lengths[in_bounds]
    anchors = anchors[in_bounds]
    starts = starts[in_bounds] - offsets[text_idx]
    if not len(starts):
        return AnchoredRuns(
            text_idx, starts, run_lengths, anchors.view(np.int64), run_lengths
        )

    continues_run = (
        (np.diff(text_idx) == 0)
        & (np.diff(anchors) == 0)
        & (np.diff(starts // _MAX_RUN_LENGTH) == 0)
    )
    first_idx = np.flatnonzero(np.concatenate(([True], ~continues_run)))
    return AnchoredRuns(
        text_idx[first_idx],
        starts[first_idx],
        np.add.reduceat(run_lengths, first_idx),
        anchors[first_idx].view(np.int64),
        np.diff(first_idx, append=len(starts)),
    )
