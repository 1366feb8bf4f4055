"""DC3 suffix array construction: difference cover {1, 2} mod 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np


def _pack_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray, base: int
) -> np.ndarray:
    """Pack each triple of symbols below ``base`` into an integer, preserving lexicographic order."""
    pairs = first.astype(np.int64) * base + second
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * base + third


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. ``symbols`` must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    text = np.concatenate((symbols, np.zeros(3, symbols.dtype)))
    base = max(int(symbols.max()), size + 1) + 1

    # Sort the triples at the sample positions. Where needed, a trailing empty triple acts as a
    # sentinel between the two halves of the reduced string.
    needs_padding = size % 3 == 1
    sample = np.concatenate(
        (
            np.arange(1, size + needs_padding, 3, dtype=np.int32),
            np.arange(2, size, 3, dtype=np.int32),
        )
    )
    triples = _pack_triples(
        text[sample], text[sample + 1], text[sample + 2], int(symbols.max()) + 1
    )
    order = np.argsort(triples)
    triples = triples[order]
    triple_ranks = np.cumsum(
        np.concatenate(([True], triples[1:] != triples[:-1])), dtype=np.int32
    )
    del triples

    # If there are duplicate triples, break ties by recursing on the reduced string of their ranks.
    if triple_ranks[-1] < len(sample):
        reduced = np.empty_like(triple_ranks)
        reduced[order] = triple_ranks
        order = build_suffix_array(reduced)
    sorted_sample = sample[order][int(needs_padding) :]
    rank = np.zeros(size + 3, np.int32)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # A non-sample suffix is one symbol followed by a sample suffix. When comparing it with a sample
    # suffix, advancing one or two symbols puts both at sample positions, so its merge position can
    # be found by binary search.
    def pack_symbol_and_rank(positions: np.ndarray) -> np.ndarray:
        return text[positions].astype(np.int64) * base + rank[positions + 1]

    non_sample = np.arange(0, size, 3, dtype=np.int32)
    non_sample = non_sample[np.argsort(pack_symbol_and_rank(non_sample))]
    is_mod1 = sorted_sample % 3 == 1
    mod0_and_mod2 = np.concatenate((non_sample, sorted_sample[~is_mod1]))
    triple_keys = _pack_triples(
        text[mod0_and_mod2], text[mod0_and_mod2 + 1], rank[mod0_and_mod2 + 2], base
    )
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            pack_symbol_and_rank(sorted_sample[is_mod1]),
            pack_symbol_and_rank(non_sample),
        )
        + np.searchsorted(
            triple_keys[len(non_sample) :], triple_keys[: len(non_sample)]
        )
    )
    merged = np.full(size, -1, np.int32)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sorted_sample
    return merged
