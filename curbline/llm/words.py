"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curbline.llm.batches import lengths_to_offsets, concat_ranges

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


class Words(NamedTuple):
    """Byte spans of the words in concatenated texts; ``bounds`` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Split into words on ASCII whitespace (space and bytes 9 to 13) and text boundaries."""
        is_word_byte = (data != ord(" ")) & (data - 9 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, text_offsets))

    def left_in_text(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def hashes(self, data: np.ndarray) -> np.ndarray:
        windows = sliding_uint64(data)
        lengths = self.ends - self.starts
        heads = windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(heads) + lengths.view(np.uint64))
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            chunk_counts = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, chunk_counts)
            offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            tails = (
                windows[self.starts[word_indices] + offsets]
                & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
            )
            salted = mix64(mix64(tails) - offsets.view(np.uint64))
            hashes[long_indices] += np.add.reduceat(
                salted, lengths_to_offsets(chunk_counts)[:-1]
            )
        return hashes


def window_sums(
    values: np.ndarray, remaining: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the window starting at each word, truncated at its text's end."""
    sums = values * weights[0]
    for offset, weight in enumerate(weights[1:], 1):
        sums[:-offset] += values[offset:] * weight * (remaining[:-offset] > offset)
    return sums


def ngram_hashes(hashes: np.ndarray, remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated at the end of its text."""
    return mix64(
        window_sums(hashes, remaining, mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1)
    )
