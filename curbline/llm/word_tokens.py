"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.llm.batches import lengths_to_offsets, byte_view, concat_ranges

# Latin-1 letters, and trailing punctuation that never merges into an alphabetic token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f"  It's  {_LETTERS}{_PUNCTUATION} \t{' '.join(_LETTERS)},\r\n\x0b\x0cÉté! 12. é 中文 x"
_MAX_CACHE_SIZE = 600_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """A caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that ignores whitespace and case encodes each word independently, so words can be
    cached and alphabetic words can be passed directly to the BPE model. A probe text checks
    whether this holds; if not, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered: dict[str, bytes] = {}
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.spelling = {
            ord(letter): (
                pre_tokenizer.pre_tokenize_str(letter)[0][0]
                if pre_tokenizer
                else letter
            )
            for letter in _LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])
        if self.by_word and hasattr(self.tokenizer.model, "_resize_cache"):
            # Words are cached here. Disable the model's cache, which would leak in a reused worker.
            self.tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(text_ids, np.uint32) for text_ids in self._ids(texts.to_pylist())
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        distinct_words = words.dictionary

        # "Word," and "word" share a stem, so there are far fewer distinct segments than words.
        is_simple = pc.match_substring_regex(
            distinct_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_simple,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _PUNCTUATION)),
            distinct_words,
        )
        suffixes = pc.if_else(is_simple, pc.utf8_ltrim(distinct_words, _LETTERS), "")
        segments = pc.dictionary_encode(pa.concat_arrays([stems, suffixes]))
        segment_indices = segments.indices.to_numpy()
        is_alpha = np.zeros(len(segments.dictionary), bool)
        is_alpha[
            segment_indices[: len(distinct_words)][
                is_simple.to_numpy(zero_copy_only=False)
            ]
        ] = True

        ids, offsets = self._look_up(segments.dictionary.to_pylist(), is_alpha)
        ids, offsets = _gather_slices(
            ids, offsets, segment_indices.reshape(2, -1).T.ravel()
        )
        ids, offsets = _gather_slices(ids, offsets[::2], words.indices.to_numpy())
        return ids, offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())]

    def _look_up(
        self, segments: list[str], is_alpha: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self.remembered) > _MAX_CACHE_SIZE:
            self.remembered.clear()
        packed_ids = list(map(self.remembered.get, segments))
        misses = np.flatnonzero([entry is None for entry in packed_ids])
        alpha_misses = misses[is_alpha[misses]].tolist()
        other_misses = misses[~is_alpha[misses]].tolist()
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        pre_tokenized = (segments[index].translate(char_map) for index in alpha_misses)
        encoded = [
            [token.id for token in tokenize(segment)] for segment in pre_tokenized
        ]
        encoded += self._ids([segments[index] for index in other_misses])
        for index, ids in zip(alpha_misses + other_misses, encoded, strict=True):
            packed_ids[index] = self.remembered[segments[index]] = array(
                "I", ids
            ).tobytes()
        data, byte_offsets = byte_view(pa.array(packed_ids, pa.binary()))
        return np.frombuffer(data, np.uint32), byte_offsets // 4


def _gather_slices(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices of ``ids`` selected by ``indices``; return them with new offsets."""
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)
