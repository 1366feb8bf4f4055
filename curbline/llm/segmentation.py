"""Encode texts into their N best sequences of SentencePiece ids, and decode ids into text.

No piece spans two words, so a text's lattice is the concatenation of its word lattices, and each
distinct word in a batch is segmented once. Long text without spaces, such as Chinese or base64, is
split into words at positions that no piece spans. The N best paths differ from the best path only
in the N - 1 words with the smallest score gap between their best and second-best segmentations, so
the backward search visits only those words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from curbline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    gather_slices,
    to_list_array,
    rebatch_by_size,
)
from curbline.llm.corpus import null_to_empty
from curbline.llm.piece_lattice import SCORE_UNIT, Lattice, Vocabulary

# Small enough for a batch's lattice to fit in the CPU cache.
_PORTION_BYTES = 2**18
# Split words above this length, since short words deduplicate and vectorize better.
_LONG_WORD_BYTES = 64
_RESULT_SCHEMA = "rank int, score double, ids array<int>, round_trip boolean"


def encode_n_best(
    docs: DataFrame,
    model_path: str,
    n_best: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``n_best`` highest-scoring segmentations of each text, one per row.

    The output columns are ``doc_id``, ``rank`` (zero-based), ``score`` (the sum of the pieces'
    log-probabilities), ``ids`` and ``round_trip`` (whether the ids decode to the original text).
    Ties are broken deterministically. No shuffle is required.

    With a BPE model, the ids differ from the model's own encoding: for any nontrivial text, the
    best path nearly always deviates from the merge result. ``sentencepiece`` can decode either.

    Rows are encoded independently, including duplicates and rows with a null id. A null or empty
    text yields one segmentation with no ids. Long texts and words are not truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.load(model_path))
    )
    texts = docs.select(
        col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**broadcast_vocab.value)
        for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
            buffer, num_ids = [], 0
            for segmentation in _iter_segmentations(vocabulary, batch["text"], n_best):
                buffer.append(segmentation)
                num_ids += len(segmentation[-1])
                if num_ids > _PORTION_BYTES:
                    yield _to_record_batch(vocabulary, batch, buffer)
                    buffer, num_ids = [], 0
            if buffer:
                yield _to_record_batch(vocabulary, batch, buffer)

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode the ids into a ``text`` column, replacing it if it exists.

    Null arrays decode to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.load(model_path))
    )

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = (ids.slice(start, 256) for start in range(0, len(ids) or 1, 256))
        return pa.concat_arrays(
            [
                _decode_ids(Vocabulary(**broadcast_vocab.value), chunk)
                for chunk in chunks
            ]
        )

    vocab_size = len(broadcast_vocab.value["scores"])
    valid_ids = F.filter(
        ids_col, lambda piece_id: (piece_id >= 0) & (piece_id < vocab_size)
    )
    return encoded.withColumn(
        "text", make_valid_utf8(decode_udf(valid_ids).cast("string"))
    )


def _to_record_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, segmentations: list[tuple]
) -> pa.RecordBatch:
    row_indices, ranks, scores, paths = zip(*segmentations, strict=True)
    row_indices = pa.array(row_indices)
    ids = to_list_array(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
    )
    originals = batch["text"].cast(pa.binary()).take(row_indices)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "rank": pa.array(ranks, pa.int32()),
            "score": np.array(scores) * SCORE_UNIT,
            "ids": ids,
            "round_trip": pc.equal(_decode_ids(vocabulary, ids), originals),
        }
    )


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    data, offsets = vocabulary.spell(ids.flatten().to_numpy())
    decoded = to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    return pc.if_else(
        pc.starts_with(decoded, " "), pc.binary_slice(decoded, 1, len(data)), decoded
    )


def _iter_segmentations(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield (row index, rank, score, ids) for the N best segmentations of each text."""
    data, offsets = byte_view(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    if not len(data):
        yield from ((row, 0, 0, np.empty(0, np.int32)) for row in range(len(texts)))
        return

    word_starts = _find_word_starts(vocabulary, data, offsets[:-1][non_empty])
    encoded_words = pc.dictionary_encode(
        to_binary_array(data, np.append(word_starts, len(data)))
    )
    word_ids = encoded_words.indices.to_numpy()
    pieces, piece_offsets, scores, score_gaps = _find_best_paths(
        vocabulary, encoded_words.dictionary
    )
    best_ids, best_offsets = gather_slices(pieces, piece_offsets, word_ids)

    word_ranges = list(pairwise(np.searchsorted(word_starts, offsets).tolist()))
    candidates = [
        np.sort(
            start
            + np.argsort(score_gaps[word_ids[start:stop]], kind="stable")[: n_best - 1]
        )
        for start, stop in word_ranges
    ]
    candidate_words = encoded_words.dictionary.take(
        word_ids[np.concatenate(candidates)]
    )
    # The extra space only ensures that this second, smaller lattice is never empty.
    lattice = Lattice(
        vocabulary, *byte_view(pa.concat_arrays([candidate_words, pa.array([b" "])]))
    )
    candidate_ranges = pairwise(lengths_to_offsets(list(map(len, candidates))).tolist())

    for row, ((start, stop), candidate_range) in enumerate(
        zip(word_ranges, candidate_ranges, strict=True)
    ):
        best_score = int(scores[word_ids[start:stop]].sum())
        fixed_ranges = zip(
            [start, *(candidates[row] + 1)], [*candidates[row], stop], strict=True
        )
        fixed_parts = [
            best_ids[best_offsets[low] : best_offsets[high]]
            for low, high in fixed_ranges
        ]
        for rank, (loss, word_paths) in enumerate(
            lattice.search(range(*candidate_range), n_best)
        ):
            parts = [
                part
                for pair in zip(fixed_parts, word_paths, strict=False)
                for part in pair
            ]
            yield row, rank, best_score - loss, np.concatenate(
                [*parts, fixed_parts[-1]], dtype=np.int32
            )


def _find_word_starts(
    vocabulary: Vocabulary, data: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return word start offsets, including leading spaces. Long words split where no piece spans."""
    is_space = data == ord(" ")
    is_word_start = is_space & np.append(True, ~is_space[:-1])
    is_word_start[text_starts] = True
    word_lengths = np.diff(np.flatnonzero(is_word_start), append=len(data))
    if word_lengths.max() > _LONG_WORD_BYTES:
        in_long_word = np.repeat(word_lengths > _LONG_WORD_BYTES, word_lengths)
        is_word_start[in_long_word] |= vocabulary.seams(data[in_long_word])
    return np.flatnonzero(is_word_start)


def _find_best_paths(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's best path as pieces, offsets, scores and score gaps to the second best."""
    results = []
    for batch in rebatch_by_size(
        [pa.record_batch({"word": words})], "word", _PORTION_BYTES
    ):
        lattice = Lattice(vocabulary, *byte_view(batch["word"]))
        pieces, offsets, score_gaps = lattice.best_paths()
        results.append((pieces, np.diff(offsets), lattice.best_score, score_gaps))
    pieces, counts, scores, score_gaps = map(np.concatenate, zip(*results, strict=True))
    return pieces, lengths_to_offsets(counts), scores, score_gaps
