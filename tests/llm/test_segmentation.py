"""Test n-best segmentation against exhaustive enumeration and check encode/decode round trips."""

import base64
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from curbline.frames import create_small_df
from curbline.llm import piece_lattice, segmentation
from curbline.llm.piece_lattice import SCORE_UNIT, Vocabulary
from curbline.llm.queries import PIECE_MODEL, piece_segmentations
from curbline.llm.segmentation import decode, encode_n_best
from curbline.llm.word_tokens import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.mark.parametrize("long_word", [0, 64], ids=["all words cut", "long words cut"])
def test_n_best_scores_match_brute_force(spark, model_path, monkeypatch, long_word):
    monkeypatch.setattr(segmentation, "_LONG_WORD_BYTES", long_word)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    scores = Vocabulary.load(model_path).scores

    @cache
    def enumerate_scores(suffix):
        if not suffix:
            return [0]
        pieces = {
            end: [model.piece_to_id(suffix[:end])] for end in range(1, len(suffix) + 1)
        }
        pieces = {
            end: ids for end, ids in pieces.items() if not model.is_unknown(ids[0])
        }
        pieces.setdefault(
            1, [model.piece_to_id(f"<0x{byte:02X}>") for byte in suffix[0].encode()]
        )
        return [
            scores[ids].sum() + tail_score
            for end, ids in pieces.items()
            for tail_score in enumerate_scores(suffix[end:])
        ]

    texts = [
        "the thing",
        "in in in in",
        "  a  be\n",
        "été 🦜 on",
        "a",
        "unbelievable",
        "I ate a pie",
    ]
    actual = encode_n_best(
        make_documents_df(spark, enumerate(texts)), model_path, 6
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = sorted(
            (row for row in actual if row.doc_id == doc_id), key=lambda row: row.rank
        )
        expected = sorted(enumerate_scores("▁" + text.replace(" ", "▁")), reverse=True)[
            :6
        ]
        assert [round(row.score / SCORE_UNIT) for row in doc_rows] == expected
        assert [scores[row.ids].sum() for row in doc_rows] == expected
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        assert {model.decode(row.ids) for row in doc_rows} == {text}


def make_texts_without_spaces(size):
    """Generate base64, Chinese and concatenated-word texts of roughly ``size`` bytes each."""
    rng = random.Random(size)
    return [
        base64.b64encode(rng.randbytes(size * 3 // 4)).decode(),
        "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=size // 3)))
        + "unbelievable",
        generate_text(size, size // 6).replace(" ", ""),
    ]


def test_splitting_long_words_preserves_scores(spark, model_path, monkeypatch):
    def collect_scores():
        encoded = encode_n_best(
            make_documents_df(spark, enumerate(make_texts_without_spaces(5000))),
            model_path,
            8,
        )
        return sorted(encoded.select("doc_id", "rank", "score", "round_trip").collect())

    monkeypatch.setattr(piece_lattice, "_WINDOW_BYTES", 100)
    monkeypatch.setattr(segmentation, "_PORTION_BYTES", 500)
    split_rows = collect_scores()
    monkeypatch.setattr(segmentation, "_LONG_WORD_BYTES", 10**9)
    assert (
        split_rows == collect_scores()
        and len(split_rows) == 3 * 8
        and all(row.round_trip for row in split_rows)
    )


def measure_peak_memory_per_byte(model_path, text):
    vocabulary = Vocabulary.load(model_path)
    texts = pa.array([text])
    tracemalloc.start()
    try:
        ranks = [
            rank
            for _, rank, _, _ in segmentation._iter_segmentations(vocabulary, texts, 3)
        ]
        assert ranks == [0, 1, 2]
        return tracemalloc.get_traced_memory()[1] / texts.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("kind", range(3))
def test_memory_is_bounded_for_large_text_without_spaces(model_path, kind):
    assert (
        measure_peak_memory_per_byte(
            model_path, make_texts_without_spaces(4 * 10**6)[kind]
        )
        < 40
    )


def make_texts_without_split_points(size):
    """Generate texts where pieces span almost every position: DNA, dividers, spaces, Cyrillic."""
    dna = "".join(random.Random(size).choices("acgt", k=size))
    return [
        dna,
        "x" + "a" * size + "y",
        "=" * size + " 🦜 end",
        " " * size,
        "на" * size,
    ]


def test_memory_is_bounded_for_text_without_split_points(model_path, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_WINDOW_BYTES", 2**11)
    text = make_texts_without_split_points(50_000)[0]
    is_split_point = Vocabulary.load(model_path).seams(
        np.frombuffer(text.encode(), np.uint8)
    )
    assert (
        not is_split_point[1:].any()
        and measure_peak_memory_per_byte(model_path, text) < 100
    )


@pytest.mark.parametrize("window, layers", [(2**17, 128), (37, 3), (5, 0)])
def test_long_word_scores_match_reference_viterbi(
    model_path, monkeypatch, window, layers
):
    monkeypatch.setattr(piece_lattice, "_WINDOW_BYTES", window)
    monkeypatch.setattr(piece_lattice, "_LAYERS", layers)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = Vocabulary.load(model_path)
    n_best = 7

    def compute_best_scores(text):
        dp = [[0]]
        for stop in range(1, len(text) + 1):
            pieces = {
                start: [model.piece_to_id(text[start:stop])]
                for start in range(stop)[-20:]
            }
            pieces = {
                start: ids
                for start, ids in pieces.items()
                if not model.is_unknown(ids[0])
            }
            byte_fallback = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[stop - 1].encode()
            ]
            pieces.setdefault(stop - 1, byte_fallback)
            piece_scores = {
                start: vocabulary.scores[ids].sum() for start, ids in pieces.items()
            }
            candidates = (
                score + piece_score
                for start, piece_score in piece_scores.items()
                for score in dp[start]
            )
            dp.append(sorted(candidates, reverse=True)[:n_best])
        return dp[-1]

    texts = [*make_texts_without_split_points(301), *make_texts_without_spaces(200)]
    actual = defaultdict(list)
    for row, _, score, ids in segmentation._iter_segmentations(
        vocabulary, pa.array(texts), n_best
    ):
        assert (
            vocabulary.scores[ids].sum() == score
            and model.decode(ids.tolist()) == texts[row]
        )
        actual[row].append((score, tuple(ids)))
    for row, text in enumerate(texts):
        assert [score for score, _ in actual[row]] == compute_best_scores(
            "▁" + text.replace(" ", "▁")
        )
        assert len(set(actual[row])) == n_best


def test_query_round_trips_and_best_score_is_at_least_bpe_score(
    spark, sample, model_path
):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    scores = Vocabulary.load(model_path).scores
    rows_by_doc = defaultdict(list)
    for row in piece_segmentations(spark, sample).toArrow().sort_by("rank").to_pylist():
        rows_by_doc[row["doc_id"]].append(row)
    docs = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert len(rows_by_doc) == len(docs)
    for doc_id, text in docs:
        rows = rows_by_doc[doc_id]
        path_scores = [scores[row["ids"]].sum() for row in rows]
        assert path_scores == sorted(path_scores, reverse=True)
        assert path_scores[0] >= scores[model.encode(text)].sum()
        assert all(
            row["round_trip"] and model.decode(row["ids"]) == text for row in rows
        )
        assert (
            len({tuple(row["ids"]) for row in rows}) == len(rows) == 3 or len(text) < 10
        )


def test_edge_case_texts_round_trip(spark, model_path):
    rows = [
        *make_edge_case_rows(0),
        (50, "▁ <s> \x00 <0x41>"),
        (51, " lead and trail  "),
    ]
    encoded = encode_n_best(
        make_documents_df(spark, rows, "ids", "rank", "score"), model_path, 2
    )
    decoded = decode(encoded, model_path).collect()
    assert all(row.round_trip for row in decoded)
    assert Counter(
        (row.doc_id, row.text) for row in decoded if row.rank == 0
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    assert [row.ids for row in decoded if row.doc_id in (0, 1)] == [[], []]


def test_decode_handles_sentencepiece_output_and_invalid_ids(spark, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    text = generate_text(1, 50) + " 🦜"
    id_lists = [
        model.encode(text, add_bos=True),
        None,
        [None, -1, 10**6],
        [model.piece_to_id("<0xC3>")],
    ]
    decoded = decode(
        create_small_df(spark, enumerate(id_lists), "n int, ids array<int>"), model_path
    )
    assert [row.text for row in sorted(decoded.collect())] == [text, "", "", "\ufffd"]


def test_empty_input(spark, model_path):
    assert encode_n_best(make_documents_df(spark, []), model_path).collect() == []
