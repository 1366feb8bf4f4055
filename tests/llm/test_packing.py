"""Test sequence packing: tokenizer parity, exactly-once token coverage and packing efficiency."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    shortest_pack_first,
)
from curbline.llm.word_tokens import WordEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *"aBéÉßÿ .,!*'s1\t\n\x0b\x1c\xa0\u0301\u030cJİΣ中😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return WordEncoder(Path(resolve_tokenizer_path(request.param)).read_text("utf-8"))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def check_contiguous_sequences(chunks, max_length):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 40)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    seq_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if seq_lengths and min(seq_lengths) + length <= 16:
            seq_lengths[seq_lengths.index(min(seq_lengths))] += length
        else:
            seq_lengths.append(length)
    actual = Counter()
    for placement in shortest_pack_first(histogram, 16):
        for seq_id in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert actual[seq_id] == placement.offset
            actual[seq_id] += placement.each * placement.length
    assert sorted(actual.values()) == sorted(seq_lengths)


def test_packing_plan_size_is_independent_of_corpus_size():
    assert len(shortest_pack_first({2048: 10**12, 1000: 10**11, 7: 10**10}, 2048)) < 20


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (i, generate_text(i % 60, 1 + i % 60)) for i in range(200)
    ] + make_edge_case_rows(1000)
    docs = make_documents_df(spark, rows, "ids", "length", "start")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=1, max_length=64
    )
    packed = pack(
        chunks.withColumns(dict.fromkeys(["rank", "lane", "offset"], lit("x"))), 64
    )
    packed_rows = packed.collect()
    check_contiguous_sequences(packed_rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    actual = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk["rank"]) == (len(actual[chunk.doc_id]), "x")
        actual[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    assert actual == {
        doc_id: ids_of(text) for doc_id, text in deduplicate_by_id(rows).items()
    }


def test_empty_input(spark):
    chunks = tokenize_and_chunk(
        make_documents_df(spark, []),
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        end_id=1,
    )
    assert pack(chunks).collect() == []


def test_sample_packing_preserves_tokens_with_high_efficiency(spark, sample, ids_of):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: ids_of(text or "")
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }
    chunks = queries.packed_pieces(spark, sample).collect()
    for chunk in chunks:
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        checksum = zlib.crc32(token_ids[chunk.start :][: chunk.length])
        assert (chunk.ids_crc32, chunk.doc_tokens) == (checksum, len(token_ids))
    seq_lengths = check_contiguous_sequences(chunks, 2048)
    assert (
        seq_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        >= 0.99 * 2048 * len(seq_lengths)
    )
