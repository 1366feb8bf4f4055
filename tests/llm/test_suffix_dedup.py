"""Test duplicate span removal against a brute-force sliding-window reference."""

import hashlib
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import queries
from curbline.llm.anchors import find_anchored_runs
from curbline.llm.batches import lengths_to_offsets
from curbline.llm.difference_cover import build_suffix_array
from curbline.llm.suffix_dedup import remove_duplicate_spans
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def deduplicate_brute_force(texts, length):
    """Return the removed spans and retained byte segments for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if (window := data[pos : pos + length]) in seen:
                duplicate_mask[pos : pos + length] = b"\1" * length
            seen.add(window)
        spans, retained, pos = [], [], 0
        for is_duplicate, run in groupby(duplicate_mask):
            stop = pos + len(list(run))
            (
                spans.append((pos, stop))
                if is_duplicate
                else retained.append(data[pos:stop])
            )
            pos = stop
        result[doc_id] = spans, retained
    return result


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 2**22]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    actual = build_suffix_array(np.array(symbols, np.int32) * scale)
    assert actual.tolist() == sorted(range(len(symbols)), key=lambda pos: symbols[pos:])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=6),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_each_window_has_one_content_defined_anchor(texts, length_a, length_b):
    anchor_length, length = sorted((length_a, length_b))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = find_anchored_runs(
        data, lengths_to_offsets([len(text) for text in texts]), length, anchor_length
    )
    anchors, positions = {}, []
    for text_idx, start, count, anchor, occurrences in zip(*runs, strict=True):
        windows = [
            texts[text_idx][pos : pos + length] for pos in range(start, start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert occurrences > 1 or len(set(windows)) == count
        positions += [(text_idx, pos) for pos in range(start, start + count)]
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(("length", "max_snippets"), [(100, 10_000), (30, 5)])
def test_span_removal_matches_brute_force(spark, length, max_snippets):
    passage = generate_text(1, 40)
    first = generate_text(2, 12)
    second = generate_text(3, 12)
    texts = [
        f"{generate_text(seed, 10)} {passage} {generate_text(-seed, 10)}"
        for seed in range(10, 40)
    ]
    texts += [apply_random_edits(generate_text(4, 200), seed, 3) for seed in range(8)]
    texts += [
        passage,
        passage,
        "ha " * 500,
        "é" * 300,
        f"{generate_text(5, 30)} and {generate_text(5, 30)}",
    ]
    texts += [first, second, first + second, "à" + "€" * 40 + "à", "Ġ" + "€" * 40 + "é"]
    rows = [*enumerate(reversed(texts), -3), *make_edge_case_rows(1000)]
    docs = make_documents_df(spark, rows, "span_owner", "kept_text", "spans", "body")
    actual = remove_duplicate_spans(docs, length, max_snippets=max_snippets).collect()
    assert {
        row.doc_id: (
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
            row.kept_text,
        )
        for row in actual
    } == {
        doc_id: (
            spans,
            b"".join(retained),
            "".join(part.decode(errors="ignore") for part in retained),
        )
        for doc_id, (spans, retained) in deduplicate_brute_force(
            deduplicate_by_id(rows), length
        ).items()
    }
    assert len(actual) == len(deduplicate_by_id(rows))


def test_empty_input(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    texts = deduplicate_by_id(zip(table["doc_id"], table["text"], strict=True))
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(b"".join(retained)).hexdigest(),
        )
        for doc_id, (spans, retained) in deduplicate_brute_force(texts, 100).items()
    ]
    assert sorted(queries.repeated_passages(spark, sample).collect()) == expected
