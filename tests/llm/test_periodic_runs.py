"""Test periodic run detection against a brute-force search over all lags on synthetic texts."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm.batches import lengths_to_offsets
from curbline.llm.periodic_runs import collapse_runs, scan_lags, split_by_frequency
from curbline.llm.queries import summarize_periodic_runs
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    find_runs_brute_force,
    get_executed_plan,
    without_repeats,
)


def generate_nested_repeats(rng, depth):
    """Generate nested repeats with random filler words and partial final periods."""
    if depth == 0:
        return rng.choices(["a", "A", "é", "bb", "c"], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    repeated = unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]
    return repeated + generate_nested_repeats(rng, 0) * rng.randint(0, 1)


def collect_periodic_runs(spark, texts, **kwargs):
    rows = sorted(
        collapse_runs(make_documents_df(spark, enumerate(texts)), **kwargs).collect()
    )
    return [(list(map(tuple, row.runs)), row.collapsed_text) for row in rows]


@pytest.mark.parametrize(("periods", "least"), [(4, 6), (3, 1), (5, 40)])
def test_nested_and_overlapping_runs_match_brute_force(spark, periods, least):
    rng = random.Random(periods)
    sequences = [
        generate_nested_repeats(rng, rng.randint(1, 4))[:1500] for _ in range(300)
    ]
    texts = [
        "".join(rng.choice([" ", "\n", "\t\r "]) + w for w in words)
        for words in sequences
    ]
    runs = [find_runs_brute_force(words, periods, least) for words in sequences]
    expected = list(zip(runs, map(without_repeats, sequences, runs), strict=True))
    assert (
        collect_periodic_runs(spark, texts, min_periods=periods, min_words=least)
        == expected
    )
    assert max(map(len, runs)) > 10


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=60), min_size=1, max_size=4))
def test_runs_do_not_cross_segment_boundaries(segments):
    offsets = lengths_to_offsets(np.array(list(map(len, segments))))
    runs = scan_lags(np.array(sum(segments, []), int), offsets, 4, 6)
    assert sorted(zip(*runs, strict=True)) == sorted(
        (offset + start, offset + start + length, period)
        for offset, words in zip(offsets, segments)
        for start, length, period in find_runs_brute_force(words)
    )


def test_hash_collisions_do_not_produce_false_runs(spark):
    # A Thue-Morse word and its complement have the same polynomial hash for every odd base.
    block = [str(i.bit_count() % 2) for i in range(2048)]
    complement = [str(1 - int(word)) for word in block]
    texts = [
        " ".join(block + complement + complement + block + complement),
        " ".join(complement + block * 4 + complement),
    ]
    assert [runs for runs, _ in collect_periodic_runs(spark, texts)] == [
        find_runs_brute_force(t.split()) for t in texts
    ]


def test_frequency_split_iterates_until_only_run_remains():
    # Token 1 is frequent overall, but rare in each segment after splitting on singleton tokens.
    ids = np.array([1, 1, 2, 3, 1, 1, *[7, 8] * 4, 1, 4, 1, 1, 1, 5])
    starts, lengths = split_by_frequency(ids, np.array([0, len(ids)]), 4, 6)
    assert (starts.tolist(), lengths.tolist()) == ([6], [8])


def test_finds_runs_when_frequency_split_converges_slowly(spark):
    rolling = [f"w{i + offset}" for i in range(1000) for offset in range(4)]
    words = rolling[:2000] + ["x", "y"] * 5 + rolling[2000:]
    assert (
        collect_periodic_runs(spark, [" ".join(words)])[0][0]
        == find_runs_brute_force(words)
        == [(2000, 10, 2)]
    )


def test_very_long_runs_and_periods(spark):
    unit = " ".join(f"w{i}" for i in range(100_000))
    assert collect_periodic_runs(
        spark, ["la " * 1_000_000, f"intro {f'{unit} ' * 4}w0 end"]
    ) == [
        ([(0, 1_000_000, 1)], "la"),
        ([(1, 400_001, 100_000)], f"intro {unit} end"),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (doc_id, text and text[:20_000]) for doc_id, text in make_edge_case_rows(1)
    ] + [(0, "a a " * 6)]
    docs = make_documents_df(spark, rows, "found", "runs", "n_words", "a.b")
    result = collapse_runs(docs)
    assert result.columns == [
        *docs.columns,
        "collapsed_text",
    ] and result.count() == len(rows)
    for row in result.collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        assert (row.n_words, list(map(tuple, row.runs))) == (
            len(words),
            find_runs_brute_force(words),
        )
        assert row.collapsed_text == without_repeats(words, row.runs)
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    assert collect_periodic_runs(spark, [None]) == [([], "")]
    with pytest.raises(ValueError, match="3 periods"):
        collapse_runs(docs, min_periods=2)


def test_summary_breaks_length_ties_by_earliest_run(spark):
    docs = make_documents_df(
        spark, [(1, "x " + "a b " * 4 + "a " + "c " * 9), (2, "no run here")]
    )
    result = summarize_periodic_runs(docs)
    assert [row[:6] for row in sorted(result.collect())] == [
        (1, 2, 1, 9, 2, 4500),
        (2, 0, None, None, None, None),
    ]
    assert (
        get_executed_plan(summarize_periodic_runs(docs)).count("ArrowEvalPython") == 1
    )
