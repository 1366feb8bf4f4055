"""Tests for the trie-based Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.frames import create_small_df
from curbline.llm import queries, queries_sql
from curbline.llm.components import connected_components
from curbline.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from curbline.llm.set_trie import trie_join
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    split_words,
)


def make_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links_of(sets, threshold):
    return [
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]


@pytest.fixture(scope="module")
def rows():
    """Build a large group of variously similar copies, a chain of edits, and shared boilerplate."""
    base = generate_text(1, 120)
    chain = [generate_text(2, 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 1))
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(70)] + chain
    texts += [
        f"{generate_text(seed, 3 + seed % 20)} {generate_text(3, 60)}"
        for seed in range(100, 130)
    ]
    texts += [
        base.upper().replace("É", "é").replace(" ", "\n"),
        "two words",
        "Two  words",
        "words two",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -5), *make_edge_case_rows(1000)]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_trie_join_matches_brute_force(sets, threshold):
    all_indices = np.arange(len(sets))
    actual = trie_join(
        [np.array(sorted(tokens)) for tokens in sets],
        all_indices,
        all_indices,
        threshold,
    )
    expected = links_of(dict(enumerate(sets)), threshold)
    assert sorted(row for row in actual.tolist() if row[0] < row[1]) == [
        [left, right, len(sets[left] & sets[right])] for left, right in expected
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "capacity"), [(3, "0.9", 900), (5, "0.8", 500_000)]
)
def test_clusters_match_brute_force(spark, rows, width, threshold, capacity):
    sets = {
        doc_id: make_shingles(text, width)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    components = find_connected_components(sets, links_of(sets, Fraction(threshold)))
    docs = make_documents_df(spark, rows, "body", "digest", "set_id", "component_id")
    actual = cluster_near_duplicates(
        docs, width, float(threshold), tile_capacity=capacity
    )
    assert sorted(actual.collect()) == [
        (key, len(sets[key]), components[key]) for key in sorted(sets)
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    sets = {
        doc_id: make_shingles(text, 5)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    pairs, membership = find_similar_pairs(
        make_documents_df(spark, rows), tile_capacity=2000
    )
    canonical_ids = {
        row.set_id
        for row in membership.collect()
        if sets[row.set_id] == sets[row.doc_id]
    }
    expected = links_of({key: sets[key] for key in canonical_ids}, Fraction(4, 5))
    assert sorted((row.left_id, row.right_id) for row in pairs.collect()) == expected
    assert {frozenset(sets[key]) for key in canonical_ids} == set(
        map(frozenset, sets.values())
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
    ]
    actual = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 500], 300
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.SIMILAR_DOCUMENTS)
    assert_same_rows(queries.similar_documents(spark, sample), expected)
