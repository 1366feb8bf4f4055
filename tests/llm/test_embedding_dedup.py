"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from curbline.frames import create_small_df
from curbline.llm.embedding_dedup import StableHashing, find_near_duplicate_vectors
from curbline.llm.queries import similar_embeddings
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int, member string"


def make_vector_at_cosine(rng, unit_vector, cosine):
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("capacity", [16, 1024])
def test_links_and_components_match_brute_force(spark, capacity):
    rng = np.random.default_rng(1)
    centres = random_unit_vectors(rng, 40)
    vectors = [
        *centres,
        *(make_vector_at_cosine(rng, centres[0], 0.99) for _ in range(80)),
    ]
    vectors += [
        make_vector_at_cosine(rng, centre, cosine)
        for centre in centres[1:]
        for cosine in (0.979, 0.99)
    ]
    vectors += [centres[1], centres[1], centres[1] * 1e200, centres[1] * 1e-200]
    rows = [
        (i, vector.tolist(), int(i % 7 == 0), None) for i, vector in enumerate(vectors)
    ]
    unit_vectors = np.array([vector / np.abs(vector).max() for vector in vectors])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    edges = [
        (left, right)
        for left, right in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1)
        ).tolist()
        if rows[left][2] == rows[right][2]
    ]

    unmatchable_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 2.0]]
    rows += [
        (1000 + i, vector, 0, None) for i, vector in enumerate(unmatchable_vectors)
    ]
    rows += [(2000 + i, centres[2].tolist(), None, None) for i in range(2)]
    df = create_small_df(
        spark, [*rows, rows[3], (None, centres[2].tolist(), 0, None)], SCHEMA
    )
    actual = find_near_duplicate_vectors(
        df,
        group_col="label",
        hashing=StableHashing(recall=0.999999),
        tile_capacity=capacity,
    )
    components = find_connected_components([row[0] for row in rows], edges)
    degrees = Counter(node for edge in edges for node in edge)
    assert sorted(actual.collect()) == [
        (key, degrees[key], components[key], components[key] == key)
        for key in sorted(components)
    ]


def test_recall_at_threshold():
    rng = np.random.default_rng(2)
    hashing = StableHashing()
    unit_vectors = random_unit_vectors(rng, 2000)
    neighbours = np.array(
        [make_vector_at_cosine(rng, vector, 0.98) for vector in unit_vectors]
    )
    keys = hashing.keys(unit_vectors, 0.98)
    assert (keys == hashing.keys(neighbours, 0.98)).any(axis=1).mean() >= 0.99
    assert (keys[1:] == keys[:-1]).any(axis=1).mean() <= 0.01


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], SCHEMA)).collect() == []
    )


def test_query_links_only_pairs_above_threshold(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    for pair_id, vector in enumerate(random_unit_vectors(rng, 900)):
        cosine, other_label = [(0.9801, 0), (0.9799, 0), (0.999, 1)][pair_id % 3]
        rows.append((2 * pair_id, vector.tolist(), 0, None))
        rows.append(
            (
                2 * pair_id + 1,
                make_vector_at_cosine(rng, vector, cosine).tolist(),
                other_label,
                None,
            )
        )
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = similar_embeddings(spark, str(tmp_path)).collect()
    linked = [row for row in actual if row.n_links]
    assert len(actual) == len(rows) and len(linked) >= 0.99 * 600
    assert all(row.n_links == 1 and row.vec_id // 2 % 3 == 0 for row in linked)
    assert all(
        row.component_id == row.vec_id - row.n_links * (row.vec_id % 2)
        for row in actual
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
