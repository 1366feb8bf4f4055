"""Find near-duplicate vectors using Euclidean p-stable LSH and an exact cosine similarity check.

Unit vectors with cosine similarity c are ``sqrt(2 - 2c)`` apart. Each hash table projects them
onto a few Gaussian directions and quantizes the projections into equal-width bins, so similar
vectors tend to share a bucket. The number of tables is chosen to meet the target recall for pairs
exactly at the threshold; closer pairs have higher recall. Only bucket keys are shuffled to
generate candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
)

from curbline.llm import tiles
from curbline.llm.batches import to_list_array
from curbline.llm.components import connected_components, find_local_components
from curbline.llm.corpus import deduplicate_by_id, checkpoint_and_cleanup
from curbline.llm.words import mix64

TILE_CAPACITY = 1024


@dataclass(frozen=True)
class StableHashing:
    """Configuration for p-stable locality-sensitive hashing (LSH).

    More ``projections`` per table reduce false positives but require more tables; add one each
    time the group size triples. ``step`` is the bin width, in units of the threshold distance.
    """

    projections: int = 12
    step: float = 5.0
    recall: float = 0.999
    seed: int = 0

    @property
    def tables(self) -> int:
        boundary_prob = (
            math.sqrt(2 / math.pi) / self.step * (1 - math.exp(-(self.step**2) / 2))
        )
        collision_prob = math.erf(self.step / math.sqrt(2)) - boundary_prob
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )

    def keys(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return the bucket key of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.standard_normal((unit_vectors.shape[1], math.prod(shape)))
        bin_width = self.step * math.sqrt(2 - 2 * threshold)
        bins = np.floor(
            unit_vectors @ directions / bin_width + rng.random(math.prod(shape))
        )
        salts = rng.integers(2**63, size=shape, dtype=np.uint64)
        salted = bins.astype(np.int64).view(np.uint64).reshape(-1, *shape) + salts
        return mix64(salted).sum(axis=2).view(np.int64)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    hashing: StableHashing = StableHashing(),
    tile_capacity: int = TILE_CAPACITY,
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Candidate pairs are linked if they have the same ``group_col`` and a double-precision cosine
    similarity of at least ``threshold``. Identical vectors are always linked and are hashed only
    once. Links are counted locally rather than emitted as rows.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite element,
    or has a null group. Vectors of different dimensions are never linked to each other. Rows with
    a null id are dropped, and the greatest vector is kept for duplicate ids. Extra columns are
    ignored, and empty input produces empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    df = vectors.select(
        col(id_col).cast("long").alias("vec_id"),
        (col(group_col) if group_col else lit(0)).alias("group"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    df = deduplicate_by_id(df, "vec_id", "vector")
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors = df.filter(
        is_finite & exists("vector", lambda x: x != 0) & col("group").isNotNull()
    )
    distinct_vectors = checkpoint_and_cleanup(
        valid_vectors.groupBy("group", "vector").agg(
            F.min("vec_id").alias("member"), count("*").alias("copies")
        )
    )

    members = checkpoint_and_cleanup(
        tiles.assign_chunks(
            _assign_bucket_leaders(distinct_vectors, threshold, hashing), tile_capacity
        )
    )
    member_blocks = members.groupBy("member").agg(collect_list("block").alias("blocks"))
    tiled_vectors = tiles.assign_all_pairs_tiles(members).join(
        distinct_vectors.join(member_blocks, "member"), "member"
    )
    tile_links = checkpoint_and_cleanup(
        tiles.map_tiles(
            tiled_vectors.drop("group"),
            lambda tile: _compute_tile_links(tile, threshold),
            "member long, root long, links long",
        )
    )
    components = connected_components(tile_links.select("member", "root"))

    vector_results = checkpoint_and_cleanup(
        distinct_vectors.join(
            tile_links.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        .join(components.withColumnRenamed("node", "member"), "member", "left")
        .select(
            "group",
            "vector",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "member").alias("component_id"),
        )
    )
    results_by_id = valid_vectors.join(vector_results, ["group", "vector"]).select(
        "vec_id", "n_links", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return df.join(results_by_id, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _normalize_vectors(column: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows, scaling first to avoid overflow."""
    matrix = column.flatten().to_numpy().reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_bucket_leaders(
    distinct_vectors: DataFrame, threshold: float, hashing: StableHashing
) -> DataFrame:
    """Pair each vector with the leader (minimum id) of each of its buckets, excluding self-pairs."""

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                chunk = batch.slice(start, 2048)
                dims = chunk["vector"].value_lengths().to_numpy()
                for dim in np.unique(dims):
                    same_dim_rows = chunk.filter(dims == dim)
                    keys = hashing.keys(
                        _normalize_vectors(same_dim_rows["vector"]), threshold
                    )
                    keys_per_row = to_list_array(
                        keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                    )
                    yield same_dim_rows.drop_columns("vector").append_column(
                        "keys", keys_per_row
                    )

    hash_input = distinct_vectors.select("member", "group", "vector")
    schema = distinct_vectors.select(
        "member", "group", array(lit(0).cast("long")).alias("keys")
    ).schema
    keys = checkpoint_and_cleanup(hash_input.mapInArrow(hash_vectors, schema))
    entries = keys.select("member", "group", explode("keys").alias("key"))
    shared_buckets = checkpoint_and_cleanup(
        entries.groupBy("group", "key")
        .agg(F.min("member").alias("block"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    non_leaders = entries.join(shared_buckets, ["group", "key"]).filter(
        "member != block"
    )
    return non_leaders.select("block", "member", lit(1).alias("weight"))


def _compute_tile_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Compute each linked member's link count and component root (minimum id) within a tile.

    A pair of vectors can occur in several blocks, so its link is counted only in the first.
    """
    ids = tile["member"].to_numpy()
    copies = tile["copies"].to_numpy()
    row_idx, col_idx = (
        np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
        for flag_col in ("in_row", "in_column")
    )
    unit_vectors = _normalize_vectors(tile["vector"])
    is_match = unit_vectors[row_idx] @ unit_vectors[col_idx].T >= threshold
    if tile["row"][0] == tile["column"][0]:
        is_match = np.triu(is_match, 1)

    if is_match.any():
        blocks = tile["blocks"].flatten().to_numpy()
        member_idx = np.repeat(
            np.arange(len(ids)), tile["blocks"].value_lengths().to_numpy()
        )
        is_earlier = blocks < tile["block"][0].as_py()
        block_ids, block_idx = np.unique(blocks[is_earlier], return_inverse=True)
        membership = np.zeros((len(ids), len(block_ids)), bool)
        membership[member_idx[is_earlier], block_idx] = True
        membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
        is_match &= membership[row_idx] @ membership[col_idx].T == 0

    left, right = np.nonzero(is_match)
    left, right = row_idx[left], col_idx[right]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = find_local_components(ids, left, right)
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "member": ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )
