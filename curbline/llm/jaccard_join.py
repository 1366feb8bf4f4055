"""Exact Jaccard self-join on the documents' word n-gram sets, using prefix filtering and tries.

1. Count word frequencies and define a global shingle order, with rare-word shingles first.
2. Deduplicate identical shingle sets, keeping one representative document for each.
3. Group sets into blocks by shared prefix shingles, since similar sets have overlapping prefixes.
4. In each tile of a block, index the sets in a trie and probe it for matches (``set_trie``).

Word frequencies only affect performance: the join is exact under any order. A shingle is identified
by 56 bits of its hash, and is only compared with the shingles of candidate matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbline.llm import tiles
from curbline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    to_list_array,
    rebatch_by_size,
    release_memory,
)
from curbline.llm.components import connected_components, find_local_components
from curbline.llm.corpus import to_document_bytes, checkpoint_and_cleanup
from curbline.llm.set_trie import trie_join
from curbline.llm.words import Words, lower_ascii, ngram_hashes, window_sums

# Number of hash buckets for word counts. Bounds the data that is collected and broadcast.
_WORD_HASH_BUCKETS = 2**20
# Extend the minimum prefix by one extra shingle per this many shingles in the set.
_PREFIX_EXTENSION_INTERVAL = 32
# Approximate number of shingles per chunk. Each set is weighted as at least 1/1000 of this.
TILE_CAPACITY = 500_000

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class _Candidates:
    membership: DataFrame
    members: DataFrame
    sets: DataFrame
    threshold: Fraction


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_capacity: int = TILE_CAPACITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in each cluster.

    Two documents share an edge if their sets of ASCII-lowercased ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``. Documents already known to be connected are not
    compared, so the cost of a very large cluster of near duplicates is linear in its size.

    A text with fewer than ``width`` words is a single shingle. A text that is null or has no words
    has an empty set and no edges. Long texts are not truncated. Rows with a null id are dropped,
    and duplicate ids keep the maximum text. Other columns are ignored, and empty input produces
    empty output.
    """
    candidates = _generate_candidates(
        docs, width, threshold, id_col, text_col, tile_capacity
    )
    members = candidates.members
    leaders = tiles.explode_chunks(members.filter("member = block"))
    with_leader = members.filter("member != block").unionByName(
        leaders.withColumn("chunk", col("other")).drop("other")
    )
    edges = _build_spanning_links(
        tiles.assign_tiles(with_leader, col("chunk"), col("chunk")), candidates
    )
    components = connected_components(edges)

    straggler_tiles = _assign_straggler_tiles(members.filter("chunks > 1"), components)
    if straggler_tiles is not None:
        components = connected_components(
            components.union(_build_spanning_links(straggler_tiles, candidates))
        )

    labels = components.withColumnRenamed("node", "set_id")
    return candidates.membership.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", coalesce("component", "set_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_capacity: int = TILE_CAPACITY,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The pairs have ``left_id``, ``right_id`` and ``jaccard``. The mapping has ``doc_id``,
    ``n_shingles`` and ``set_id``, the smallest id with the same set. Pairs refer to sets by
    ``set_id``. Edge cases are handled as in ``cluster_near_duplicates``.
    """
    candidates = _generate_candidates(
        docs, width, threshold, id_col, text_col, tile_capacity
    )
    min_similarity = candidates.threshold

    def find_tile_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids, sizes, (probe, indexed, overlap) = _join_tile(tile, min_similarity)
        pair_ids = np.sort([ids[probe], ids[indexed]], axis=0)
        jaccard = overlap / (sizes[probe] + sizes[indexed] - overlap)
        return pa.record_batch(
            {"left_id": pair_ids[0], "right_id": pair_ids[1], "jaccard": jaccard}
        )

    tiled_sets = tiles.assign_all_pairs_tiles(candidates.members).join(
        candidates.sets, "member"
    )
    pairs = tiles.map_tiles(
        tiled_sets, find_tile_pairs, "left_id long, right_id long, jaccard double"
    )
    return pairs.distinct(), candidates.membership


def _tokenize_and_hash(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    data, offsets = byte_view(batch["body"])
    words = Words.of(data, offsets)
    return words, words.hashes(lower_ascii(data))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_WORD_HASH_BUCKETS - 1)).view(np.int64)


def _compute_log_frequencies(bodies: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus word frequency of each hash bucket, quantized to a byte."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in rebatch_by_size(batches, "body"):
            counts += np.bincount(
                _hash_buckets(_tokenize_and_hash(batch)[1]),
                minlength=_WORD_HASH_BUCKETS,
            )
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets, "n": counts[buckets]})

    partial_counts = bodies.select("body").mapInArrow(count_words, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    log_frequencies = np.zeros(_WORD_HASH_BUCKETS, np.uint8)
    log_frequencies[totals["cell"].to_numpy()] = 4 * np.log2(totals["n"].to_numpy())
    return log_frequencies


def _build_sorted_shingle_sets(
    batch: pa.RecordBatch, width: int, log_frequencies: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles, sorted by mean word log frequency (the top byte)."""
    words, hashes = _tokenize_and_hash(batch)
    remaining = words.left_in_text()
    word_scores = log_frequencies[_hash_buckets(hashes)].astype(np.uint32)
    shingle_scores = (
        window_sums(word_scores, remaining, np.ones(width, np.uint32)) // width
    )
    tokens = (shingle_scores.astype(np.uint64) << 56) | (
        ngram_hashes(hashes, remaining, width) >> 8
    )
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        shingles = np.sort(tokens[start : max(min(start + 1, stop), stop - width + 1)])
        duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
        sets.append(np.delete(shingles, duplicates) if len(duplicates) else shingles)
    return sets


def _prefix_length(size: int, min_similarity: Fraction) -> int:
    return (
        size - math.ceil(min_similarity * size) + 1 + size // _PREFIX_EXTENSION_INTERVAL
    )


def _generate_candidates(
    docs: DataFrame,
    width: int,
    threshold: float,
    id_col: str,
    text_col: str,
    capacity: int,
) -> _Candidates:
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    bodies = to_document_bytes(docs, id_col, text_col)
    log_frequencies = docs.sparkSession.sparkContext.broadcast(
        _compute_log_frequencies(bodies)
    )
    release_memory()

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "body"):
            sets = _build_sorted_shingle_sets(batch, width, log_frequencies.value)
            prefixes = [
                shingles[: _prefix_length(len(shingles), min_similarity)]
                for shingles in sets
            ]
            prefix_tokens = np.concatenate(prefixes).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": [
                        blake2b(shingles, digest_size=16).digest() for shingles in sets
                    ],
                    "prefix": to_list_array(
                        prefix_tokens,
                        lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    ),
                }
            )

    def serialize_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "body"):
            sets = _build_sorted_shingle_sets(batch, width, log_frequencies.value)
            packed = to_binary_array(
                np.concatenate(sets),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            )
            yield pa.record_batch({"member": batch["doc_id"], "shingles": packed})

    schema = "doc_id long, n_shingles long, digest binary, prefix array<long>"
    signatures = checkpoint_and_cleanup(bodies.mapInArrow(compute_signatures, schema))
    set_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    membership = checkpoint_and_cleanup(
        signatures.join(checkpoint_and_cleanup(set_ids), "digest", "left").select(
            "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
        )
    )
    distinct_sets = signatures.join(
        membership.filter("doc_id = set_id"), "doc_id", "left_semi"
    )
    block_members = _assign_block_leaders(
        _find_shared_postings(distinct_sets, min_similarity),
        membership,
        min_similarity,
        capacity,
    )
    members = checkpoint_and_cleanup(tiles.assign_chunks(block_members, capacity))

    candidate_ids = members.select(col("member").alias("doc_id")).distinct()
    sets = bodies.join(candidate_ids, "doc_id").mapInArrow(
        serialize_sets, "member long, shingles binary"
    )
    return _Candidates(
        membership, members, checkpoint_and_cleanup(sets), min_similarity
    )


def _find_shared_postings(signatures: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return ``member`` and ``token`` for prefix shingles shared with a set of compatible size.

    In the smaller of two similar sets, the shared shingles fall within an even shorter prefix, so
    only that prefix is indexed. Each posting list is aggregated to four numbers before the shuffle.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    size = col("n_shingles")
    min_overlap = ceil(size * (2 * numerator) / (numerator + denominator))
    is_indexed = col("place") <= size - min_overlap + floor(
        size / _PREFIX_EXTENSION_INTERVAL
    )
    postings = signatures.select(
        "doc_id", size, posexplode("prefix").alias("place", "token")
    )
    index = checkpoint_and_cleanup(
        postings.groupBy("token")
        .agg(
            F.min(when(is_indexed, col("doc_id"))).alias("first"),
            F.min(when(is_indexed, size)).alias("low"),
            F.max(when(is_indexed, size)).alias("high"),
            count("*").alias("sets"),
        )
        .filter("sets > 1 AND first IS NOT NULL")
    )
    size_filter = (size >= col("low")) & (size * numerator <= col("high") * denominator)
    matched = checkpoint_and_cleanup(
        postings.join(index, "token")
        .filter(size_filter & (col("doc_id") != col("first")))
        .select("token", "doc_id", "first")
    )
    shared_postings = matched.select("doc_id", "token").union(
        matched.select("first", "token").distinct()
    )
    return shared_postings.toDF("member", "token")


def _assign_block_leaders(
    postings: DataFrame, sizes: DataFrame, min_similarity: Fraction, capacity: int
) -> DataFrame:
    """Pair each candidate set with the leader (smallest member id) of every shingle it shares.

    With extended prefixes, similar sets share one more prefix shingle for each extra shingle in
    the smaller set's prefix. This prunes long texts that have only a line in common.
    """
    size = col("n_shingles")
    min_match_size = ceil(size * min_similarity.numerator / min_similarity.denominator)
    candidates = (
        postings.groupBy("member")
        .count()
        .join(sizes.withColumnRenamed("doc_id", "member"), "member")
        .filter(col("count") > floor(min_match_size / _PREFIX_EXTENSION_INTERVAL))
        .select("member", greatest(size, lit(capacity // 1000)).alias("weight"))
    )
    candidate_postings = checkpoint_and_cleanup(postings.join(candidates, "member"))
    leaders = checkpoint_and_cleanup(
        candidate_postings.groupBy("token").agg(F.min("member").alias("block"))
    )
    return (
        candidate_postings.join(leaders, "token")
        .filter("member != block")
        .select("block", "member", "weight")
    )


def _join_tile(tile: pa.RecordBatch, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Return a tile's member ids, set sizes, and matches as (probe, indexed, overlap) arrays."""
    data, offsets = byte_view(tile["shingles"])
    sets = np.split(np.frombuffer(data, np.uint64), offsets[1:-1] // 8)
    indexed, probes = (
        np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
        for flag_col in ("in_row", "in_column")
    )
    matches = trie_join(sets, indexed, probes, threshold)
    return tile["member"].to_numpy(), np.diff(offsets) // 8, matches.T


def _build_spanning_links(
    tile_assignments: DataFrame, candidates: _Candidates
) -> DataFrame:
    """Return spanning forest edges for each tile's matches, at most one per tile member."""
    min_similarity = candidates.threshold

    def build_tile_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids, _, (probe, indexed, _) = _join_tile(tile, min_similarity)
        roots = find_local_components(ids, probe, indexed)
        return pa.record_batch({"node": ids[roots != ids], "root": roots[roots != ids]})

    return tiles.map_tiles(
        tile_assignments.join(candidates.sets, "member"),
        build_tile_edges,
        "node long, root long",
    )


def _assign_straggler_tiles(
    members: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Assign tiles that compare members outside a block's largest component with the whole block.

    This covers every cross-chunk pair that could still merge two components.
    """
    if members.isEmpty():
        return None
    labelled = members.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "member"))
    sizes = labelled.groupBy("block", "component").count()
    main_components = sizes.groupBy("block").agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    with_main_component = checkpoint_and_cleanup(
        labelled.join(checkpoint_and_cleanup(main_components), "block")
    )
    stragglers = with_main_component.filter("component != main")
    if stragglers.isEmpty():
        return None

    # Hash-partition the stragglers into separate chunks, sized like the block's regular chunks.
    straggler_ratio = count_if(col("component") != col("main")) / count("*")
    num_chunks = ceil(F.max("chunks") * straggler_ratio).cast("int")
    tile_row_counts = checkpoint_and_cleanup(
        with_main_component.groupBy("block").agg(num_chunks.alias("rows"))
    )
    row_assignments = tiles.explode_chunks(
        stragglers.join(tile_row_counts, "block")
    ).select(
        "member",
        "block",
        pmod(xxhash64("member", "block"), col("rows")).cast("int").alias("row"),
        col("other").alias("column"),
        lit(True).alias("in_row"),
    )
    column_assignments = with_main_component.join(
        tile_row_counts.filter("rows > 0"), "block"
    ).select(
        "member",
        "block",
        explode(sequence(lit(0), col("rows") - 1)).alias("row"),
        col("chunk").alias("column"),
        lit(False).alias("in_row"),
    )
    return row_assignments.unionByName(column_assignments).withColumn(
        "in_column", ~col("in_row")
    )
