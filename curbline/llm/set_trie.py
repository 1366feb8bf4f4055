"""Set similarity join within one tile: index sets in a trie and probe it in batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from curbline.llm.batches import lengths_to_offsets

# Limits the size of the token-by-probe membership matrix.
_MAX_CELLS = 2**25


@dataclass
class Node:
    """A trie node, labeled with the next tokens in global order shared by all sets under it."""

    label: np.ndarray
    # Maximum remaining path length and minimum set size in this subtree.
    longest: int
    smallest: int
    ending_here: list[int]
    children: list[Node] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, build_ids: Sequence[int]
) -> Node:
    """Build a path-compressed trie from the ``paths`` selected by ``build_ids``."""
    sorted_ids = sorted(
        build_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    prefix_lengths = [
        _common_prefix_length(paths[left], paths[right])
        for left, right in pairwise(sorted_ids)
    ]
    roots: list[Node] = []
    stack = [(0, len(sorted_ids), 0, roots)]
    while stack:
        low, high, depth, siblings = stack.pop()
        subtree_ids = sorted_ids[low:high]
        split_depth = min(
            prefix_lengths[low : high - 1], default=len(paths[subtree_ids[0]])
        )
        node = Node(
            label=paths[subtree_ids[0]][depth:split_depth],
            longest=max(len(paths[set_id]) for set_id in subtree_ids) - depth,
            smallest=int(sizes[subtree_ids].min()),
            ending_here=[
                set_id for set_id in subtree_ids if len(paths[set_id]) == split_depth
            ],
        )
        siblings.append(node)
        first_child = low + len(node.ending_here)
        splits = [
            i
            for i in range(first_child, high)
            if i == first_child or prefix_lengths[i - 1] == split_depth
        ]
        stack += [
            (start, stop, split_depth, node.children)
            for start, stop in pairwise([*splits, high])
        ]
    return roots[0]


def trie_join(
    sets: Sequence[np.ndarray],
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return (probe id, build id, overlap) rows with Jaccard similarity of at least ``threshold``.

    ``sets`` holds sorted arrays; ``build_ids`` and ``probe_ids`` index into it to select the two
    sides of the join. Tokens unique to one set cannot contribute to an overlap, so they are
    dropped from the paths to let near-duplicates share long prefixes.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    _, ranks, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    token_ids = np.cumsum(is_shared) - 1
    vocab_size = int(is_shared.sum())
    paths = [
        token_ids[set_ranks[is_shared[set_ranks]]]
        for set_ranks in np.split(ranks, np.cumsum(sizes)[:-1])
    ]

    # Prune sets with too few shared tokens to reach the threshold.
    is_candidate = np.array([len(path) for path in paths]) * threshold.denominator
    is_candidate = is_candidate >= sizes * threshold.numerator
    build_ids = build_ids[is_candidate[build_ids]]
    probe_ids = probe_ids[is_candidate[probe_ids]]
    results = [np.empty((0, 3), np.int64)]
    if len(build_ids) and len(probe_ids):
        root = build_trie(paths, sizes, build_ids.tolist())
        batch_size = max(1, _MAX_CELLS // vocab_size)
        for start in range(0, len(probe_ids), batch_size):
            results += _walk(
                root,
                paths,
                sizes,
                probe_ids[start : start + batch_size],
                vocab_size,
                threshold,
            )
    matches = np.concatenate(results)
    return matches[matches[:, 0] != matches[:, 1]]


def _walk(
    root: Node,
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    probe_ids: np.ndarray,
    vocab_size: int,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """Traverse the trie with all probes, computing each node's overlap once for its subtree."""
    tokens = np.concatenate([paths[probe_id] for probe_id in probe_ids])
    offsets = lengths_to_offsets([len(paths[probe_id]) for probe_id in probe_ids])
    token_to_probe = np.repeat(np.arange(len(probe_ids)), np.diff(offsets))
    membership = np.zeros((vocab_size, len(probe_ids)), bool)
    membership[tokens, token_to_probe] = True
    sorted_keys = token_to_probe * vocab_size + tokens
    probe_sizes = sizes[probe_ids]

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, other_size: int
    ) -> np.ndarray:
        union_size = probe_sizes[active] + other_size - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    stack = [(root, np.arange(len(probe_ids)), np.zeros(len(probe_ids), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.label):
            remaining = offsets[active + 1] - np.searchsorted(
                sorted_keys, active * vocab_size + node.label[0]
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.longest), active, node.smallest
            )
            if not can_match.any():
                continue
            active = active[can_match]
            overlap = (
                overlap[can_match]
                + membership[node.label].sum(axis=0, dtype=np.int32)[active]
            )
        for set_id in node.ending_here:
            is_match = meets_threshold(overlap, active, sizes[set_id])
            yield np.column_stack(
                (
                    probe_ids[active[is_match]],
                    np.full(is_match.sum(), set_id),
                    overlap[is_match],
                )
            )
        stack += [(child, active, overlap) for child in node.children]
