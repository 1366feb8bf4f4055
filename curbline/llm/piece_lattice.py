"""SentencePiece segmentation lattice with Viterbi decoding and n-best search."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import sentencepiece

from curbline.llm.batches import lengths_to_offsets, gather_slices, concat_ranges

# Scores are fixed-point integers (millionths), so sums and tie comparisons are exact.
SCORE_UNIT = 1e-6
NO_ALTERNATIVE = 2**62

_WINDOW_BYTES = 2**17
# Number of leading bytes vectorized across words. The few longer words are finished edge by edge.
_LAYERS = 128
_MAX_CHAR_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """Piece byte strings (with literal spaces), their scores, and a bitset-encoded trie."""

    spellings: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    trie_edges: np.ndarray
    trie_ranks: np.ndarray
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a byte-fallback model whose only normalization is to prepend a space.

        Unigram model scores are already log-probabilities. BPE models store merge ranks instead,
        which are converted to log-probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (
            not all(map(model.is_byte, byte_ids.tolist()))
            or model.normalize("A  ﬁ ") != "▁A▁▁ﬁ▁"
        ):
            raise ValueError(f"{path} is not a lossless model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = [b""] * len(ids)
        for piece in normal_ids:
            piece_bytes[piece] = model.id_to_piece(piece).replace("▁", " ").encode()
        if any(b" " in token.lstrip(b" ") for token in piece_bytes):
            raise ValueError(f"{path} has pieces that span words")
        for byte, piece in enumerate(byte_ids):
            piece_bytes[piece] = bytes([byte])

        model_scores = np.array([model.get_score(piece) for piece in normal_ids])
        if np.array_equal(model_scores, np.round(model_scores)):
            weights = 1 / (np.argsort(np.argsort(-model_scores, kind="stable")) + 1)
            model_scores = np.log(weights / weights.sum())
        scores = np.full(len(ids), model_scores.min() - 10)
        scores[normal_ids] = model_scores

        # Each edge sets bit 256 * node + byte. Nodes are numbered in level order, so an edge's
        # rank (the number of set bits up to and including it) is the id of its child node.
        id_by_bytes = {piece_bytes[piece]: piece for piece in normal_ids}
        prefixes = {
            token[:end] for token in id_by_bytes for end in range(len(token) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.zeros(256 * len(nodes), bool)
        edges[[256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]] = (
            True
        )
        packed_edges = np.packbits(edges, bitorder="little").view("<u8")
        return cls(
            spellings=np.frombuffer(b"".join(piece_bytes), np.uint8),
            bounds=lengths_to_offsets([len(token) for token in piece_bytes]),
            scores=np.round(scores / SCORE_UNIT).astype(np.int64),
            byte_ids=byte_ids,
            trie_edges=packed_edges,
            trie_ranks=lengths_to_offsets(np.bitwise_count(packed_edges)),
            trie_pieces=np.array(
                [id_by_bytes.get(prefix, -1) for prefix in nodes], np.int32
            ),
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` into their concatenated bytes and the offsets of each piece."""
        return gather_slices(self.spellings, self.bounds, ids)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield starts, lengths and ids of pieces in ``data`` of at most ``max_lengths[start]`` bytes.

        Characters with no piece of their own fall back to byte pieces.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        needs_fallback = np.ones(len(char_starts), bool)
        active = np.arange(len(char_starts))
        node = np.zeros(len(char_starts), np.int64)
        for length in count(1):
            if not len(active):
                break
            starts = char_starts[active]
            byte = data[starts + (length - 1)]
            block = 4 * node + (byte >> 6)
            prefix_bits = self.trie_edges[block] << (63 - (byte & 63))
            with_edge = np.flatnonzero(prefix_bits >> 63)
            active = active[with_edge]
            starts = starts[with_edge]
            node = self.trie_ranks[block[with_edge]] + np.bitwise_count(
                prefix_bits[with_edge]
            )
            pieces = self.trie_pieces[node]
            terminals = np.flatnonzero(pieces >= 0)
            matched_chars = active[terminals]
            needs_fallback[matched_chars[char_widths[matched_chars] == length]] = False
            yield starts[terminals], np.full(len(terminals), length, np.int16), pieces[
                terminals
            ]
            extendable = np.flatnonzero(max_lengths[starts] > length)
            active = active[extendable]
            node = node[extendable]
        fallback_positions = concat_ranges(
            char_starts[needs_fallback], char_widths[needs_fallback]
        )
        yield fallback_positions, np.ones(
            len(fallback_positions), np.int16
        ), self.byte_ids[data[fallback_positions]]

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of the character boundaries that no piece spans.

        Every lattice path passes through these positions, so they are safe split points.
        """
        can_split = data & 0xC0 != 0x80
        max_piece_length = int(np.diff(self.bounds).max())
        for low in range(0, len(data), _WINDOW_BYTES):
            window = data[low : low + _WINDOW_BYTES + max_piece_length]
            max_stop = np.zeros(len(window), np.int64)
            for starts, lengths, _ in self.matches(
                window, np.arange(len(window), 0, -1)
            ):
                max_stop[starts] = np.maximum(max_stop[starts], starts + lengths)
            is_spanned = np.maximum.accumulate(max_stop)[:-1] > np.arange(
                1, len(window)
            )
            can_split[low + 1 : low + len(window)] &= ~is_spanned
        return can_split


class Lattice:
    """All segmentations of a batch of words. Node ``i`` follows byte ``i``; -1 starts a word.

    The forward Viterbi pass processes one byte window at a time, vectorized across its words. Edges
    store only their piece id, so memory is a few numbers per byte regardless of word length. An
    edge's slack is the best score at its target minus the best score reaching it via that edge.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        self._scores = vocabulary.scores
        self._lengths = np.diff(vocabulary.bounds)
        self._bounds = bounds
        self._last_node = bounds[1:] - 1
        self._forward = np.full(len(data) + 1, -NO_ALTERNATIVE)
        self._forward[-1] = 0
        # Per node: best incoming edge, minimum slack of the other edges, and offsets into _pieces.
        self._best_piece, self._best_source = np.empty((2, len(data)), np.int32)
        self._least_slack = np.full(len(data), NO_ALTERNATIVE)
        self._edges_into = np.zeros(len(data) + 1, np.int64)
        pieces = []
        for low in range(0, len(data), _WINDOW_BYTES):
            high = min(low + _WINDOW_BYTES, len(data))
            source, target, piece, layer = self._edges(vocabulary, data, low, high)
            self._advance(source, target, self._scores[piece], layer)
            self._choose(source, target, piece)
            counts = np.bincount(target - low, minlength=high - low)
            self._edges_into[low + 1 : high + 1] = self._edges_into[low] + np.cumsum(
                counts
            )
            pieces.append(piece)
        self._pieces = np.concatenate(pieces)
        self.best_score = self._forward[self._last_node]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best pieces, their offsets, and the score gap to its second-best path."""
        on_path = np.zeros(len(self._best_source), bool)
        nodes = self._last_node
        for _ in range(_LAYERS):
            on_path[nodes] = True
            nodes = self._best_source[nodes]
            nodes = nodes[nodes >= 0]
        for node in nodes.tolist():
            on_path[self._walk(node)] = True
        nodes = np.flatnonzero(on_path)
        bounds = np.append(0, np.searchsorted(nodes, self._last_node, "right"))
        gaps = np.minimum.reduceat(self._least_slack[nodes], bounds[:-1])
        return self._best_piece[nodes], bounds, gaps

    def search(
        self, words: Sequence[int], n_best: int
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield the n-best paths through the sequence ``words`` in order, as (loss, pieces per word).

        Runs A* backwards from the last node. The forward scores are an exact heuristic, so partial
        paths are ranked by total slack, and the top of the heap completes along best edges with no
        additional loss. To find k more paths, only the k nodes on that path with the cheapest
        alternative edges need expanding, so the heap size does not grow with word length.
        """
        lifo_counter = count(0, -1)
        heap = [(0, 0, len(words), -1, None)]
        for n_remaining in reversed(range(n_best)):
            if not heap:
                return
            loss, _, word, node, tail = heapq.heappop(heap)
            while node >= 0 or word > 0:
                if node < 0:
                    word, node = word - 1, int(self._last_node[words[word - 1]])
                nodes = self._walk(node)
                pieces = self._best_piece[nodes]
                for index in (
                    self._least_slack[nodes]
                    .argsort(kind="stable")[:n_remaining]
                    .tolist()
                ):
                    for slack, source, piece in self._detours(
                        nodes.item(index), words[word]
                    ):
                        path = (word, [piece], (word, pieces[:index], tail))
                        entry = (loss + slack, next(lifo_counter), word, source, path)
                        heapq.heappush(heap, entry)
                node, tail = -1, (word, pieces, tail)
            parts: list[list] = [[] for _ in words]
            while tail:
                word, reversed_pieces, tail = tail
                parts[word].append(reversed_pieces[::-1])
            yield loss, list(map(np.concatenate, parts))

    def _edges(
        self, vocabulary: Vocabulary, data: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, ...]:
        """Return source, target, piece and layer of the edges ending in a window, sorted by target."""
        first = max(0, low - int(self._lengths.max()) - _MAX_CHAR_BYTES)
        stop = min(high + _MAX_CHAR_BYTES, len(data))
        left, right = np.searchsorted(self._bounds, [first + 1, stop])
        word_bounds = self._bounds[left - 1 : right + 1]
        positions = np.arange(first, stop)
        clipped_bounds = np.clip(word_bounds, first, stop)
        depth = positions - np.repeat(word_bounds[:-1], np.diff(clipped_bounds))
        matches = vocabulary.matches(
            data[first:stop],
            np.repeat(clipped_bounds[1:], np.diff(clipped_bounds)) - positions,
        )
        start, length, piece = map(np.concatenate, zip(*matches, strict=True))
        end = start + length - 1
        order = np.argsort(end, kind="stable")
        order = order[
            slice(*np.searchsorted(end, [low - first, high - first], sorter=order))
        ]
        source = np.where(depth == 0, -1, positions - 1)[start[order]]
        end = end[order]
        return (
            source,
            first + end,
            piece[order],
            np.minimum(depth, _LAYERS).astype(np.uint8)[end],
        )

    def _advance(
        self,
        source: np.ndarray,
        target: np.ndarray,
        edge_scores: np.ndarray,
        layer: np.ndarray,
    ) -> None:
        """Relax the edges, setting each target's forward score to that of its best incoming path."""
        by_layer = np.argsort(layer, kind="stable")
        layer_bounds = lengths_to_offsets(np.bincount(layer)[:_LAYERS])
        for low, high in pairwise(layer_bounds.tolist()):
            edges = by_layer[low:high]
            np.maximum.at(
                self._forward,
                target[edges],
                self._forward[source[edges]] + edge_scores[edges],
            )
        forward = memoryview(self._forward)
        remaining_edges = by_layer[layer_bounds[-1] :]
        columns = (
            memoryview(column[remaining_edges])
            for column in (source, target, edge_scores)
        )
        for src, dst, edge_score in zip(*columns, strict=True):
            if (score := forward[src] + edge_score) > forward[dst]:
                forward[dst] = score

    def _choose(
        self, source: np.ndarray, target: np.ndarray, piece: np.ndarray
    ) -> None:
        """Record each target's best edge (the last with zero slack) and the others' minimum slack."""
        slack = self._forward[target] - self._forward[source] - self._scores[piece]
        tight_edges = np.flatnonzero(slack == 0)
        best = tight_edges[np.diff(target[tight_edges], append=-1) != 0]
        self._best_piece[target[best]], self._best_source[target[best]] = (
            piece[best],
            source[best],
        )
        slack[best] = NO_ALTERNATIVE
        np.minimum.at(self._least_slack, target, slack)

    def _walk(self, node: int) -> np.ndarray:
        """Backtrack from ``node`` to the start of its word and return the nodes on the best path."""
        nodes = array("q")
        backpointers = memoryview(self._best_source)
        while node >= 0:
            nodes.append(node)
            node = backpointers[node]
        return np.frombuffer(nodes, np.int64)

    def _detours(self, node: int, word: int) -> Iterator[tuple[int, int, int]]:
        """Yield (slack, source, piece) for every edge into ``node`` of ``word`` except the best."""
        forward = self._forward.item
        best_piece = self._best_piece.item(node)
        for piece in self._pieces[
            self._edges_into[node] : self._edges_into[node + 1]
        ].tolist():
            if piece != best_piece:
                prev_node = node - self._lengths.item(piece)
                source = prev_node if prev_node >= self._bounds.item(word) else -1
                yield forward(node) - forward(source) - self._scores.item(
                    piece
                ), source, piece
