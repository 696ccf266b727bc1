"""Lattices of all segmentations of a text into vocabulary pieces, with Viterbi and n-best path search."""

from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd

from tallybook.llm.words import code_points, lengths_to_offsets

# Penalty that SentencePiece subtracts from the lowest piece score for an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21
_END_SENTINEL = (1 << _CODE_POINT_BITS) - 1
_PAIR_BITS = 20


class PieceTrie:
    """A trie of vocabulary pieces that supports vectorized matching at many positions.

    Ties between paths are broken in favor of the longer last piece, or the shorter one if ``leans_left`` is set.
    """

    def __init__(
        self, ids: dict[str, int], scores: np.ndarray, leans_left: bool = False
    ):
        self.scores, self.leans_left = scores, leans_left
        self.unknown_score = scores[list(ids.values())].min() - UNKNOWN_PENALTY
        transitions: dict[int, int] = {}
        final_states = []
        for piece in ids:
            state = -1
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions)
                )
            final_states.append(state)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions), -1)
        self._piece_at[final_states] = list(ids.values())

        bigrams = code_points(
            "".join({a + b for piece in ids for a, b in pairwise(piece)})
        )
        self._is_spanned = np.zeros(1 << _PAIR_BITS, bool)
        self._is_spanned[_hash_pairs(bigrams[::2], bigrams[1::2])] = True

    def may_span(self, chars: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters may occur within a piece. False positives are possible."""
        return self._is_spanned.take(_hash_pairs(chars[:-1], chars[1:]))

    def matches(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of matching pieces, one batch per piece length, starting at length 1."""
        positions = np.arange(len(chars))
        states = np.full(len(chars), -1)
        for depth in count():
            states = self._steps.get_indexer(
                states << _CODE_POINT_BITS | chars[depth:][positions]
            )
            active = np.flatnonzero(states >= 0)
            positions = positions[active]
            states = states[active]
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            yield positions[matched], pieces[matched]
            if not len(positions):
                return


class Lattice:
    """The piece lattices for a batch of text segments, with their forward Viterbi scores.

    Nodes are character boundaries and edges are pieces. An out-of-vocabulary character also gets an edge,
    whose id is the vocabulary size plus the character's index in ``unknown``.
    """

    def __init__(self, trie: PieceTrie, chars: np.ndarray, offsets: np.ndarray):
        chars = np.insert(chars, offsets[1:], _END_SENTINEL)
        self._firsts = offsets[:-1] + np.arange(len(offsets) - 1)
        self._lasts = self._firsts + np.diff(offsets)

        edge_groups = [
            (starts, starts + size, pieces)
            for size, (starts, pieces) in enumerate(trie.matches(chars), 1)
        ]
        is_unknown = chars != _END_SENTINEL
        is_unknown[edge_groups[0][0]] = False
        unknown_positions = np.flatnonzero(is_unknown)
        self.unknown, unknown_indices = np.unique(
            chars[unknown_positions], return_inverse=True
        )
        edge_groups.append(
            (
                unknown_positions,
                unknown_positions + 1,
                len(trie.scores) + unknown_indices,
            )
        )
        starts, ends, pieces = map(
            np.concatenate,
            zip(*(reversed(edge_groups) if trie.leans_left else edge_groups)),
        )

        by_end = np.argsort(ends, kind="stable")
        self._starts = starts[by_end]
        self._ends = ends[by_end]
        self._pieces = pieces[by_end]
        self._incoming = lengths_to_offsets(
            np.bincount(self._ends, minlength=len(chars))
        )
        scores = np.append(trie.scores, trie.unknown_score).take(
            self._pieces, mode="clip"
        )
        self._forward = self._viterbi(scores, len(chars))
        # Score gap between the best path to an edge's end node and the best path that reaches it via that edge.
        self._losses = self._forward[self._ends] - (
            self._forward[self._starts] + scores
        )

    def _viterbi(self, scores: np.ndarray, node_count: int) -> np.ndarray:
        """Compute each node's best score from the start of its segment, vectorized across all segments."""
        depths = (
            np.arange(node_count)
            - np.repeat(self._firsts, self._lasts - self._firsts + 1)
        )[self._ends]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        forward = np.full(node_count, -np.inf)
        forward[self._firsts] = 0
        for start, stop in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            edges = order[start:stop]
            np.maximum.at(
                forward, self._ends[edges], forward[self._starts[edges]] + scores[edges]
            )
        return forward

    @cached_property
    def _best_edges(self) -> np.ndarray:
        """The edges on each segment's best path, in text order."""
        optimal_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.full(len(self._forward), -1)
        np.maximum.at(backpointers, self._ends[optimal_edges], optimal_edges)
        on_path = np.zeros(len(self._ends), bool)
        edges = backpointers[self._lasts]
        while len(edges):
            on_path[edges] = True
            edges = backpointers[self._starts[edges]]
            edges = edges[edges >= 0]
        return np.flatnonzero(on_path)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids of all best paths, each segment's offset into them, and each segment's score."""
        offsets = np.append(
            0, np.searchsorted(self._ends[self._best_edges], self._lasts, side="right")
        )
        return self._pieces[self._best_edges], offsets, self._forward[self._lasts]

    def margins(self) -> np.ndarray:
        """Return the score gap between each segment's two best paths, or infinity if it has only one path."""
        on_path = np.zeros(len(self._forward), bool)
        on_path[self._ends[self._best_edges]] = True
        alternative_losses = np.where(on_path[self._ends], self._losses, np.inf)
        alternative_losses[self._best_edges] = np.inf
        return np.minimum.reduceat(alternative_losses, self._incoming[self._firsts])

    def search(
        self, segments: list[int], num_paths: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the n-best paths through a sequence of segments, best first, as (loss vs. best, pieces per segment).

        Runs A* backwards from the end of the last segment. A partial path is ranked by its own score plus the
        forward score of the node it has reached. This heuristic is exact, so every partial path can be completed at
        exactly that score and the agenda never needs more entries than the number of paths left to yield.
        """
        start_nodes = self._firsts[segments].tolist()
        end_nodes = self._lasts[segments].tolist()
        lifo_counter = count(0, -1)
        agenda = [(0.0, next(lifo_counter), len(segments) - 1, end_nodes[-1], None)]
        while agenda and num_paths:
            loss, _, segment_idx, node, path = agenda.pop(0)
            if node == start_nodes[segment_idx]:
                if segment_idx == 0:
                    num_paths -= 1
                    yield loss, _backtrack(path, len(segments))
                    continue
                segment_idx, node = segment_idx - 1, end_nodes[segment_idx - 1]
            for edge in range(self._incoming.item(node), self._incoming.item(node + 1)):
                extended_path = (segment_idx, self._pieces.item(edge), path)
                agenda.append(
                    (
                        loss + self._losses.item(edge),
                        next(lifo_counter),
                        segment_idx,
                        self._starts.item(edge),
                        extended_path,
                    )
                )
            agenda = sorted(agenda)[:num_paths]


def _backtrack(path: tuple | None, segment_count: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(segment_count)]
    while path:
        segment_idx, piece, path = path
        pieces[segment_idx].append(piece)
    return pieces


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(1021) + right) & np.uint32((1 << _PAIR_BITS) - 1)
