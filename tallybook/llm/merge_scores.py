"""Compute piece scores that make the best path through a lattice follow the merge order of a BPE vocabulary.

BPE prefers an early merge over any number of later ones. Each merge therefore gets a weight that decays steeply with
its rank, and a piece's score is the sum of the weights of the merges that build it. The best path deviates from BPE
only where two merges of nearly equal rank compete. The next-best paths undo the latest merges first.
"""

import math
from itertools import pairwise

# Roughly the steepest decay at which the last merges of a large vocabulary still get distinct weights.
WEIGHT_STEEPNESS = 2.5
# Weights are quantized to multiples of this value, so that sums within a word are exact and equivalent paths tie.
_SCORE_RESOLUTION = 2.0**-46


def compute_merge_scores(priorities: dict[str, float]) -> list[float]:
    """Return the score of each piece, given its merge priority. The first merge has weight 1 and characters score 0.

    A piece that is unreachable by merges was added manually. Its score is its length, which is higher than that of
    any other segmentation of it.
    """
    merge_paths = {piece: _find_merge_path(piece, priorities) for piece in priorities}
    ranked_pieces = sorted(
        filter(merge_paths.get, priorities), key=priorities.get, reverse=True
    )
    weights = {
        piece: math.ceil(rank**-WEIGHT_STEEPNESS / _SCORE_RESOLUTION)
        * _SCORE_RESOLUTION
        for rank, piece in enumerate(ranked_pieces, 1)
    }
    return [
        len(piece) if merge_path is None else sum(map(weights.get, merge_path))
        for piece, merge_path in merge_paths.items()
    ]


def _find_merge_path(piece: str, priorities: dict[str, float]) -> list[str] | None:
    """Return the result of each merge that builds ``piece`` from its characters, or None if it is unreachable."""
    symbols, merge_path = list(piece), []
    while len(symbols) > 1:
        pairs = list(map("".join, pairwise(symbols)))
        best_pair = max(pairs, key=lambda pair: priorities.get(pair, -math.inf))
        if best_pair not in priorities:
            return None
        index = pairs.index(best_pair)
        symbols[index : index + 2] = [best_pair]
        merge_path.append(best_pair)
    return merge_path
