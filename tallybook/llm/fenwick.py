"""Batched Fenwick trees (binary indexed trees), built and searched with one vectorized NumPy step per level."""

import numpy as np

from tallybook.llm.words import lengths_to_offsets


class FenwickForest:
    """One tree per segment of ``counts``, with lengths given by ``sizes``. Node i (1-based) sums the ``i & -i`` rows ending at row i."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self._sizes = sizes
        self._before = lengths_to_offsets(sizes)[:-1] - 1
        self._strides = [
            1 << level for level in range(int(sizes.max(initial=0)).bit_length())
        ]
        self._sums = counts.astype(np.int64)
        nodes = np.arange(len(counts)) - np.repeat(self._before, sizes)
        for stride in self._strides:
            parents = np.flatnonzero(nodes % (2 * stride) == 0)
            self._sums[parents] += self._sums[parents - stride]

    def totals(self) -> np.ndarray:
        """Return the column totals of each tree."""
        totals = self._zeros()
        for stride in self._strides:
            trees = np.flatnonzero(self._sizes & stride)
            totals[trees] += self._sums[
                self._before[trees] + (self._sizes[trees] & -stride)
            ]
        return totals

    def descend(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Use binary lifting to find each tree's longest prefix whose first-column sum is within its limit. Return lengths and sums."""
        prefix_lengths = np.zeros_like(self._sizes)
        prefix_sums = self._zeros()
        for stride in reversed(self._strides):
            trees = np.flatnonzero(prefix_lengths + stride <= self._sizes)
            candidate_sums = (
                prefix_sums[trees]
                + self._sums[self._before[trees] + prefix_lengths[trees] + stride]
            )
            within_limit = candidate_sums[:, 0] <= limits[trees]
            prefix_lengths[trees[within_limit]] += stride
            prefix_sums[trees[within_limit]] = candidate_sums[within_limit]
        return prefix_lengths, prefix_sums

    def _zeros(self) -> np.ndarray:
        return np.zeros((len(self._sizes), self._sums.shape[1]), np.int64)
