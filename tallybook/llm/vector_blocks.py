"""Executor-side search over a single shard of the block index."""

import numpy as np
import pyarrow as pa

# Sentinel values for a missing score and for scores below or above the bigint range.
NO_SCORE = 1 - 2**63
TOO_LOW = 2 - 2**63
TOO_HIGH = 2**63 - 1
HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))

# Doubles add integers exactly up to this limit. Above it, the relative error is well within the tolerance.
_MAX_EXACT_FLOAT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


class ScoreBounds:
    """Upper bounds on each query's score in each block or shard, computed from their ``maxima`` and ``minima``."""

    def __init__(self, extrema: pa.Table):
        maxima, minima = (
            as_matrix(extrema[name].combine_chunks()).T for name in ("maxima", "minima")
        )
        self._maxima = maxima + _ROUNDING_TOLERANCE * np.abs(maxima)
        self._minima = minima - _ROUNDING_TOLERANCE * np.abs(minima)
        self.width = len(maxima)

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        """Compute the upper bounds, using each dimension's maximum for positive weights and minimum for negative ones."""
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = (
                np.maximum(queries, 0) @ self._maxima
                + np.minimum(queries, 0) @ self._minima
            )
        return np.where(np.isfinite(bounds), np.maximum(bounds, NO_SCORE), np.inf)

    def midpoints(self, queries: np.ndarray) -> np.ndarray:
        """Estimate typical scores from the range midpoints. The upper bound would favour the widest ranges."""
        with np.errstate(over="ignore", invalid="ignore"):
            return queries @ (self._maxima + self._minima) / 2


class Shard:
    """One index shard as NumPy arrays. ``blocks_scored`` counts the (query, block) pairs that were not pruned."""

    def __init__(self, blocks: pa.Table):
        ids, forward = (blocks[name].combine_chunks() for name in ("ids", "forward"))
        self._ids = as_matrix(ids)
        self._is_filled = (
            np.arange(self._ids.shape[1]) < ids.value_lengths().to_numpy()[:, None]
        )
        self._bounds = ScoreBounds(blocks)
        self.width = self._bounds.width
        self._forward = np.zeros((*self._ids.shape, self.width))
        self._forward[self._is_filled] = as_matrix(forward.flatten())
        self._largest = np.abs(self._forward).max(axis=(1, 2), initial=1)
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> pa.Table:
        """Return each query's top ``k`` hits at or above its minimum score.

        The search is vectorized across queries, with each scanning blocks in descending order of its own bounds.
        """
        bounds = self._bounds(queries)
        top_scores = np.full((len(queries), k), NO_SCORE)
        top_ids = np.zeros((len(queries), k), np.int64)
        thresholds = np.maximum(top_scores[:, -1], min_scores)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the threshold must still be scored: it may contain a tie with a smaller id.
            active = active[bounds[active, next_blocks[active]] >= thresholds[active]]
            if not len(active):
                break
            block_indices = next_blocks[active]
            self.blocks_scored += len(block_indices)
            block_scores = self._scores(block_indices, queries[active])
            block_scores[
                ~self._is_filled[block_indices]
                | (self._ids[block_indices] == query_ids[active, None])
            ] = NO_SCORE

            meets_threshold = block_scores.max(axis=1) >= thresholds[active]
            rows = active[meets_threshold]
            merged_scores = np.hstack([top_scores[rows], block_scores[meets_threshold]])
            merged_ids = np.hstack(
                [top_ids[rows], self._ids[block_indices[meets_threshold]]]
            )
            top_indices = np.lexsort((merged_ids, -merged_scores), axis=1)[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(merged, top_indices, 1)
                for merged in (merged_scores, merged_ids)
            )
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])
        rows, cols = np.nonzero(
            (top_scores != NO_SCORE) & (top_scores >= thresholds[:, None])
        )
        return pa.table(
            [query_ids[rows], top_ids[rows, cols], top_scores[rows, cols]],
            schema=HITS_SCHEMA,
        )

    def _scores(self, block_indices: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with its block, using Python ints where doubles could lose precision."""
        may_lose_precision = (
            np.abs(queries).sum(axis=1)
            > _MAX_EXACT_FLOAT / self._largest[block_indices]
        )
        scores = np.einsum(
            "qvt,qt->qv",
            self._forward[block_indices],
            queries * ~may_lose_precision[:, None],
        ).astype(np.int64)
        if may_lose_precision.any():
            to_int = np.frompyfunc(int, 1, 1)
            exact_scores = (
                to_int(self._forward[block_indices[may_lose_precision]])
                * to_int(queries[may_lose_precision, None])
            ).sum(axis=2)
            scores[may_lose_precision] = exact_scores.clip(TOO_LOW, TOO_HIGH)
        return scores


def as_matrix(list_array: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert a list array to a zero-padded matrix. If ``width`` is given, rows are truncated or padded to it."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
