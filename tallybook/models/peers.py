"""Find each ledger's nearest neighbors by the cosine similarity of their spending profiles.

The search is exact but avoids an all-pairs comparison. About sqrt(n) of the n ledgers are sampled as pivots, and
every ledger is assigned to the Voronoi cell of its nearest pivot. Each query ledger first probes its nearest cells
for an initial top k. It then probes only those remaining cells that could contain a closer neighbor than the
current k-th, pruning by each cell's angular radius and by its boundary with the query's own cell.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tallybook.models.profiles import build_spending_profiles
from tallybook.operators.rows import TILE_KEY, union_frames, assign_tiles
from tallybook.workspace import materialize, materialize_with_metrics, ship_package

# Every task holds all pivots in memory, so the cell count is capped and larger inputs get larger cells.
MAX_CELLS = 1 << 15
BLOCK_ROWS = 2048
_COSINE_BATCH_SIZE = 1 << 21
# Floating-point precision limit for angles near zero.
_ROUNDING_TOLERANCE = 1e-7

_PROFILE_COLUMNS = ["ledger_id", "codes", "weights"]
_PROBE_SCHEMA = "ledger_id bigint, codes array<bigint>, weights array<double>, cell bigint, angle double"


def similar_ledgers(postings: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` most similar other ledgers for each ledger with expenses, or all if there are fewer."""
    profiles, metrics = materialize_with_metrics(
        _normalized_profiles(postings), ledgers=F.count("*")
    )
    # Ledgers with identical profiles are interchangeable as peers, so only count + 1 per profile are needed.
    duplicate_rank = row_number().over(
        Window.partitionBy("codes", "weights").orderBy("ledger_id")
    )
    candidates = materialize(
        profiles.withColumn("twin_no", duplicate_rank).filter(
            col("twin_no") <= count + 1
        )
    )
    index = _CellIndex(
        candidates.filter("twin_no = 1"),
        min(math.isqrt(metrics["ledgers"]) + 1, MAX_CELLS),
    )
    members = index.file(candidates.select(*_PROFILE_COLUMNS))

    initial_peers = materialize(
        _top_k_peers(
            _search_cells(index.first_visits(profiles, count), members, count), count
        )
    )
    search_radii = initial_peers.groupBy("ledger_id").agg(
        acos(least(F.min("similarity"), lit(1.0))).alias("bar")
    )
    extra_peers = _search_cells(
        index.further_visits(profiles.join(search_radii, "ledger_id"), count),
        members,
        count,
    )
    return _top_k_peers(union_frames(initial_peers, extra_peers), count).select(
        "ledger_id", "place", "peer_id", "similarity"
    )


def _normalized_profiles(postings: DataFrame) -> DataFrame:
    l2_norm = expr(
        "sqrt(aggregate(amounts, 0D, (total, amount) -> total + pow(amount, 2)))"
    )
    return (
        build_spending_profiles(postings)
        .select("*", explode(array(l2_norm)).alias("length"))
        .selectExpr(
            "ledger_id",
            "transform(codes, code -> xxhash64(code)) AS codes",
            "transform(amounts, amount -> amount / length) AS weights",
        )
    )


class _CellIndex:
    """Index of at most ``cell_count`` pivots sampled from distinct profiles, with each cell's size and radius."""

    def __init__(self, profiles: DataFrame, cell_count: int):
        id_hash = xxhash64("ledger_id")
        pivots = (
            profiles.groupBy(pmod(id_hash, cell_count).alias("lot"))
            .agg(min_by(struct("codes", "weights"), id_hash).alias("drawn"))
            .select("lot", "drawn.*")
            .toArrow()
            .sort_by("lot")
        )
        self._codes = np.unique(pivots["codes"].combine_chunks().flatten())
        self._landmarks = _to_dense_matrix(pivots, self._codes)
        self._sizes, self._radii = np.zeros((2, len(pivots)))

    def file(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile to the cell of its nearest pivot, and record each cell's size and radius."""
        members = materialize(self._visits(profiles, _nearest_cell_mask))
        for cell, size, radius in (
            members.groupBy("cell").agg(F.count("*"), F.max("angle")).collect()
        ):
            self._sizes[cell], self._radii[cell] = size, radius
        return members

    def first_visits(self, queries: DataFrame, count: int) -> DataFrame:
        """Return probes for each query's nearest cells, as many as are needed to cover ``count`` other ledgers."""
        return self._visits(queries, partial(self._nearest_holding, count))

    def further_visits(self, queries: DataFrame, count: int) -> DataFrame:
        """Return probes for the remaining cells that may contain a ledger within each query's search radius ``bar``."""
        return self._visits(queries, partial(self._within_bar, count))

    def _nearest_holding(
        self, count: int, cosines: np.ndarray, _: pa.Table
    ) -> np.ndarray:
        order = np.argsort(-cosines.round(9), axis=1, kind="stable")
        mask = np.zeros(cosines.shape, bool)
        np.put_along_axis(
            mask,
            order,
            np.cumsum(self._sizes[order], axis=1) - self._sizes[order] <= count,
            axis=1,
        )
        return mask

    def _within_bar(
        self, count: int, cosines: np.ndarray, queries: pa.Table
    ) -> np.ndarray:
        radius_bound = _cosines_to_angles(cosines) - self._radii
        pivot_distances = np.sqrt(
            np.maximum(
                2 - 2 * self._landmarks[cosines.argmax(axis=1)] @ self._landmarks.T, 0
            )
        )
        hyperplane_bound = np.arcsin(
            np.minimum(
                (cosines.max(axis=1, keepdims=True) - cosines)
                / (pivot_distances + _ROUNDING_TOLERANCE),
                1,
            )
        )
        is_in_range = (
            np.maximum(radius_bound, hyperplane_bound)
            < queries["bar"].to_numpy()[:, None] + _ROUNDING_TOLERANCE
        )
        return is_in_range & ~self._nearest_holding(count, cosines, queries)

    def _visits(
        self,
        queries: DataFrame,
        select_cells: Callable[[np.ndarray, pa.Table], np.ndarray],
    ) -> DataFrame:
        """Return one probe row per query and cell, as chosen by ``select_cells`` from the query-to-pivot cosines."""

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in map(
                    pa.table,
                    pa.table(batch).to_batches(
                        _COSINE_BATCH_SIZE // len(self._landmarks)
                    ),
                ):
                    cosines = _to_dense_matrix(chunk, self._codes) @ self._landmarks.T
                    rows, cells = np.nonzero(select_cells(cosines, chunk))
                    probes = (
                        chunk.select(_PROFILE_COLUMNS)
                        .take(rows)
                        .append_column("cell", [cells])
                    )
                    yield from probes.append_column(
                        "angle", [_cosines_to_angles(cosines[rows, cells])]
                    ).to_batches()

        ship_package()
        return queries.mapInArrow(generate_probes, _PROBE_SCHEMA)


def _nearest_cell_mask(cosines: np.ndarray, _: pa.Table) -> np.ndarray:
    return cosines.argmax(axis=1)[:, None] == np.arange(cosines.shape[1])


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.minimum(cosines, 1))


def _to_dense_matrix(profiles: pa.Table, feature_codes: np.ndarray) -> np.ndarray:
    """Convert profiles to a dense matrix with one column per code in ``feature_codes``, which must be sorted."""
    codes, weights = (profiles[name].combine_chunks() for name in ("codes", "weights"))
    rows = np.repeat(np.arange(len(profiles)), codes.value_lengths())
    codes = codes.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    is_feature = np.isin(codes, feature_codes)
    vectors = np.zeros((len(profiles), len(feature_codes)))
    vectors[rows[is_feature], np.searchsorted(feature_codes, codes[is_feature])] = (
        weights[is_feature]
    )
    return vectors


def _top_k_peers(matches: DataFrame, count: int) -> DataFrame:
    similarity_window = Window.partitionBy("ledger_id").orderBy(
        desc("similarity"), "peer_id"
    )
    non_self_matches = matches.filter("peer_id != ledger_id")
    return non_self_matches.withColumn(
        "place", row_number().over(similarity_window)
    ).filter(col("place") <= count)


def _search_cells(visits: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Find the nearest cell members for each probe, keeping ``count + 1`` per tile to allow for a self-match."""
    rows = union_frames(
        visits.withColumn("is_member", lit(False)),
        members.withColumn("is_member", lit(True)),
    )
    return (
        assign_tiles(
            materialize(rows.drop("angle")),
            ["cell"],
            col("is_member"),
            "ledger_id",
            BLOCK_ROWS,
        )
        .groupBy("cell", *TILE_KEY)
        .applyInArrow(
            lambda tile: _search_tile(tile, count + 1),
            "ledger_id bigint, peer_id bigint, similarity double",
        )
    )


def _search_tile(tile: pa.Table, count: int) -> pa.Table:
    ids = tile["ledger_id"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    vectors = _to_dense_matrix(
        tile, np.unique(tile["codes"].combine_chunks().flatten())
    )
    similarities = vectors[~is_member] @ vectors[is_member].T
    k = min(count, similarities.shape[1])
    top_k_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    return pa.table(
        {
            "ledger_id": np.repeat(ids[~is_member], k),
            "peer_id": ids[is_member][top_k_indices].ravel(),
            "similarity": np.take_along_axis(
                similarities, top_k_indices, axis=1
            ).ravel(),
        }
    )
