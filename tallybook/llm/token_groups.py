"""Exact Jaccard set-similarity self-join using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Similar sets are
partitioned into small groups, and each group stores the union of its members' tokens. A query's overlap with
that union is an upper bound on its overlap with any member, so groups whose bound is too low are pruned.

The sparse matrix is stored as a DataFrame. Candidates are generated by prefix filtering: tokens are sorted by
ascending frequency, and two matching sets must share a prefix token. A query is therefore compared only with
groups that contain one of its rare tokens, and boilerplate repeated in a third of the corpus adds no candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    expr,
    flatten,
    floor,
    greatest,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.operators.rows import TILE_KEY, join_lookup, union_frames, assign_tiles
from tallybook.workspace import materialize, ship_package

GROUP_SETS = 32
GROUP_TOKENS = 1 << 16
QUERY_BATCH_SIZE = 64

_LINK_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "family_id": pa.int64(),
        "other_id": pa.int64(),
        "similarity": pa.float64(),
    }
)


class TokenGroupIndex:
    """Similarity index over ``sets`` (set_id, tokens). Ids must be unique, and token arrays distinct and non-empty.

    Two sets match if their Jaccard similarity is at least ``min_percent`` percent.
    """

    def __init__(self, sets: DataFrame, min_percent: int):
        self._percent = min_percent
        self._sets = materialize(self._partition(materialize(self._order_tokens(sets))))
        self._groups = materialize(_aggregate_groups(self._sets))

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as ``set_id``, a greater ``other_id`` and their ``similarity``."""
        prefixes = self._prefixes(self._sets, rank="set_id")
        matches = self._search(
            _find_candidates(prefixes, prefixes, ["token"], "group_id"),
            self._groups,
            by_clan=False,
        )
        return matches.where("set_id < other_id").drop("family_id")

    def spanning_links(self) -> DataFrame:
        """Return a sparse edge list (set_id, other_id) with the same connected components as ``pairs``.

        A cluster (``clan``) is connected through its pivot, so its members are not compared with each other and one
        edge into it is enough. Its other groups are searched only if the pivot's group has no match. The cost of
        a large cluster of near-duplicates is therefore linear in its size rather than quadratic.
        """
        prefixes = self._prefixes(self._sets, rank="clan")
        candidates = _find_candidates(prefixes, prefixes, ["token"], "family_id")
        first_pass_edges = materialize(
            self._search(candidates, self._groups.where("has_pivot"), by_clan=True)
        )

        non_pivot_groups = self._groups.where("NOT has_pivot")
        unmatched = materialize(
            _semi_join(
                candidates.join(first_pass_edges, candidates.columns, "anti"),
                non_pivot_groups,
                "family_id",
            )
        )
        query_prefixes = self._prefixes(
            self._sets.drop("family_id").join(unmatched, "set_id"), rank="clan"
        )
        index_prefixes = self._prefixes(
            _semi_join(self._sets, unmatched, "family_id"), rank="clan"
        )
        second_pass_edges = self._search(
            _find_candidates(
                query_prefixes, index_prefixes, ["token", "family_id"], "group_id"
            ),
            self._groups,
            by_clan=True,
        )
        intra_cluster_edges = self._sets.selectExpr("set_id", "clan.id AS other_id")
        return union_frames(
            intra_cluster_edges, first_pass_edges, second_pass_edges
        ).select("set_id", "other_id")

    def _prefix_length(self, shared_tokens: Column | str) -> Column:
        """Return how many leading shared tokens could be a set's first token in common with a match."""
        return (size(shared_tokens) - ceil(col("size") * self._percent / 100) + 1).cast(
            "int"
        )

    def _order_tokens(self, sets: DataFrame) -> DataFrame:
        """Return each set's original ``size``, its ``anchor`` and the tokens it shares with other sets, rarest first.

        The anchor is a min-hash of the tokens about as frequent as the last prefix token. This excludes both
        boilerplate and edits specific to one copy, so near-duplicates usually get the same anchor.
        """
        postings = sets.selectExpr(
            "set_id", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        typical_tokens = F.filter(
            "ranked", lambda entry: (entry["holders"] / col("usual")).between(0.5, 2)
        )
        return (
            join_lookup(postings, shared_tokens, ["token"], "inner")
            .groupBy("set_id", "size")
            .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
            .where(self._prefix_length("ranked") > 0)
            .withColumn(
                "usual", element_at("ranked", self._prefix_length("ranked"))["holders"]
            )
            .select(
                "set_id",
                "size",
                col("ranked.token").alias("tokens"),
                array_min(typical_tokens["token"]).alias("anchor"),
                (size(typical_tokens) / col("size")).alias("typicality"),
            )
        )

    def _partition(self, sets: DataFrame) -> DataFrame:
        """Assign each set a cluster (``clan``, a struct of weight and id), a ``group_id`` and a ``family_id``.

        Each anchor's pivot is its set with the highest ``typicality``. Sets that match the pivot form one cluster,
        and every other set is a singleton cluster. Skewed anchors are salted into groups of bounded size.
        The groups of a pivot's cluster share a ``family_id``; every other group gets its own.
        """
        pivots = sets.groupBy("anchor").agg(
            max_by(
                struct("set_id", "size", "tokens"), struct("typicality", "set_id")
            ).alias("pivot"),
            count("*").alias("crowd"),
            ceil(greatest(count("*") / GROUP_SETS, F.sum("size") / GROUP_TOKENS)).alias(
                "group_count"
            ),
        )
        overlap = size(array_intersect("tokens", "pivot.tokens")).cast("bigint")
        matches_pivot = _meets_jaccard_threshold(
            overlap, col("size") + col("pivot.size"), self._percent
        )
        return (
            join_lookup(sets, pivots, ["anchor"])
            .withColumn("follows", expr("set_id = pivot.set_id") | matches_pivot)
            .selectExpr(
                "set_id",
                "size",
                "tokens",
                "struct(if(follows, crowd, 0) AS weight, if(follows, pivot.set_id, set_id) AS id) AS clan",
                "xxhash64(anchor, follows, pmod(xxhash64(set_id), group_count)) AS group_id",
                "if(follows, anchor, group_id) AS family_id",
            )
        )

    def _prefixes(self, sets: DataFrame, rank: str) -> DataFrame:
        """Explode each set into one row per prefix token.

        If a token is the first in common with another set, their overlap is bounded by the number of tokens from
        that position on. ``reach`` is the maximum size the other set can then have and still match.
        """
        max_match_size = (100 + self._percent) * (
            col("n_shared") - col("place")
        ) / self._percent - col("size")
        return sets.select(
            "set_id",
            "size",
            "group_id",
            "family_id",
            col(rank).alias("rank"),
            size("tokens").cast("bigint").alias("n_shared"),
            posexplode(F.slice("tokens", 1, self._prefix_length("tokens"))).alias(
                "place", "token"
            ),
        ).withColumn("reach", floor(max_match_size))

    def _search(
        self, candidates: DataFrame, groups: DataFrame, by_clan: bool
    ) -> DataFrame:
        """Return the members, or their clusters, that each set matches in its candidate groups. Hot groups are replicated."""
        _, unit = candidates.columns
        queries = join_lookup(
            candidates, self._sets.select("set_id", "size", "tokens"), ["set_id"]
        )
        queries_and_groups = union_frames(queries, _semi_join(groups, candidates, unit))
        min_percent = self._percent
        ship_package()
        return (
            assign_tiles(
                queries_and_groups,
                [unit],
                col("set_id").isNull(),
                "set_id",
                QUERY_BATCH_SIZE,
            )
            .groupBy(unit, *TILE_KEY)
            .applyInArrow(
                lambda tile: _search_group(tile, min_percent, by_clan),
                from_arrow_schema(_LINK_SCHEMA),
            )
        )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _aggregate_groups(sets: DataFrame) -> DataFrame:
    return (
        sets.groupBy("family_id", "group_id")
        .agg(
            expr(
                "collect_list(struct(set_id, clan.id AS clan_id, size, tokens)) AS members"
            ),
            expr("bool_or(set_id = clan.id) AS has_pivot"),
        )
        .withColumn(
            "token_union", sort_array(array_distinct(flatten("members.tokens")))
        )
    )


def _find_candidates(
    query_prefixes: DataFrame,
    index_prefixes: DataFrame,
    join_keys: list[str],
    unit: str,
) -> DataFrame:
    """Use the token-group matrix to pair each query set with every group or family that may hold a higher-ranked match."""
    matrix = index_prefixes.groupBy(*join_keys, unit).agg(
        F.max("rank").alias("top_rank"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("top_reach"),
    )
    may_match = expr("rank < top_rank AND least_size <= reach AND size <= top_reach")
    candidates = join_lookup(
        query_prefixes.drop(unit), matrix, join_keys, "inner", may_match
    )
    return materialize(candidates.select("set_id", unit).distinct())


def _semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return join_lookup(left, right.select(key).distinct(), [key], "semi")


def _search_group(tile: pa.Table, min_percent: int, by_clan: bool) -> pa.Table:
    """Prune the tile's queries against its single group's token union, then compute exact overlaps for the rest."""
    (group,) = tile.filter(tile["set_id"].is_null()).to_struct_array()
    token_union = group["token_union"].values.to_numpy()
    member_ids, cluster_ids, sizes, tokens = group["members"].values.flatten()
    other_ids = (cluster_ids if by_clan else member_ids).to_numpy()
    sizes = sizes.to_numpy()
    incidence_matrix = np.zeros((len(token_union), len(member_ids)), bool)
    incidence_matrix[
        token_union.searchsorted(tokens.flatten()), tokens.value_parent_indices()
    ] = True

    edges = []
    for query in (
        tile.select(["set_id", "size", "tokens"]).drop_null().to_struct_array()
    ):
        query_tokens = query["tokens"].values.to_numpy()
        size_sums = sizes + query["size"].as_py()
        positions = token_union.searchsorted(query_tokens)
        positions = positions[token_union.take(positions, mode="clip") == query_tokens]
        if _meets_jaccard_threshold(len(positions), size_sums.min(), min_percent):
            overlaps = incidence_matrix[positions].sum(axis=0)
            is_match = _meets_jaccard_threshold(overlaps, size_sums, min_percent)
            matches = dict(
                zip(
                    other_ids[is_match].tolist(),
                    (overlaps / (size_sums - overlaps))[is_match].tolist(),
                )
            )
            edges += [
                (query["set_id"].as_py(), group["family_id"].as_py(), *match)
                for match in matches.items()
            ]
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(_LINK_SCHEMA)))
