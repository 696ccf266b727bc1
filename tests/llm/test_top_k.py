import numpy as np
import pytest

from tallybook.llm import sql, top_k
from tallybook.llm.top_k import build_block_index, top_k_search
from tallybook.llm.vector_blocks import Shard
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidates = sorted(
            (-int(vectors[query_id] @ vector), vec_id)
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("reach", [1, 10**9])
def test_handles_ties_and_large_scores_across_batches(spark, reach, monkeypatch):
    monkeypatch.setattr(top_k, "PAGE_SHARDS", 8)
    vectors = np.random.default_rng(1).integers(-reach, reach + 1, (300, 4))
    vectors[100:200] = vectors[0]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, enumerate(vectors.tolist())),
        "score",
        "rank",
        "shard",
        "batch",
    )
    result_df = top_k_search(
        build_block_index(vectors_df, 3, 40),
        vectors_df.filter("vec_id % 9 = 0"),
        7,
        batch_queries=10,
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(0, 300, 9), 7))


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-500, 500, (40, 16)), 48, axis=0) + rng.integers(
        -20, 20, (40 * 48, 16)
    )
    index_table = build_block_index(
        make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    ).toArrow()
    shard = Shard(index_table)
    query_ids = np.arange(0, len(vectors), 100)
    actual = shard.search(query_ids, vectors[query_ids], 10).to_pylist()
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors, query_ids.tolist(), 10
        )
    ]
    assert [tuple(row.values()) for row in actual] == expected
    assert shard.blocks_scored < len(query_ids) * len(index_table) / 10


def test_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.integers(-500, 500, (60, 15)), 50, axis=0) + rng.integers(
        -20, 20, (60 * 50, 15)
    )
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index_df = build_block_index(vectors_df, shard_values=32 * 16)
    original_visit = top_k._visit
    visited_shards = []

    def spy_visit(blocks, routes, *args):
        visited_shards.extend(
            shard for route in routes.collect() for shard in route.shards
        )
        return original_visit(blocks, routes, *args)

    monkeypatch.setattr(top_k, "_visit", spy_visit)
    query_ids = range(0, len(vectors), 70)
    assert_same_rows(
        top_k_search(index_df, vectors_df.filter("vec_id % 70 = 0")),
        brute_force_top_k(vectors, query_ids, 10),
    )
    assert (
        len(query_ids)
        < len(visited_shards)
        < len(query_ids) * index_df.select("shard").distinct().count() / 10
    )
