import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import shingle_screen, sql, token_groups
from tallybook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallybook.llm.words import shingle_sets
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_matches_sql,
    column,
    documents,
    prose,
    with_conflicting_columns,
)


def shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1) if words else 0)
    )


def brute_force_jaccard_join(texts, width, threshold_percent):
    """Return all pairs that meet the threshold, and a (doc_id, n_shingles, set_id, component_id) row per document."""
    sets = [shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = list(range(len(sets)))
    for left_id, right_id, _ in edges:
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        roots = (
            [min_root if root == max_root else root for root in roots]
            if min_root != max_root
            else roots
        )
    return edges, [
        (
            doc_id,
            len(shingle_set),
            sets.index(shingle_set) if shingle_set else doc_id,
            roots[doc_id],
        )
        for doc_id, shingle_set in enumerate(sets)
    ]


def edited(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbÄä\0\x1c\xa0😀 \t\n\x0b\x0c\r", max_size=30), min_size=2, max_size=4
    ),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [set(hashes) for hashes in shingle_sets(texts, width)]
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize(
    ("width", "percent", "group_sets"), [(5, 75, 32), (5, 75, 1), (2, 40, 3)]
)
def test_pairs_and_components_match_brute_force_near_threshold(
    spark, monkeypatch, width, percent, group_sets
):
    monkeypatch.setattr(token_groups, "GROUP_SETS", group_sets)
    rng = random.Random(width)
    shared_prefix = prose(0, 40)
    texts = [prose(seed, rng.randint(6, 90)) for seed in range(1, 16)]
    texts += [
        f"{shared_prefix} {prose(seed, rng.randint(1, 25))}" for seed in range(20, 70)
    ]
    for _ in range(250):
        texts.append(edited(rng.choice(texts), rng, rng.randint(0, 3)))
    rng.shuffle(texts)
    edges, expected_rows = brute_force_jaccard_join(texts, width, percent)
    join_result = jaccard_join(documents(spark, texts), width, percent)
    assert_same_rows(
        join_result.components().select(
            "doc_id", "n_shingles", "set_id", "component_id"
        ),
        expected_rows,
    )
    assert_same_rows(
        join_result.pairs(),
        [
            edge
            for edge in edges
            if all(expected_rows[doc_id][2] == doc_id for doc_id in edge[:2])
        ],
    )


def test_near_duplicate_cluster_needs_linear_number_of_edges(spark):
    rng, original = random.Random(1), prose(1, 300)
    near_duplicates = [f"{edited(original, rng, 1)} copy{i}" for i in range(1500)]
    join_result = jaccard_join(documents(spark, [*near_duplicates, prose(2)]))
    assert join_result.groups.spanning_links().count() < 3 * len(near_duplicates)
    assert column(join_result.components(), "component_id") == [0] * len(
        near_duplicates
    ) + [len(near_duplicates)]


def test_hot_shingle_does_not_skew_buckets_and_is_counted_for_every_document(
    monkeypatch,
):
    monkeypatch.setattr(shingle_screen, "BUCKET_SHINGLES", 1)
    chunks = [np.append(np.full(400, 7), [8, 9]), np.array([8, 10]), np.array([8, 7])]
    packed_batches = [
        shingle_screen._pack_buckets(
            hashes.astype(np.uint64), np.arange(len(hashes)), 16
        )
        for hashes in chunks
    ]
    assert max(map(len, packed_batches[0]["owners"])) < 60
    doc_ids = []
    for bucket in range(16):
        bucket_batches = (
            batch.filter(batch["bucket"].to_numpy() == bucket)
            for batch in packed_batches
        )
        doc_ids += [
            row["doc_id"]
            for batch in shingle_screen._find_shared_shingle_owners(bucket_batches)
            for row in batch.to_pylist()
        ]
    assert sorted(doc_ids) == sorted([*range(401), 0, 0, 1])


def test_handles_edge_cases_very_long_texts_and_exact_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b c d e f g",
        "A\tb c d e f g h",
        "a b c d e f",
        "a b c d",
    ]
    texts += [VERY_LONG_TEXT, f"{VERY_LONG_TEXT} and a new end"]
    components_df = jaccard_join(
        with_conflicting_columns(documents(spark, texts), "set_id", "found", "digest")
    ).components()
    _, expected_rows = brute_force_jaccard_join(texts, 5, 75)
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "set_id", "component_id"),
        expected_rows,
    )
    assert [row[3] for row in expected_rows[16:21]] == [3, 17, 17, 19, 20]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = prose(1)
    rows = [
        (7, text, "a"),
        (7, text, "a"),
        (9, f"{text} more", "b"),
        (None, text, "c"),
        (3, None, None),
        (4, "", "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, row string", rows)
    )
    assert_same_rows(deduplicated_df, [(7, text, "a"), (3, None, None), (4, "", "d")])


def test_very_long_words_match_only_when_equal(spark):
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    )
    texts = [
        word,
        complement,
        "short" + " " * 500,
        "short",
        word.upper() + "\n\n",
        complement,
    ]
    assert column(
        jaccard_join(documents(spark, texts)).components(), "component_id"
    ) == [0, 1, 2, 2, 0, 1]
