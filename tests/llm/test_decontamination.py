import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import passages, probes
from tallybook.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tallybook.llm.probes import MatchCriteria, common_subsequence_length
from tallybook.llm.randomized_svd import SparseRows, compute_right_singular_vectors
from tallybook.workspace import materialize
from tests.builders import make_df, collect_task_metrics
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    column,
    documents,
    prose,
    with_conflicting_columns,
)

CLEAN_TEXTS = [prose(seed, 200) for seed in range(1000, 1200)]


def items(spark, texts):
    return make_df(spark, "item_id bigint, text string", enumerate(texts))


def embed_in_prose(passage, seed):
    return f"{prose(2000 + seed, seed % 61)} {passage} {prose(3000 + seed, seed % 47)}"


def replace_words(text, should_replace):
    return " ".join(
        "otherwise" if should_replace(i) else word
        for i, word in enumerate(text.split())
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_char == right_char
                else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_distributed_svd_matches_numpy(spark):
    rng = np.random.default_rng(0)
    col_indices = np.array([rng.choice(40, 5, replace=False) for _ in range(300)])
    weights = np.append(0, 0.8 ** np.arange(39))

    def to_sparse_rows(texts):
        return SparseRows(
            np.array([text.split() for text in texts], int),
            np.ones(len(texts)),
            weights,
        )

    texts = [" ".join(map(str, row)) for row in col_indices]
    corpora = [
        (documents(spark, subset), to_sparse_rows) for subset in (texts[:1], texts[1:])
    ]
    singular_values, singular_vectors = compute_right_singular_vectors(
        corpora, 40, 4, passes=3
    )
    dense = np.zeros((300, 40))
    np.put_along_axis(dense, col_indices, weights[col_indices], axis=1)
    expected = np.linalg.svd(dense)
    assert singular_values == pytest.approx(expected.S[:4], rel=1e-3)
    assert np.abs(expected.Vh[:4] @ singular_vectors) == pytest.approx(
        np.eye(4), abs=0.01
    )


@pytest.mark.parametrize(
    "criteria", [MatchCriteria(), MatchCriteria(block_bytes=30_000)]
)
def test_flags_copies_and_paraphrases_but_not_reversed_words(spark, criteria):
    rng = random.Random(0)
    benchmark_texts = [prose(seed, rng.choice([12, 20, 35, 60])) for seed in range(200)]
    perturbations = [
        lambda text: text,
        lambda text: text.upper().replace(" ", ",\n").replace(".", " — "),
        lambda text: replace_words(text, lambda i: i % 5 == 2),
        lambda text: re.sub(r"((?:\S+ ){4})", r"\1indeed ", text),
    ]
    contaminated_texts = [
        embed_in_prose(perturbations[seed % 4](text), seed)
        for seed, text in enumerate(benchmark_texts)
    ]
    reversed_texts = [
        embed_in_prose(" ".join(reversed(text.split())), 1)
        for text in benchmark_texts
        if len(text.split()) > 30
    ]
    flags_df = flag_contamination(
        documents(spark, [*contaminated_texts, *reversed_texts, *CLEAN_TEXTS]),
        items(spark, benchmark_texts),
        criteria,
    )
    matched_ids = column(flags_df, "item_ids")
    assert matched_ids[: len(contaminated_texts)] == [
        [item_id] for item_id in range(len(contaminated_texts))
    ]
    assert not any(matched_ids[len(contaminated_texts) :])


def test_loose_paraphrase_matches_only_with_nearby_answer(spark):
    question = prose(1, 40)
    paraphrase = replace_words(question, lambda i: i % 2)
    benchmark_df = make_df(
        spark,
        "item_id bigint, text string, answer string",
        [(5, question, "Forty-two apples")],
    )
    docs_df = documents(
        spark,
        [
            f"{paraphrase} So: forty two APPLES.",
            f"{paraphrase} So: nine pears.",
            "Forty-two apples",
            *CLEAN_TEXTS,
        ],
    )
    matches_df = find_benchmark_matches(docs_df, benchmark_df)
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "lcs_share", "answer_found"),
        [(0, 5, 0.5, True)],
    )


def test_tie_break_prefers_match_with_answer(spark):
    question = prose(1, 30)
    benchmark_df = make_df(
        spark,
        "item_id bigint, text string, answer string",
        [(5, question, "Forty-two")],
    )
    occurrences = [
        f"{question} {CLEAN_TEXTS[0]}",
        f"{question} Forty-two {CLEAN_TEXTS[1]}",
    ]
    docs_df = documents(
        spark,
        [
            " ".join(occurrences),
            " ".join(reversed(occurrences)),
            occurrences[0],
            *CLEAN_TEXTS,
        ],
    )
    assert column(find_benchmark_matches(docs_df, benchmark_df), "answer_found") == [
        True,
        True,
        False,
    ]


def test_recall_against_all_pairs_verification_with_and_without_index(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (seed, prose(seed, rng.choice([10, 20, 35, 60])), f"answer {seed}")
        for seed in range(150)
    ]
    replace_predicates = [
        lambda i: i % 2,
        lambda _: rng.random() < 0.5,
        lambda _: rng.random() < 0.35,
    ]
    contaminated_texts = [
        embed_in_prose(
            f"{replace_words(text, replace_predicates[n % 3])} {answer * (n % 3 < 2)}",
            n,
        )
        for n, text, answer in rows
    ]
    docs_df = documents(spark, contaminated_texts)
    benchmark_df = make_df(spark, "item_id bigint, text string, answer string", rows)

    def collect_matches(**criteria):
        return set(
            find_benchmark_matches(docs_df, benchmark_df, MatchCriteria(**criteria))
            .select("doc_id", "item_id")
            .collect()
        )

    baseline_matches = collect_matches(min_cosine_share=-math.inf, min_term_share=0)
    assert len(baseline_matches) > 100 and len(
        collect_matches() & baseline_matches
    ) >= 0.97 * len(baseline_matches)

    # Shrink the latent space and column count to simulate the collisions of a much larger benchmark.
    monkeypatch.setattr(passages, "MAX_COLUMNS", 256)
    indexed_matches = collect_matches(rank=16)
    assert len(indexed_matches & baseline_matches) >= 0.9 * len(baseline_matches)
    monkeypatch.setattr(probes, "PROBES_PER_DIMENSION", math.inf)
    assert collect_matches(rank=16) == indexed_matches


def test_large_benchmark_adds_no_extra_corpus_scans(spark, tmp_path_factory):
    texts = [prose(seed, 150) for seed in range(5000, 7000)]
    docs_df = materialize(documents(spark, [texts[7], *CLEAN_TEXTS]).coalesce(1))
    for num_items in (20, len(texts)):
        benchmark_df, matched_ids = items(spark, texts[:num_items]), []
        log_dir = tmp_path_factory.mktemp("log")
        task_metrics = collect_task_metrics(
            spark,
            log_dir,
            lambda: matched_ids.extend(
                column(find_benchmark_matches(docs_df, benchmark_df), "item_id")
            ),
        )
        assert matched_ids == [7]
        assert (
            sum(
                metrics["Input Metrics"]["Records Read"] == len(CLEAN_TEXTS) + 1
                for metrics in task_metrics
            )
            == 3
        )


def test_flags_excerpt_of_long_item_and_high_frequency_item(spark):
    long_item = prose(1, 900)
    frequent_item = prose(2, 16)
    excerpt = " ".join(long_item.split()[400:470])
    docs_df = documents(
        spark,
        [
            embed_in_prose(excerpt, 30),
            *(embed_in_prose(frequent_item, n) for n in range(100)),
            *CLEAN_TEXTS,
        ],
    )
    matched_ids = column(
        flag_contamination(docs_df, items(spark, [long_item, frequent_item])),
        "item_ids",
    )
    assert matched_ids == [[0]] + [[1]] * 100 + [[]] * len(CLEAN_TEXTS)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item, null_id_item = prose(11, 30), prose(12, 30)
    benchmark_rows = [
        (1, item),
        (1, item),
        (None, null_id_item),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    wordless_rows = [
        row for row in enumerate(EDGE_CASE_TEXTS) if not re.search(r"\w", row[1] or "")
    ]
    clean_rows = [
        *wordless_rows,
        (None, CLEAN_TEXTS[0]),
        (20, CLEAN_TEXTS[1]),
        (20, CLEAN_TEXTS[1]),
    ]
    contaminated_rows = [
        (None, item),
        (20, item),
        (21, null_id_item),
        (22, f"{VERY_LONG_TEXT} {item}"),
    ]
    contaminated_rows += set(enumerate(EDGE_CASE_TEXTS)) - set(wordless_rows)
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", clean_rows + contaminated_rows),
        "text_hash",
        "item_id",
        "row",
    )
    decontaminated_df = drop_contaminated(
        docs_df, make_df(spark, "item_id bigint, text string", benchmark_rows)
    )
    assert_same_rows(
        decontaminated_df, [(*row, "mine", "mine", "mine") for row in clean_rows]
    )


def test_empty_benchmark_flags_nothing(spark):
    assert_same_rows(
        flag_contamination(documents(spark, ["a b"]), items(spark, [])),
        [(0, False, [], 0.0)],
    )
