import random

import numpy as np
import pytest
from tallybook.llm.periodic_runs import collapse_runs, collapse_token_runs, find_runs
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    column,
    documents,
    with_conflicting_columns,
)


def split_words(text):
    return (text or "").encode().split()


def brute_force_runs(text, min_words=24, min_repeats=3):
    """Find periodic runs by trying every period in ascending order."""
    word_ids = np.unique(np.array(split_words(text), object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(word_ids) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(word_ids) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    runs = [
        {"start": start, "length": length, "period": period}
        for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run["start"], run["period"]))


def assert_matches_brute_force(collapsed_df, texts, **limits):
    rows = collapsed_df.toArrow().sort_by("doc_id").to_pylist()
    for row, text in zip(rows, texts, strict=True):
        expected_runs = brute_force_runs(text, **limits)
        dropped_positions = {
            run["start"] + offset
            for run in expected_runs
            for offset in range(run["period"], run["length"])
        }
        assert row["runs"] == expected_runs
        assert split_words(row["text"]) == [
            word
            for i, word in enumerate(split_words(text))
            if i not in dropped_positions
        ]


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 5)[: int(len(pattern) * rng.uniform(1, 5))] + rng.choices(
        "abcd", k=rng.randint(0, 2)
    )


@pytest.mark.parametrize(
    "limits", [{}, {"min_words": 3}, {"min_words": 50, "min_repeats": 4}]
)
def test_overlapping_and_nested_runs_match_brute_force(spark, limits):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 4000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    sequences = [
        fibonacci[-1],
        thue_morse * 3,
        *(make_nested_repeats(random.Random(seed), seed % 5) for seed in range(300)),
    ]
    texts = list(map(" ".join, sequences))
    assert_matches_brute_force(
        collapse_runs(documents(spark, texts), **limits), texts, **limits
    )


def test_minimum_run_length_boundary_for_each_period(spark):
    def make_periodic_text(period, length):
        return " ".join(
            [
                *(f"lead{n}" for n in range(period % 7)),
                *(str(n % period) for n in range(length)),
            ]
        )

    cases = [(period, max(24, 3 * period)) for period in range(1, 400)]
    texts = [
        make_periodic_text(period, length - missing_words)
        for missing_words in (0, 1)
        for period, length in cases
    ]
    expected_runs = [
        [{"start": period % 7, "length": length, "period": period}]
        for period, length in cases
    ]
    assert column(find_runs(documents(spark, texts)), "runs") == expected_runs + [
        []
    ] * len(cases)


def test_collapse_preserves_surrounding_whitespace(spark):
    texts = [
        " Title\n\n" + "buy  now\t" * 12 + "\n\nEnd. \n",
        "a A " * 11 + "a a",
        "é\x1c\N{NO-BREAK SPACE}é\v" * 24,
    ]
    expected = [
        " Title\n\nbuy  now\t\n\nEnd. \n",
        texts[1],
        "é\x1c\N{NO-BREAK SPACE}é\v",
    ]
    assert column(collapse_runs(documents(spark, texts)), "text") == expected


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    half_run = "x " * 12
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, half_run),
        (20, half_run),
        (None, half_run),
        (21, VERY_LONG_TEXT + " " * 200_000),
    ]
    long_run_rows = [(22, " ".join([VERY_LONG_TEXT] * 3)), (None, "x " * 1_000_000)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", unchanged_rows + long_run_rows),
        "runs",
        "start",
    )
    expected_collapsed = [
        (22, VERY_LONG_TEXT, [(0, 960_000, 320_000)], "mine"),
        (None, "x ", [(0, 1_000_000, 1)], "mine"),
    ]
    actual = [
        (*row[:2], list(map(tuple, row.runs)), row.start)
        for row in collapse_runs(docs_df).collect()
    ]
    assert_same_rows(
        actual, [*((*row, [], "mine") for row in unchanged_rows), *expected_collapsed]
    )
    assert collapse_runs(docs_df.limit(0)).isEmpty()


def test_token_id_runs_match_brute_force(spark):
    token_id_by_word = {"a": 0, "b": -7, "c": None, "d": 2**31 - 1}
    token_arrays = [
        [
            token_id_by_word[word]
            for word in make_nested_repeats(random.Random(seed), seed % 5)
        ]
        for seed in range(200)
    ]
    collapsed_df = collapse_token_runs(
        make_df(spark, "doc_id bigint, ids array<int>", enumerate(token_arrays))
    )
    text_df = collapsed_df.selectExpr(
        "doc_id", "runs", "array_join(cast(ids AS array<string>), ' ', 'None') AS text"
    )
    assert_matches_brute_force(
        text_df, [" ".join(map(str, ids)) for ids in token_arrays]
    )


def test_handles_edge_case_duplicate_and_very_long_token_arrays(spark):
    unchanged_rows = [
        (1, None),
        (2, []),
        (3, ["x"] * 12),
        (3, ["x"] * 12),
        (None, [None]),
    ]
    rows = [*unchanged_rows, (4, list("你好世界" * 100_000)), (5, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, ids array<string>", rows), "runs", "text"
    )
    actual = [
        (*row[:2], list(map(tuple, row.runs)), row.text)
        for row in collapse_token_runs(docs_df).collect()
    ]
    expected = [(*row, [], "mine") for row in [*unchanged_rows, (5, None)]]
    assert_same_rows(
        actual, [*expected, (4, list("你好世界"), [(0, 400_000, 4)], "mine")]
    )
    assert collapse_token_runs(docs_df.limit(0)).isEmpty()


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError):
        find_runs(documents(spark, []), min_repeats=2)
