import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallybook.llm import sql
from tallybook.llm.fenwick import FenwickForest
from tallybook.llm.fill_in_middle import (
    BLOCK_BYTES,
    Sentinels,
    SplitUnit,
    fill_in_middle,
    restore_text,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_matches_sql,
    column,
    documents,
    with_conflicting_columns,
)

ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def split_with_regex(doc_id, text, unit_pattern="[A-Za-z]+|[^A-Za-z]"):
    text = text or ""
    units = re.findall(unit_pattern, text, re.DOTALL)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def make_edge_case_texts(count):
    """Generate texts with words longer than a block, characters that span block boundaries, and partial sentinels."""
    rng = random.Random(0)
    fragments = [
        "a",
        "Word",
        " ",
        "é",
        "世",
        "😀",
        "\n",
        "7",
        "<",
        "P>",
        "<M",
        "w" * BLOCK_BYTES,
        "z" * 3 * BLOCK_BYTES,
    ]
    return [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 5, 40, 150])))
        for _ in range(count)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=5),
    st.integers(0, 70),
)
def test_fenwick_forest_matches_naive_prefix_sums(trees, limit):
    counts = np.array([(count, 1) for tree in trees for count in tree], int).reshape(
        -1, 2
    )
    forest = FenwickForest(counts, np.array(list(map(len, trees))))
    prefix_lengths, prefix_sums = forest.descend(np.full(len(trees), limit))
    assert prefix_lengths.tolist() == [
        int((np.cumsum(tree) <= limit).sum()) for tree in trees
    ]
    assert prefix_sums.tolist() == [
        [sum(tree[:length]), length] for tree, length in zip(trees, prefix_lengths)
    ]
    assert forest.totals().tolist() == [[sum(tree), len(tree)] for tree in trees]


@pytest.mark.parametrize(
    ("unit", "pattern"),
    [
        (SplitUnit.WORD, "[A-Za-z]+|[^A-Za-z]"),
        (SplitUnit.CODE_POINT, "."),
        (SplitUnit.LINE, "[^\n]*\n|[^\n]+"),
    ],
)
def test_splits_match_regex_reference(spark, unit, pattern):
    texts = make_edge_case_texts(1500)
    result_df = fill_in_middle(documents(spark, texts), unit=unit).select(
        "doc_id", *ADDED_COLUMNS
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *split_with_regex(doc_id, text, pattern))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "😀")]
)
def test_output_round_trips_to_original_text(spark, sentinels):
    texts = [*make_edge_case_texts(1000), VERY_LONG_TEXT]
    result_df = fill_in_middle(
        documents(spark, texts), 100, 50, seed=7, sentinels=sentinels
    ).drop("text")
    assert set(column(result_df, "form")) == {"plain", "psm", "spm"}
    assert (
        column(
            result_df.withColumn(
                "text", restore_text(col("output"), col("form"), sentinels)
            ),
            "text",
        )
        == texts
    )


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (None, "no id"),
        *[(-5, "a b c")] * 2,
        (30, VERY_LONG_TEXT),
        (31, "a" * 10**6),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "output",
        "form",
        "n_units",
        "one",
        "first",
    )
    result_df = fill_in_middle(docs_df).select(
        "doc_id", "text", "one", "first", *ADDED_COLUMNS
    )
    assert_same_rows(
        result_df, [(*row, "mine", "mine", *split_with_regex(*row)) for row in rows]
    )
    assert fill_in_middle(docs_df.limit(0)).isEmpty()
    assert column(fill_in_middle(documents(spark, [None, ""])), "output") == ["", ""]


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)
