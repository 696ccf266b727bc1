import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallybook.operators.running import (
    SLICE_ROWS_CONF,
    highest,
    previous_non_null,
    row_number,
    total,
    with_running_measures,
)
from tallybook.workspace import checkpoint_preserving_order
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = "grp string, major int, minor bigint, amount bigint, note string"


def make_random_rows() -> list[tuple]:
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None] * 3 + ['quoted "key"', "a", "b"]
    notes = [None] * 30 + ["x", "y"]
    return [
        (
            rng.choice(groups),
            rng.choice([None, 1, 2]),
            minor,
            rng.randint(-5, 5),
            rng.choice(notes),
        )
        for minor in rng.sample(range(-(2**61), 2**61), 400)
    ]


def compute_expected_sequentially(rows: list[tuple], key_func) -> list[tuple]:
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (key_func(row), row[1] or 0, row[2])), key_func
    ):
        balances, last_note = [], None
        for row in group_rows:
            balance = (balances[-1] if balances else 0) + row[3]
            earlier_peak = max(balances, default=None)
            balances.append(balance)
            expected.append(
                (*row, len(balances), balance, last_note, max(balances), earlier_peak)
            )
            last_note = row[4] or last_note
    return expected


@pytest.mark.parametrize("slice_rows", [1, 60, 10_000])
@pytest.mark.parametrize("keys", [["grp"], []])
def test_running_measures_are_exact_for_any_slice_size(
    spark, configure, keys, slice_rows
):
    configure({SLICE_ROWS_CONF: slice_rows})
    rows = make_random_rows()
    result = with_running_measures(
        make_df(spark, SCHEMA, rows).repartition(2),
        keys,
        ["major", "minor"],
        {
            "row_no": row_number(),
            "balance": total("amount"),
            "last_note": previous_non_null("note"),
        },
        {
            "peak": highest("balance"),
            "earlier_peak": highest("balance", includes_row=False),
        },
    )
    assert_same_rows(
        result,
        compute_expected_sequentially(rows, lambda row: repr(row[0]) if keys else ""),
    )


def test_skewed_group_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(1_000_000).selectExpr("greatest(id, 900000) AS grp", "id")
    numbered_df = with_running_measures(df, ["grp"], ["id"], {"row_no": row_number()})
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("row_no"))
        .collect()
    )
    assert max(stats[1] for stats in partition_stats) < 250_000
    assert max(stats[2] for stats in partition_stats) == 900_001


@pytest.mark.parametrize("slice_rows", [20, 10_000])
def test_in_order_returns_globally_sorted_rows(spark, configure, slice_rows):
    configure({SLICE_ROWS_CONF: slice_rows, "spark.sql.shuffle.partitions": 7})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(600).selectExpr(
        "id * 7 % 600 AS place", "greatest(place div 10, 40) AS grp"
    )
    numbered_df = with_running_measures(
        df, ["grp"], ["place"], {"row_no": row_number()}, in_order=True
    )
    expected = [
        (pos, max(pos // 10, 40), pos + 1 if pos < 410 else pos % 10 + 1)
        for pos in range(600)
    ]
    assert checkpoint_preserving_order(numbered_df).collect() == expected


def test_empty_input_returns_no_rows(spark, tiny_slices):
    assert with_running_measures(
        make_df(spark, SCHEMA, []), ["grp"], ["minor"], {"row_no": row_number()}
    ).isEmpty()
