import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybook.operators.rows import (
    join_lookup,
    keep_first,
    keep_last,
    split_by_keys,
    union_frames,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows


def test_deduplication_keeps_one_complete_row_per_key(spark):
    df = make_df(
        spark,
        "note string, grp int, file int, line int",
        [("late", 1, 2, 1), (None, 1, 1, 9), ("last", 1, 2, 5), ("only", None, 1, 1)],
    )
    first_df = keep_first(df, ["grp"], ["file", "line"], copies=count("*"))
    assert_same_rows(first_df, [(None, 1, 1, 9, 3), ("only", None, 1, 1, 1)])
    assert_same_rows(
        keep_last(df, ["grp"], ["file", "line"]),
        [("last", 1, 2, 5), ("only", None, 1, 1)],
    )


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2)])
    right_df = make_df(spark, "c int, a int", [(3, 1)])
    assert_same_rows(
        union_frames(left_df, left_df, right_df),
        [(1, 2, None), (1, 2, None), (1, None, 3)],
    )


def test_lookup_matches_null_keys_and_narrower_types(spark):
    df = make_df(spark, "id bigint", [(1,), (None,), (3,)])
    lookup_df = make_df(spark, "id int, name string", [(1, "one"), (None, "none")])
    assert_same_rows(
        join_lookup(df, lookup_df, ["id"]), [(1, "one"), (None, "none"), (3, None)]
    )


@pytest.mark.parametrize(
    "how, kept",
    [("left", 10_000), ("inner", 9000), ("left_semi", 9000), ("left_anti", 1000)],
)
def test_skew_join_is_applied_even_between_aggregations_on_join_key(
    spark, configure, how, kept
):
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "greatest(id, 90000) AS grp", "xxhash64(id) AS payload"
    )
    lookup_df = (
        df.filter("grp < 99000").groupBy("grp").agg(F.min("payload").alias("lowest"))
    )
    joined_df = (
        join_lookup(df, lookup_df, ["grp"], how).groupBy("grp").agg(F.max(F.hash("*")))
    )
    assert len(joined_df.collect()) == kept
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("words", [1, 1000])
def test_split_by_keys_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tallybook.operators.rows.SCREEN_WORDS", words)
    rows = [(i % 3, i, "once") for i in range(300)] + [
        (0, 0, "twice"),
        (None, 0, "no group"),
    ]
    keys = [(i % 2, i) for i in range(0, 400, 5)] + [(0, 0), (None, 0)]
    key_schema = "grp bigint, id bigint"
    matched_df, unmatched_df = split_by_keys(
        make_df(spark, f"{key_schema}, note string", rows),
        make_df(spark, key_schema, keys),
        ["grp", "id"],
    )
    expected_matches = [row for row in rows if row[:2] in keys and None not in row]
    assert_same_rows(matched_df, expected_matches)
    assert_same_rows(unmatched_df, [row for row in rows if row not in expected_matches])
