"""General-purpose DataFrame operations that tolerate key skew."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybook.workspace import materialize

TILE_KEY = ["left_block", "right_block"]
MAX_PUSHDOWN_VALUES = 1000
SCREEN_WORDS = 1 << 19
ROWS_PER_TASK_CONF = "spark.tallybook.taskRows"
ROWS_PER_TASK = 500_000


def estimate_task_count(rows: DataFrame, row_count: int | None = None) -> int | None:
    """Return the task count needed to sort ``ROWS_PER_TASK`` rows per task, or None if Spark's default is enough.

    Spark sizes tasks by compressed bytes, and postings compress well. It also caps the task count at the session's
    shuffle partitions. Without ``row_count`` this triggers a count, so ``rows`` should be cheap to read, like a table.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    required_tasks = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_CONF, None) or ROWS_PER_TASK)
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return required_tasks if required_tasks > default_tasks else None


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the earliest row for each key, with optional aggregates over all rows of that key.

    Implemented as an aggregation, so any number of duplicates is combined map-side before the shuffle.
    """
    return _deduplicate(min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row for each key; see ``keep_first``."""
    return _deduplicate(max_by, rows, keys, order, aggregates)


def _deduplicate(
    select_fn: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    selected_row = select_fn(
        values, order[0] if len(order) == 1 else struct(*order)
    ).alias("_kept")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(
            *(name if name in keys else f"_kept.{name}" for name in rows.columns),
            *aggregates,
        )
    )


def union_frames(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has few rows per key. The join is null-safe.

    Lookup tables grow with the data, so there is no broadcast hint: Spark broadcasts one only while it
    is under the session's size threshold. Above that, adaptive query execution (AQE) splits skewed
    partitions across tasks, but only if both sides come directly from the join's own shuffle, which is
    not the case for a lookup that was just grouped by the same keys. Adding a hash of the keys to the
    join condition forces that shuffle on both sides.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    dtypes = dict(rows.dtypes)
    cast_lookup_keys = [
        f"CAST({lookup_key} AS {dtypes[key]})"
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    hash_condition = (
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(cast_lookup_keys)})"
    )
    join_condition = F.expr(
        " AND ".join(
            [hash_condition, *(f"{a} <=> {b}" for a, b in zip(keys, lookup_keys))]
        )
    )
    return rows.join(
        lookup, join_condition if where is None else join_condition & where, how
    ).drop(*lookup_keys)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is in ``keys_df`` and the rest. Key types must be equal, and nulls never match.

    A Bloom filter of at most ``SCREEN_WORDS`` words rules out most rows map-side, so only the candidates are shuffled
    for an exact join. Beyond a few million keys the false positive rate rises, but the result is the same.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash}, {SCREEN_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    # Use an outer join, because Spark would push a semi or anti join ahead of the Bloom filter.
    flagged_keys = keys_df.select(*keys).distinct().withColumn("_is_chosen", lit(True))
    candidates = probed.filter(may_match).join(
        flagged_keys.hint("merge"), list(keys), "left"
    )
    unmatched = union_frames(
        probed.filter(~may_match), candidates.filter("_is_chosen IS NULL")
    )
    return candidates.filter("_is_chosen").select(*rows.columns), unmatched.select(
        *rows.columns
    )


def assign_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    is_left: Column,
    row_id: str,
    block_rows: int,
    count_first: bool = False,
) -> DataFrame:
    """Salt and replicate rows so that each left/right pair with the same key shares exactly one ``TILE_KEY``.

    Hot keys are split into tiles of about ``block_rows`` rows per side. The partition count is fixed, because
    AQE sizes tasks by their input and cannot see that the work is the product of the two sides.
    ``count_first`` eagerly materializes the hot keys. If there are few, the rows are then shuffled once, not twice.
    """
    side_counts = {"_lefts": count_if(is_left), "_rights": count_if(~is_left)}
    hot_keys = (
        rows.groupBy(*keys)
        .agg(
            *(
                ceil(count / block_rows).alias(name)
                for name, count in side_counts.items()
            )
        )
        .filter("greatest(_lefts, _rights) > 1")
    )

    def get_block_ids(is_own_side: Column, block_count: str) -> Column:
        block_count = greatest(block_count, lit(1))
        salt = pmod(xxhash64(row_id), block_count)
        return when(is_own_side, array(salt)).otherwise(
            sequence(lit(0), block_count - 1)
        )

    return (
        join_lookup(rows, materialize(hot_keys) if count_first else hot_keys, keys)
        .withColumn(TILE_KEY[0], explode(get_block_ids(is_left, "_lefts")))
        .withColumn(TILE_KEY[1], explode(get_block_ids(~is_left, "_rights")))
        .drop(*side_counts)
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *keys,
            *TILE_KEY,
        )
    )


def build_pushdown_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet pushdown that matches every value of the integer column ``key`` in ``rows``.

    Above ``MAX_PUSHDOWN_VALUES`` distinct values little data could be skipped, so the predicate is always true.
    """
    key_values = rows.select(key).dropna().distinct().take(MAX_PUSHDOWN_VALUES + 1)
    if not 0 < len(key_values) <= MAX_PUSHDOWN_VALUES:
        return lit(bool(key_values))
    return F.expr(f"{key} IN ({', '.join(f'{value:d}L' for (value,) in key_values)})")
