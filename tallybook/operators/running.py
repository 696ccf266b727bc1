"""Skew-tolerant running totals, row numbers and previous values over ordered groups of any size.

A window processes a whole group in one task, and one ledger or account can hold a large share of all
rows. This module detects such hot groups by sampling and range-partitions them into slices of similar
size. Each slice runs its own window, then merges in the aggregate of the preceding slices. The sample
only determines the slice boundaries; results are exact wherever they fall.

Prefer plain windows once the data has been aggregated to one row per day or month.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, Row

from tallybook.functions.money import null_to_zero

SLICE_ROWS_CONF = "spark.tallybook.sliceRows"
MIN_SLICE_ROWS = 10_000
SKEW_FACTOR = 1.5
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative aggregate over an ordered group, whose partial results can be merged across slices."""

    value: Column
    accumulate: Callable[[Column], Column]
    continue_from: Callable[[Column, Column], Column]
    includes_row: bool = True
    depends_on_order: bool = False

    def over_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a whole slice, to be merged into later slices."""
        if self.depends_on_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.accumulate(self.value)


def total(value: Column | str) -> RunningMeasure:
    """Return the running sum of a non-null value, including the current row."""
    return RunningMeasure(
        _to_column(value),
        F.sum,
        lambda preceding, current: null_to_zero(preceding) + current,
    )


def row_number() -> RunningMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return total(lit(1))


def highest(value: Column | str, includes_row: bool = True) -> RunningMeasure:
    """Return the running maximum."""
    return RunningMeasure(_to_column(value), F.max, greatest, includes_row)


def previous_non_null(value: Column | str) -> RunningMeasure:
    """Return the last non-null value before the current row."""
    return RunningMeasure(
        _to_column(value),
        lambda values: last(values, ignorenulls=True),
        lambda preceding, current: coalesce(current, preceding),
        includes_row=False,
        depends_on_order=True,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, RunningMeasure],
    sample_from: DataFrame | None = None,
    in_order: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add running measures, partitioned by ``keys`` and sorted ascending by ``order``.

    Each step maps new column names to measures and may reference columns from earlier steps. ``order``
    must be unique within a group. Without keys, all rows form one group.

    ``df`` is evaluated more than once, so it must be deterministic. If it is expensive to compute, pass a
    cheaper DataFrame with a similar distribution of keys and order as ``sample_from``. With ``in_order``,
    the shuffle required by the measures also sorts the result by keys and order, and ``tasks``
    optionally sets the number of partitions for that sort.
    """
    boundaries = _find_slice_boundaries(
        df if sample_from is None else sample_from, keys, order, tasks
    )
    if not boundaries:
        df = _repartition_by_range(df, keys, tasks) if in_order and keys else df
        for step in steps:
            df = df.withColumns(_build_window_columns(step, keys, order))
        return df

    df = _with_slice_ids(df, keys, order, boundaries)
    for step_index, step in enumerate(steps):
        # Safe to broadcast: one row per slice of a hot group, so its size depends on boundaries, not input rows.
        prefix_aggregates = broadcast(
            _aggregate_preceding_slices(df, keys, order, step)
        )
        merged_columns = {
            name: measure.continue_from(col(f"_earlier_{name}"), col(name))
            for name, measure in step.items()
        }
        partitioned = (
            _repartition_by_range(df, [*keys, "_slice"], tasks)
            if in_order and not step_index
            else df
        )
        df = (
            partitioned.withColumns(
                _build_window_columns(step, [*keys, "_slice"], order)
            )
            .join(
                prefix_aggregates,
                struct(*keys, "_slice") == col("_earlier_slice_id"),
                "left",
            )
            .withColumns(merged_columns)
            .drop(*prefix_aggregates.columns)
        )
    return df.drop("_slice", "_is_hot")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _repartition_by_range(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return (
        df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _build_window_columns(
    step: Mapping[str, RunningMeasure], keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    return {
        name: measure.accumulate(measure.value).over(
            window.rowsBetween(
                Window.unboundedPreceding, 0 if measure.includes_row else -1
            )
        )
        for name, measure in step.items()
    }


def _slice_sizes(
    spark: SparkSession, row_count: int, tasks: int | None = None
) -> tuple[int, int]:
    """Return the hot group threshold and the slice size, by default derived from the average rows per task."""
    configured_size = spark.conf.get(SLICE_ROWS_CONF, None)
    if configured_size:
        return int(configured_size), int(configured_size)
    rows_per_task = row_count // max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), tasks or 1
    )
    return max(int(SKEW_FACTOR * rows_per_task), MIN_SLICE_ROWS), max(
        rows_per_task // SLICES_PER_TASK, MIN_SLICE_ROWS
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int | None = None
) -> list[Row]:
    """Return the slice boundaries of the hot groups, with positions encoded as JSON.

    A single pass draws a sample dense enough for the minimum slice size. Its count determines the actual slice
    size and it is downsampled to match, so the number of boundaries scales with tasks rather than with rows.
    """
    _, min_slice_rows = _slice_sizes(df.sparkSession, 0)
    samples_per_slice = min(SAMPLES_PER_SLICE, min_slice_rows)
    sample = (
        df.select(*keys, *order)
        .sample(samples_per_slice / min_slice_rows, seed=0)
        .persist()
    )
    try:
        estimated_rows = sample.count() * min_slice_rows // samples_per_slice
        hot_threshold, slice_rows = _slice_sizes(df.sparkSession, estimated_rows, tasks)
        if estimated_rows <= hot_threshold:
            return []
        downsampled = sample.sample(min_slice_rows / slice_rows, seed=1)
        return _select_boundaries(
            downsampled,
            keys,
            samples_per_slice,
            hot_threshold * samples_per_slice / slice_rows,
        )
    finally:
        sample.unpersist()


def _select_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    samples_per_slice: int,
    hot_sample_threshold: float,
) -> list[Row]:
    return (
        sample.groupBy(_group_hash(keys).alias("group_hash"))
        .agg(sort_array(collect_list(struct(*sample.columns))).alias("sampled"))
        .filter(array_size("sampled") > hot_sample_threshold)
        .select("group_hash", posexplode("sampled").alias("place", "position"))
        .filter((col("place") + 1) % samples_per_slice == 0)
        .select("group_hash", to_json("position").alias("position"))
        .collect()
    )


def _with_slice_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row, or null outside the hot groups.

    The binary search is written as a fold, because unrolling it would generate too much code for the JVM to compile.
    """
    boundaries_json = lit(f"[{','.join(boundary.position for boundary in boundaries)}]")
    position_schema = df.select(*keys, *order).schema.toNullable()
    positions = sort_array(from_json(boundaries_json, ArrayType(position_schema)))
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def bisect(index: Column, stride: Column) -> Column:
        can_advance = try_element_at(positions, index + stride) <= col("_position")
        return when(can_advance, index + stride).otherwise(index)

    is_hot = _group_hash(keys).isin(
        sorted({boundary.group_hash for boundary in boundaries})
    )
    return (
        df.withColumn("_is_hot", is_hot)
        .withColumn(
            "_position",
            when(col("_is_hot"), struct(*keys, *order).cast(position_schema)),
        )
        .withColumn(
            "_slice",
            when(col("_position").isNotNull(), aggregate(strides, lit(0), bisect)),
        )
        .drop("_position")
    )


def _aggregate_preceding_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Mapping[str, RunningMeasure],
) -> DataFrame:
    """For each slice of a hot group, aggregate each measure over all preceding slices."""
    slice_aggregates = (
        df.filter("_is_hot")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                measure.over_slice(struct(*order)).alias(name)
                for name, measure in step.items()
            )
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_aggregates.select(
        struct(*keys, "_slice").alias("_earlier_slice_id"),
        *(
            measure.accumulate(col(name))
            .over(preceding_window)
            .alias(f"_earlier_{name}")
            for name, measure in step.items()
        ),
    )
