"""Exact top-k inner-product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). The
index splits the vectors, in id order, into blocks. Each block stores its vectors as a forward index, along with
the maximum and minimum of every dimension, which give an upper bound on a query's score in that block. Blocks
are scored in descending order of bound, stopping at the first whose bound is below the query's k-th best score.

Consecutive blocks form shards, which have their own bounds. A query is routed first to its best-estimated shard,
then only to shards whose bound reaches the k-th score found there. The more similar adjacent vectors are, the less
data is shuffled and scored. Each task searches one shard for one batch of queries, both of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.vector_blocks import (
    HITS_SCHEMA,
    NO_SCORE,
    TOO_HIGH,
    TOO_LOW,
    ScoreBounds,
    Shard,
    as_matrix,
)
from tallybook.llm.words import lengths_to_offsets
from tallybook.operators.rows import join_lookup, keep_last
from tallybook.workspace import materialize, materialize_with_metrics, ship_package

BLOCK_VECTORS = 16
SHARD_VALUES = 1 << 20
BATCH_QUERIES = 4096
PAGE_SHARDS = 1024
_QUERY_CHUNK_SIZE = 256

_VECTOR_TYPE = pa.list_(pa.float64())
_QUERY_FIELDS = {"vec_id": pa.int64(), "vector": _VECTOR_TYPE, "floor": pa.int64()}
_ROUTE_SCHEMA = pa.schema(
    _QUERY_FIELDS | {"shards": pa.list_(pa.int64()), "promise": pa.float64()}
)
_BOUNDS_SCHEMA = "maxima array<double>, minima array<double>"


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, which represents it exactly at any magnitude."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)
    )


def build_block_index(
    vectors: DataFrame,
    block_size: int = BLOCK_VECTORS,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return one row per block of adjacent ids: ``ids``, ``forward`` (the vectors), ``maxima``, ``minima`` and ``shard``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_values = 0
        for batch in batches:
            offsets = np.append(np.arange(0, len(batch), block_size), len(batch))
            values = as_matrix(batch["vector"])
            extrema = (
                list(ufunc.reduceat(values, offsets[:-1]))
                for ufunc in (np.maximum, np.minimum)
            )
            value_offsets = num_values + offsets * (values.shape[1] + 1)
            num_values = value_offsets[-1]
            yield pa.record_batch(
                [
                    *(
                        pa.ListArray.from_arrays(offsets, batch[name])
                        for name in ("vec_id", "vector")
                    ),
                    *(pa.array(rows, _VECTOR_TYPE) for rows in extrema),
                    value_offsets[:-1] // shard_values,
                ],
                ["ids", "forward", "maxima", "minima", "shard"],
            )

    ship_package()
    schema = f"ids array<bigint>, forward array<array<double>>, {_BOUNDS_SCHEMA}, shard bigint"
    index = (
        _deduplicate_vectors(vectors).orderBy("vec_id").mapInArrow(build_blocks, schema)
    )
    return index.withColumn(
        "shard", expr("shiftleft(bigint(spark_partition_id()), 32) + shard")
    )


def top_k_search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as (query_id, rank, vec_id, score).

    Indexed vectors and queries both have a ``vec_id`` and an integer-valued ``vector``, which is cast to doubles;
    other columns are ignored. Scores are exact at any magnitude, and an error is raised only if a top-k score
    overflows a bigint. Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id,
    a null vector or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package()
    index = materialize(index)
    shard_bounds = (
        index.drop("ids", "forward")
        .groupBy("shard")
        .applyInArrow(_compute_shard_bounds, f"shard bigint, {_BOUNDS_SCHEMA}")
    )
    shard_bounds, shard_metrics = materialize_with_metrics(shard_bounds, n=F.count("*"))
    queries, query_metrics = materialize_with_metrics(
        _deduplicate_vectors(queries), n=F.count("*")
    )
    num_pages, num_batches = (
        max(1, math.ceil(count))
        for count in (
            shard_metrics["n"] / PAGE_SHARDS,
            query_metrics["n"] / batch_queries,
        )
    )

    def route_queries(queries_df: DataFrame, only_best: bool) -> DataFrame:
        tiled_bounds = shard_bounds.withColumn(
            "page", _hash_bucket("shard", num_pages)
        ).withColumn("batch", _explode_buckets(num_batches))
        tiled_queries = queries_df.withColumn(
            "batch", _hash_bucket("vec_id", num_batches)
        ).withColumn("page", _explode_buckets(num_pages))
        return _apply_in_tiles(
            tiled_bounds,
            tiled_queries,
            ["page", "batch"],
            partial(_route_tile, only_best),
            _ROUTE_SCHEMA,
        )

    initial_routes = route_queries(
        queries.withColumn("floor", lit(NO_SCORE)), only_best=True
    )
    initial_routes = materialize(
        keep_last(initial_routes, ["vec_id"], ["promise", "shards"])
    )
    initial_hits = materialize(_visit(index, initial_routes, k, batch_queries))
    kth_score = when(F.count("*") == k, F.min("score")).alias("kth")
    routes_with_kth = initial_routes.join(
        initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score),
        "vec_id",
        "left",
    )
    remaining_routes = route_queries(
        routes_with_kth.withColumn("floor", coalesce("kth", "floor")), only_best=False
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    overflow_error = raise_error(
        format_string(
            "the score of %d for query %d overflows a bigint", "vec_id", "query_id"
        )
    )
    return (
        initial_hits.union(
            _visit(
                index,
                materialize(remaining_routes.where("size(shards) > 0")),
                k,
                batch_queries,
            )
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
        .withColumn(
            "score",
            when(col("score").isin(TOO_LOW, TOO_HIGH), overflow_error).otherwise(
                col("score")
            ),
        )
    )


def _visit(
    index: DataFrame, routes: DataFrame, k: int, batch_queries: int
) -> DataFrame:
    """Search each query's ``shards``. A shard is replicated once per batch of its queries, so unqueried shards are skipped."""
    shard_queries = routes.select(*_QUERY_FIELDS, explode("shards").alias("shard"))
    batch_counts = shard_queries.groupBy("shard").agg(
        ceil(F.count("*") / batch_queries).cast("int").alias("batches")
    )
    num_batches = col("batches")
    tiled_blocks = join_lookup(index, batch_counts, ["shard"], "inner").withColumn(
        "batch", _explode_buckets(num_batches)
    )
    tiled_queries = join_lookup(
        shard_queries, batch_counts, ["shard"], "inner"
    ).withColumn("batch", _hash_bucket("vec_id", num_batches))
    return _apply_in_tiles(
        tiled_blocks,
        tiled_queries,
        ["shard", "batch"],
        partial(_search_tile, k),
        HITS_SCHEMA,
    )


def _apply_in_tiles(
    index_df: DataFrame,
    queries: DataFrame,
    tile_keys: list[str],
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup both inputs by ``tile_keys`` and apply ``func`` to each tile.

    The partition count is fixed because AQE cannot tell that the cost is the product of the two input sizes.
    """

    def process_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return (
            pa.concat_tables(func(index_table, query_table))
            if len(index_table) and len(query_table)
            else schema.empty_table()
        )

    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (index_df, queries)
    )
    return left.cogroup(right).applyInArrow(process_tile, from_arrow_schema(schema))


def _compute_shard_bounds(blocks: pa.Table) -> pa.Table:
    maxima, minima = (
        as_matrix(blocks[name].combine_chunks()) for name in ("maxima", "minima")
    )
    return pa.table(
        {
            "shard": blocks["shard"][:1],
            "maxima": [maxima.max(axis=0)],
            "minima": [minima.min(axis=0)],
        }
    )


def _route_tile(
    only_best: bool, outlines: pa.Table, queries: pa.Table
) -> Iterator[pa.Table]:
    """Select the shards to search for each query, given the per-shard bounds in ``outlines``.

    With ``only_best``, select the shard with the highest estimated score. Otherwise, select every shard whose
    upper bound reaches the query's score threshold (``floor``), except the one already searched.
    """
    shard_ids = outlines["shard"].to_numpy()
    bounds = ScoreBounds(outlines)
    for chunk in queries.to_batches(_QUERY_CHUNK_SIZE):
        vectors = as_matrix(chunk["vector"], bounds.width)
        estimated_scores = bounds.midpoints(vectors)
        if only_best:
            is_selected = shard_ids == shard_ids[estimated_scores.argmax(axis=1), None]
        else:
            is_selected = (bounds(vectors) >= chunk["floor"].to_numpy()[:, None]) & (
                shard_ids != as_matrix(chunk["shards"])
            )
        selected_shards = pa.ListArray.from_arrays(
            lengths_to_offsets(is_selected.sum(axis=1)),
            shard_ids[np.nonzero(is_selected)[1]],
        )
        yield pa.table(
            [
                *map(chunk.column, _QUERY_FIELDS),
                selected_shards,
                estimated_scores.max(axis=1),
            ],
            schema=_ROUTE_SCHEMA,
        )


def _search_tile(k: int, blocks: pa.Table, queries: pa.Table) -> Iterator[pa.Table]:
    shard = Shard(blocks)
    for chunk in queries.to_batches(_QUERY_CHUNK_SIZE):
        vectors = as_matrix(chunk["vector"], shard.width)
        yield shard.search(
            chunk["vec_id"].to_numpy(), vectors, k, chunk["floor"].to_numpy()
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<double>) AS vector"
        )
        .where(
            col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _hash_bucket(key: str, num_buckets: Column | int) -> Column:
    return pmod(xxhash64(key), num_buckets).cast("int")


def _explode_buckets(num_buckets: Column | int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets) - 1))
