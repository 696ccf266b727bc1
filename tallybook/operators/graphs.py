"""Graph algorithms on edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from tallybook.operators.rows import join_lookup
from tallybook.workspace import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count and flatten long paths in few iterations.
    """
    edges = materialize(
        edge_list.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    while True:
        large_star = join_lookup(
            edges, _min_neighbours(edges, "root"), ["root"]
        ).selectExpr(
            "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS has_moved"
        )
        small_star = (
            join_lookup(large_star, _min_neighbours(large_star, "node"), ["node"])
            .selectExpr(
                "if(root = lowest, node, root) AS node",
                "lowest",
                "has_moved OR root != lowest AS has_moved",
            )
            .groupBy("node", col("lowest").alias("root"))
            .agg(bool_or("has_moved").alias("has_moved"))
        )
        edges, metrics = materialize_with_metrics(
            small_star, moved=count_if("has_moved")
        )
        edges = edges.drop("has_moved")
        if not metrics["moved"]:
            return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
