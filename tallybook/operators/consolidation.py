"""Consolidate each ledger with all of its descendants.

Building the full transitive closure would be quadratic in the hierarchy's depth. This module uses
pointer jumping instead: each ledger keeps one ancestor pointer, ``ahead``, whose stride doubles on each
iteration, so any hierarchy takes a logarithmic number of iterations over one row per ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.running import highest, with_running_measures
from tallybook.operators.statements import CLASS_TOTALS, class_total_aggregates
from tallybook.workspace import materialize_with_metrics

_SUM_COLUMNS = ["member_count", *CLASS_TOTALS]
_OUTPUT_COLUMNS = ["ledger_id", "member_count", "depth", *CLASS_TOTALS]


def consolidate(ledgers: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the size, depth and class totals of each ledger's group. Ledgers in a cycle share one group."""
    edges = join_lookup(
        ledgers.filter("parent_id != ledger_id").selectExpr(
            "ledger_id", "parent_id AS ahead"
        ),
        ledgers.selectExpr("ledger_id AS ahead"),
        ["ahead"],
        "inner",
    )
    cycle_members = find_cycle_members(edges)
    forest = (
        ledgers.selectExpr("ledger_id", "1L AS member_count", "0 AS depth")
        .join(edges.join(cycle_members, "ledger_id", "left_anti"), "ledger_id", "left")
        .join(
            postings.groupBy("ledger_id").agg(*class_total_aggregates()),
            "ledger_id",
            "left",
        )
        .fillna(0, CLASS_TOTALS)
    )
    subtree_totals = _sum_subtrees(forest)
    acyclic_totals = subtree_totals.join(cycle_members, "ledger_id", "left_anti")
    return union_frames(
        acyclic_totals,
        _propagate_cycle_totals(subtree_totals.join(cycle_members, "ledger_id")),
    ).select(*_OUTPUT_COLUMNS)


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return the ledgers in a cycle, with the cycle's minimum ID as ``ring_id`` and their ``distance`` to it.

    Each iteration keeps a ledger only if it has an incoming edge and its target has an outgoing edge,
    so eventually only cycle members remain. Each ledger also tracks the minimum ID along its path.
    """
    paths, metrics = materialize_with_metrics(
        edges.selectExpr("*", "ledger_id AS ring_id", "0L AS distance"), left=count("*")
    )
    stride = 1
    while metrics["left"]:
        previous_count = metrics["left"]
        next_hops = paths.selectExpr(
            "ledger_id AS ahead",
            "ahead AS further",
            "ring_id AS further_id",
            "distance AS further_distance",
        )
        extended_paths = (
            paths.join(
                paths.selectExpr("ahead AS ledger_id").distinct(),
                "ledger_id",
                "left_semi",
            )
            .transform(join_lookup, next_hops, ["ahead"], "inner")
            .selectExpr(
                "ledger_id",
                "further AS ahead",
                "least(ring_id, further_id) AS ring_id",
                f"if(further_id < ring_id, further_distance + {stride}, distance) AS distance",
                "further_id < ring_id AS is_lowered",
            )
        )
        paths, metrics = materialize_with_metrics(
            extended_paths, left=count("*"), lowered=count_if("is_lowered")
        )
        if metrics["left"] == previous_count and not metrics["lowered"]:
            break
        stride *= 2
    return paths.select("ledger_id", "ring_id", "distance")


def _sum_subtrees(forest: DataFrame) -> DataFrame:
    """Sum each subtree. Each iteration adds a ledger's totals over ``stride`` levels to its ``ahead`` ancestor."""
    subtree_totals, metrics = materialize_with_metrics(forest, pointing=count("ahead"))
    stride = 1
    while metrics["pointing"]:
        active_nodes = subtree_totals.filter("ahead IS NOT NULL")
        contributions = active_nodes.selectExpr(
            "ahead AS ledger_id", f"depth + {stride} AS depth", *_SUM_COLUMNS
        )
        next_hops = active_nodes.selectExpr("ledger_id AS ahead", "ahead AS further")
        pointers = join_lookup(active_nodes, next_hops, ["ahead"], "inner").selectExpr(
            "ledger_id", "further AS ahead"
        )
        merged = (
            union_frames(subtree_totals.drop("ahead"), contributions, pointers)
            .groupBy("ledger_id")
            .agg(
                F.max("ahead").alias("ahead"),
                F.max("depth").alias("depth"),
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            )
        )
        subtree_totals, metrics = materialize_with_metrics(
            merged, pointing=count("ahead")
        )
        stride *= 2
    return subtree_totals.drop("ahead")


def _propagate_cycle_totals(cycle_members: DataFrame) -> DataFrame:
    """Assign each cycle member the totals of all trees rooted on its cycle, and compute its depth.

    A tree's deepest ledger is ``depth + distance`` edges from the cycle's minimum ID. That path passes
    through the members closer to the minimum ID; reaching the others adds one cycle length (``lap``).
    """
    path_length = expr("depth + distance")
    cycle_totals = cycle_members.groupBy("ring_id").agg(
        count("*").alias("lap"),
        F.max(path_length).alias("longest"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    running_measures = {"longest_nearer": highest(path_length, includes_row=False)}
    return (
        with_running_measures(
            cycle_members.drop(*_SUM_COLUMNS),
            ["ring_id"],
            ["distance"],
            running_measures,
        )
        .transform(join_lookup, cycle_totals, ["ring_id"])
        .withColumn(
            "depth", expr("int(greatest(longest, longest_nearer + lap) - distance)")
        )
    )
