"""Fuzzy matching of payee names to merge misspellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
)

from tallybook.operators.graphs import connected_components
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.spending import filter_payee_expenses
from tallybook.workspace import materialize


def cluster_payees(
    postings: DataFrame, min_length: int = 8, max_length: int = 60
) -> DataFrame:
    """Cluster payees transitively by edit distance 1 and map each to its cluster's most frequent spelling.

    Only names within the length bounds are matched: shorter ones cause false positives, and longer ones are notes.
    """
    payees = materialize(
        filter_payee_expenses(postings)
        .groupBy("payee")
        .agg(count("*").alias("posting_count"))
    )
    names = payees.filter(length("payee").between(min_length, max_length)).select(
        "payee"
    )
    clusters = connected_components(single_edit_links(names)).toDF("payee", "cluster")
    members = payees.join(clusters, "payee", "left").withColumn(
        "cluster", coalesce("cluster", "payee")
    )
    canonical_names = members.groupBy("cluster").agg(
        min_by("payee", struct(-col("posting_count"), "payee")).alias("standard_payee"),
        count("*").cast("int").alias("cluster_size"),
    )
    return join_lookup(members, canonical_names, ["cluster"]).select(
        "payee", "standard_payee", "cluster_size", "posting_count"
    )


def single_edit_links(names: DataFrame) -> DataFrame:
    """Return edges with the same connected components as all pairs at edit distance 1, without listing every pair.

    Generates every single-character deletion of each name. Names that match after a deletion at the same
    position differ by one substitution and are all linked to the smallest of them. A deletion variant that
    is itself a name is one insertion away.
    """
    deletion_key = ["position", "shortened"]
    deletions = names.withColumn(
        "position", explode(sequence(lit(1), length("payee")))
    ).withColumn("shortened", overlay("payee", lit(""), "position", 1))
    shared_deletions = (
        deletions.groupBy(*deletion_key)
        .agg(F.min("payee").alias("other"), count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    substitutions = join_lookup(deletions, shared_deletions, deletion_key, "inner")
    insertions = join_lookup(
        deletions,
        names.selectExpr("payee AS shortened", "payee AS other"),
        ["shortened"],
        "inner",
    )
    return union_frames(
        substitutions.select("payee", "other"), insertions.select("payee", "other")
    )
