"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Text is split into words on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its
distinct sequences of ``width`` words, taken from the untruncated text and compared by 64-bit hash. A text with
fewer words has one shingle. A null or blank text has none and matches nothing, not even another null or blank text.

Only ``doc_id`` and ``text`` are read. Rows with a null id are ignored. Rows with the same id count as one
document, and if their texts differ, one is chosen deterministically by the digest of its shingle set.
"""

from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, xxhash64

from tallybook.llm.lookups import materialize_lookup
from tallybook.llm.shingle_screen import (
    min_shared_percent,
    count_shared_prefix_shingles,
)
from tallybook.llm.tasks import apply_text_udf
from tallybook.llm.token_groups import TokenGroupIndex
from tallybook.llm.words import shingle_sets
from tallybook.operators.graphs import connected_components
from tallybook.operators.rows import join_lookup
from tallybook.workspace import (
    discarding_shuffles,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

_SHINGLE_SET_TYPE = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "tokens": pa.list_(pa.int64())}
)


class JaccardJoinResult(NamedTuple):
    """The result of ``jaccard_join``.

    ``membership`` has one row per document: ``doc_id``, ``n_rows``, ``n_shingles`` and ``set_id``, the
    smallest id among the documents with an identical shingle set.
    """

    membership: DataFrame
    groups: TokenGroupIndex

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``set_id``, a greater ``other_id`` and their ``similarity``."""
        return self.groups.pairs()

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the smallest id in each document's connected component."""
        components_df = connected_components(self.groups.spanning_links()).toDF(
            "set_id", "component_id"
        )
        return join_lookup(self.membership, components_df, ["set_id"]).withColumn(
            "component_id", coalesce("component_id", "set_id")
        )


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_JACCARD_PERCENT
) -> JaccardJoinResult:
    """Match documents whose Jaccard similarity is at least ``min_percent`` percent. Empty input returns no rows."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive and min_percent between 1 and 100")
    docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with discarding_shuffles(docs.sparkSession):
        membership_df, sets_df = _build_candidate_sets(docs, width, min_percent)
        return JaccardJoinResult(membership_df, TokenGroupIndex(sets_df, min_percent))


def _build_candidate_sets(
    docs: DataFrame, width: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the membership table and the tokens of the distinct sets that pass the prefilter.

    Tokens of all other sets are never materialized.
    """

    def summarize_shingles(texts: list[str], with_tokens: bool = False) -> list[tuple]:
        token_sets = shingle_sets(texts, width)
        return [
            (
                xxhash.xxh3_128_digest(tokens),
                len(tokens),
                tokens if with_tokens else None,
            )
            for tokens in token_sets
        ]

    doc_stats_df, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            apply_text_udf("text", summarize_shingles, _SHINGLE_SET_TYPE).alias(
                "found"
            ),
        )
        .groupBy("doc_id")
        .agg(F.max("found").alias("found"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "found.n_shingles", "found.digest"),
        shingles=F.sum("n_shingles"),
    )
    set_ids_df = (
        doc_stats_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    membership_df = materialize(
        join_lookup(doc_stats_df, set_ids_df, ["digest"]).withColumn(
            "set_id", coalesce("set_id", "doc_id")
        )
    )

    shared_counts_df = count_shared_prefix_shingles(
        docs, width, min_percent, metrics["shingles"] or 0
    )
    candidates_df = (
        membership_df.filter("doc_id = set_id AND n_shingles > 0")
        .join(shared_counts_df, "doc_id")
        .filter(
            100 * col("n_shared") >= min_shared_percent(min_percent) * col("n_shingles")
        )
    )
    sets_df = materialize(
        join_lookup(
            docs,
            materialize_lookup(candidates_df.select("doc_id", "digest", "n_rows")),
            ["doc_id"],
            "inner",
        )
        .withColumn(
            "found",
            apply_text_udf(
                "text",
                lambda texts: summarize_shingles(texts, with_tokens=True),
                _SHINGLE_SET_TYPE,
            ),
        )
        .filter("found.digest = digest")
        .select(col("doc_id").alias("set_id"), "found.tokens", "n_rows")
    )
    return membership_df.drop("digest"), sets_df.filter("n_rows = 1").union(
        sets_df.filter("n_rows > 1").distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each connected component.

    All columns are preserved. Rows with a null id are dropped.
    """
    components_df = jaccard_join(docs, width, min_percent).components()
    duplicate_ids_df = materialize_lookup(
        components_df.filter("doc_id != component_id OR n_rows > 1").selectExpr(
            "doc_id", "doc_id = component_id AS stays"
        )
    )
    rows_df = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    unique_df = join_lookup(rows_df, duplicate_ids_df, ["doc_id"], "anti")
    repeated_df = join_lookup(
        rows_df, duplicate_ids_df.filter("stays"), ["doc_id"], "semi"
    )
    return unique_df.union(
        repeated_df.groupBy("doc_id").agg(max_by("row", xxhash64("row.text")))
    ).select("row.*")
