"""Detection of verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Documents are split into passages and items into probes of half that length, all encoded as TF-IDF vectors.
2. A distributed randomized SVD of the passages and probes defines a latent space.
3. Candidates are retrieved by cosine similarity between overlapping passages and probes in that space.
4. Each candidate is verified by its word-level longest common subsequence (LCS) with the item. If the overlap is
   too low to count as a direct copy, the item's answer must also be present.

Items too short to be paraphrased are matched exactly. Tasks emit only bounded-size aggregates and matches, never
document text. The corpus is scanned three times, plus once per additional block of a very large benchmark.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.lookups import materialize_lookup
from tallybook.llm.passages import (
    TermSpace,
    count_document_frequencies,
    cut_passages,
    compute_idf,
    normalize_words,
)
from tallybook.llm.probes import MatchCriteria, BenchmarkMatcher, cut_probes
from tallybook.llm.randomized_svd import compute_right_singular_vectors
from tallybook.llm.tasks import map_chunks, sanitize_text
from tallybook.operators.rows import join_lookup
from tallybook.workspace import materialize, materialize_with_metrics

_PASSAGES_PER_TASK = 1 << 19
_JOIN_KEYS = ["doc_id", "text_hash"]
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
    }
)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the benchmark items found in each document: doc_id, text_hash, item_id, lcs_share, answer_found and cosine.

    Reads ``doc_id`` and the full ``text`` from ``docs``, and ``item_id``, ``text`` and the optional ``answer`` from
    ``benchmark``. A missing answer defaults to the item's last sentence. There is no minimum item length, so an item
    that is a single common word matches wherever that word occurs. ``cosine`` is measured in the latent space and is
    not reported for such short items. On either side, text that is null or has no letters or digits never matches,
    and an empty table yields no rows. Null ids are passed through. Duplicate items are deduplicated, while duplicate
    documents produce duplicate matches. Ties within a document go to the match that contains the answer.
    """
    docs = _with_text_hash(docs).select(*_JOIN_KEYS, "text")
    items, metrics = materialize_with_metrics(_items(benchmark), size=F.sum("size"))
    block_count = math.ceil((metrics["size"] or 1) / criteria.block_bytes)
    space, basis = _fit_latent_space(docs, items, criteria)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("*"), block_count) == block_id
        ).toArrow()
        matcher = BenchmarkMatcher(
            block_items.sort_by(
                [(name, "ascending") for name in block_items.column_names]
            ),
            space,
            basis,
            criteria,
        )
        match_chunks = partial(map, partial(_match_chunk, matcher))
        return materialize(
            map_chunks(docs, match_chunks, from_arrow_schema(_MATCH_SCHEMA).toDDL())
        )

    return reduce(DataFrame.union, map(search_block, range(block_count)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per row of ``docs``: doc_id, contaminated, sorted item_ids and the maximum lcs_share (0 if no match)."""
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, criteria)
        .groupBy(*_JOIN_KEYS)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("lcs_share").alias("lcs_share"),
        )
    )
    return join_lookup(
        _with_text_hash(docs).select(*_JOIN_KEYS),
        materialize_lookup(matches_by_doc, 8 * size("item_ids")),
        _JOIN_KEYS,
    ).selectExpr(
        "doc_id",
        "lcs_share IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(lcs_share, 0) AS lcs_share",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns."""
    contaminated_keys = materialize_lookup(
        find_benchmark_matches(docs, benchmark, criteria).select(*_JOIN_KEYS).distinct()
    )
    keyed_docs = _with_text_hash(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    return join_lookup(keyed_docs, contaminated_keys, _JOIN_KEYS, "anti").select(
        "row.*"
    )


def _fit_latent_space(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> tuple[TermSpace, np.ndarray]:
    """Return the probe vocabulary and the top singular vectors of all passages and probes over that vocabulary."""
    passage_frequencies, passage_count = count_document_frequencies(docs)
    probe_frequencies, probe_count = count_document_frequencies(
        items, partial(cut_probes, criteria=criteria)
    )
    space = TermSpace(
        compute_idf(passage_frequencies, passage_count),
        np.flatnonzero(probe_frequencies),
    )
    if not probe_count:
        return space, np.zeros((space.size, 0), np.float32)
    # Give the probes the same total weight as the corpus, so that a large corpus does not dominate the latent space.
    probe_weight = math.sqrt(max(1, passage_count / probe_count))
    # Each task returns a full matrix, so coalesce small partitions.
    num_partitions = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        passage_count // _PASSAGES_PER_TASK,
    )
    corpora = [
        (
            docs.coalesce(num_partitions),
            lambda texts: space.unit_rows(cut_passages(normalize_words(texts))),
        ),
        (
            items,
            lambda texts: space.unit_rows(
                cut_probes(normalize_words(texts), criteria), probe_weight
            ),
        ),
    ]
    return space, compute_right_singular_vectors(corpora, space.size, criteria.rank)[1]


def _match_chunk(finder: BenchmarkMatcher, chunk: pa.RecordBatch) -> pa.RecordBatch:
    matches = finder.matches(chunk["text"].to_pylist())
    rows = [
        (*(chunk[key][row_index].as_py() for key in _JOIN_KEYS), item_id, *scores)
        for (row_index, item_id), scores in matches.items()
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MATCH_SCHEMA)))


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish rows with a null or duplicate ``doc_id``."""
    return docs.withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64("text")}
    )


def _items(benchmark: DataFrame) -> DataFrame:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    last_sentence = reverse(
        regexp_extract(
            reverse(sanitize_text("text")), r"^[\s.?!。？！]*([^.?!。？！\n]*)", 1
        )
    )
    return (
        benchmark.select(
            col("item_id").cast("bigint"),
            sanitize_text("text").alias("text"),
            when(answer != "", answer).otherwise(last_sentence).alias("answer"),
        )
        .distinct()
        .withColumn("size", octet_length("text") + octet_length("answer") + 8)
    )
