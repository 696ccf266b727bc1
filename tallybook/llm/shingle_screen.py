"""A prefix filter that prunes documents which cannot have a near-duplicate, with no false negatives.

For a Jaccard threshold ``t``, the prefix of a shingle set is the fraction ``2 (1 - t)`` with the lowest hashes.
If two sets reach ``t``, their prefixes overlap in at least ``1 - t`` of either set. A candidate document therefore
needs that many prefix shingles that also occur in another prefix, which rules out most of a corpus.

This is the only step that shuffles shingles for every document. They are packed by bucket and truncated
to 32 bits for the shuffle. Collisions between truncated hashes only add false positives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallybook.llm.tasks import map_chunks
from tallybook.llm.words import lengths_to_offsets, mix64, shingle_sets

BUCKET_SHINGLES = 1 << 20
MIN_BUCKETS = 512
# Sentinel for a shingle that is already known to be shared.
_KNOWN_SHARED = 0


def count_shared_prefix_shingles(
    docs: DataFrame, shingle_size: int, min_percent: int, total_shingles: int
) -> DataFrame:
    """Count each ``doc_id``'s prefix shingles that also occur in other prefixes as ``n_shared``, omitting zero counts."""
    prefix_percent = min(100, 2 * (100 - min_percent))
    num_buckets = max(
        MIN_BUCKETS, math.ceil(total_shingles * prefix_percent / 100 / BUCKET_SHINGLES)
    )

    def bucket_prefixes(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            doc_shingles = shingle_sets(chunk["text"].to_pylist(), shingle_size)
            prefixes = [
                shingles[: math.ceil(len(shingles) * prefix_percent / 100)]
                for shingles in doc_shingles
            ]
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(), [len(prefix) for prefix in prefixes]
            )
            yield _pack_buckets(
                np.concatenate(prefixes).view(np.uint64), doc_ids, num_buckets
            )

    return (
        map_chunks(
            docs.select("doc_id", "text"),
            bucket_prefixes,
            "bucket bigint, shingles array<int>, owners array<bigint>",
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingle_owners, "doc_id bigint")
        .groupBy("doc_id")
        .agg(count("*").alias("n_shared"))
    )


def min_shared_percent(min_percent: int) -> int:
    """Return the minimum ``n_shared`` of a near-duplicate document, as a percentage of its shingle set."""
    return min(min_percent, 100 - min_percent)


def _pack_buckets(
    shingles: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack shingles and their document ids into one row per bucket.

    Two occurrences prove that a shingle is shared, so further ones are salted by document id to avoid skew.
    """
    order = np.argsort(shingles)
    excess_indices = order[2:][shingles[order[2:]] == shingles[order[:-2]]]
    shingles[excess_indices] = mix64(
        doc_ids[excess_indices].view(np.uint64) * np.uint64(31)
        + shingles[excess_indices]
    )
    buckets = ((shingles >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    truncated_hashes = shingles.astype(np.int32)
    truncated_hashes[excess_indices] = _KNOWN_SHARED

    order = np.argsort(buckets, kind="stable")
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    list_columns = (
        pa.ListArray.from_arrays(lengths_to_offsets(bucket_sizes), values[order])
        for values in (truncated_hashes, doc_ids)
    )
    return pa.record_batch(
        [bucket_ids.astype(np.int64), *list_columns], ["bucket", "shingles", "owners"]
    )


def _find_shared_shingle_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``doc_id`` of every occurrence of a shared shingle, buffering only shingles seen once so far."""
    shared_shingles = np.array([_KNOWN_SHARED], np.int32)
    shingles = np.empty(0, np.int32)
    doc_ids = np.empty(0, np.int64)
    for batch in _coalesce_batches(batches):
        shingles = np.append(shingles, batch["shingles"].flatten().to_numpy())
        doc_ids = np.append(doc_ids, batch["owners"].flatten().to_numpy())
        values, inverse, counts = np.unique(
            np.append(shingles, shared_shingles),
            return_inverse=True,
            return_counts=True,
        )
        is_shared = (counts > 1)[inverse[: len(shingles)]]
        yield pa.record_batch({"doc_id": doc_ids[is_shared]})
        shingles = shingles[~is_shared]
        doc_ids = doc_ids[~is_shared]
        shared_shingles = np.union1d(shared_shingles, values[counts > 1])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_shingles = [], 0
    for batch in batches:
        buffer.append(batch)
        num_shingles += len(batch["shingles"].values)
        if num_shingles >= BUCKET_SHINGLES:
            yield pa.concat_batches(buffer)
            buffer, num_shingles = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
