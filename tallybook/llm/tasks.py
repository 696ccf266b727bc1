"""Arrow UDF helpers for running Python in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type

from tallybook.workspace import ship_package

CHUNK_BYTES = 1 << 20
CHUNK_TOKENS = 1 << 18
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    text: Column | str,
    func: Callable[[list[str]], Iterable],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts as an Arrow UDF. It must return one value per text.

    Each task has its own copy of ``func``, so it can keep state across chunks.
    """
    _prepare_session()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _chunk_by_bytes(texts, chunk_bytes):
                yield pa.array(func(texts[row_slice].to_pylist()), return_type)

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        sanitize_text(text)
    )


def apply_row_udf(
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: pa.DataType,
    **extra_columns: Column
) -> Column:
    """Like ``apply_text_udf``, but ``func`` receives Arrow record batches of ``text`` and the extra columns."""
    _prepare_session()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for row_slice in _chunk_by_bytes(batch["text"]):
                yield func(batch[row_slice])

    input_struct = struct(
        sanitize_text("text").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items())
    )
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        input_struct
    )


def apply_array_udf(
    arrays: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Like ``apply_row_udf``, but for a nullable column of token arrays."""
    _prepare_session()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _chunk_by_size(
                batch.value_lengths().fill_null(0), CHUNK_TOKENS
            ):
                yield func(batch[row_slice])

    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(arrays)


def map_chunks(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over size-bounded chunks of a DataFrame with a ``text`` column."""
    _prepare_session()
    return docs.withColumn("text", sanitize_text("text")).mapInArrow(
        lambda batches: func(
            batch[row_slice]
            for batch in batches
            for row_slice in _chunk_by_bytes(batch["text"])
        ),
        schema,
    )


def count_codes(
    docs: DataFrame, extract_codes: Callable[[list[str]], np.ndarray], num_codes: int
) -> np.ndarray:
    """Count occurrences of each code in ``[0, num_codes)`` across all texts. Each task shuffles at most ``num_codes`` rows."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_codes, np.int64)
        for chunk in chunks:
            counts += np.bincount(
                extract_codes(chunk["text"].to_pylist()), minlength=num_codes
            )
        observed_codes = np.flatnonzero(counts)
        yield pa.record_batch({"code": observed_codes, "n": counts[observed_codes]})

    totals = (
        map_chunks(docs.select("text"), count_partition, "code bigint, n bigint")
        .groupBy("code")
        .sum("n")
        .toArrow()
    )
    histogram = np.zeros(num_codes, np.int64)
    histogram[totals[0].to_numpy()] = totals[1].to_numpy()
    return histogram


def _prepare_session() -> None:
    """Ship the package to executors and set a small Arrow batch size, unless one is already configured.

    Several copies of each batch are held off-heap, where executors have little memory.
    """
    ship_package()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return _chunk_by_size(pc.binary_length(texts), chunk_bytes)


def _chunk_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    start = 0
    while start < len(sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, offset + limit, side="right")),
        )
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()
