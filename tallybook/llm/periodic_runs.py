"""Detect and collapse periodic runs, the spans in which a text repeats the same word sequence.

A run is a maximal span of words with a smallest period q, meaning that words q positions apart are identical.
Short periods are found by comparing the text with itself at each lag. Longer periods are grouped into scales,
each ranging from some q to 1.5 q, and found with minimizers:

1. Every span of 1.5 q words is hashed, and the smallest hash in each window of q / 2 hashes is a minimizer.
2. Three periods contain such a window and its copy one period later, so a run has two equal minimizers one period
   apart. Each covers a full period, so no third equal minimizer lies between them.
3. Consecutive equal minimizers therefore seed every run. Each seed is extended in both directions by comparing words.

The result is exact, and a text of n words takes about log n passes. No text is shuffled.

The same search works on arrays of token ids, which detects repetition in unspaced scripts and in tokenized corpora.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from tallybook.llm.tasks import apply_array_udf, apply_row_udf, sanitize_text
from tallybook.llm.words import lengths_to_offsets, mix64

MIN_WORDS = 24
MIN_REPEATS = 3
# Periods up to this value are scanned directly, as their minimizer windows would be too small to prune anything.
DIRECT_LAGS = 11

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add a ``runs`` column listing the runs of at least ``min_words`` words and ``min_repeats`` periods.

    Each run has a 0-based ``start``, a ``length`` and a ``period``, all in words, and runs are sorted by start and
    period. Words are split on ASCII whitespace and compared exactly. Overlapping and nested runs are all listed.
    Only ``text`` is read and it is never truncated, so duplicate rows get identical runs. Null and blank texts have
    no runs, and empty input returns no rows. An existing ``runs`` column is replaced and all others are preserved.
    """
    _validate_min_repeats(min_repeats)
    runs = apply_row_udf(
        lambda batch: _detect_runs(_split_words(batch["text"]), min_words, min_repeats),
        pa.list_(_RUN_TYPE),
    )
    return docs.withColumn("runs", runs)


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Apply ``find_runs`` and remove from ``text`` every word that lies in a run after its first period.

    Each word is removed along with its leading whitespace. Texts without runs, including nulls, are unchanged.
    """
    wrapped_words = array(
        regexp_extract_all(sanitize_text("text"), lit(r"\s*+\S*+"), 0)
    )
    collapsed = transform(
        wrapped_words, lambda words: array_join(_remove_repeats(words), "")
    )[0]
    cleaned_text = when(size("runs") > 0, collapsed).otherwise(col("text"))
    return find_runs(docs, min_words, min_repeats).withColumn("text", cleaned_text)


def collapse_token_runs(
    docs: DataFrame, min_tokens: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Like ``collapse_runs``, but for the ``ids`` array column, with ``runs`` measured in array elements.

    Elements may be numbers or strings, and null is treated as a regular token. Null and empty arrays have no runs and
    are unchanged. Arrays are never truncated, so duplicate rows get identical results, and empty input returns no
    rows. An existing ``runs`` column is replaced and all others are preserved.
    """
    _validate_min_repeats(min_repeats)
    runs = apply_array_udf(
        "ids",
        lambda arrays: _detect_runs(arrays, min_tokens, min_repeats),
        pa.list_(_RUN_TYPE),
    )
    cleaned_ids = when(size("runs") > 0, _remove_repeats(col("ids"))).otherwise(
        col("ids")
    )
    return docs.withColumn("runs", runs).withColumn("ids", cleaned_ids)


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"minimizers are sure to find a run only if it has {MIN_REPEATS} periods"
        )


def _remove_repeats(words: Column) -> Column:
    def sorted_boundaries(field: str) -> Column:
        return sort_array(
            transform("runs", lambda run: (run["start"] + run[field]).cast("int"))
        )

    # With repeat starts and ends both sorted, no repeat covers the gap between end n - 1 and start n, so keep it.
    keep_starts = array_prepend(sorted_boundaries("length"), 0)
    keep_stops = array_append(sorted_boundaries("period"), size(words))
    return flatten(
        zip_with(
            keep_starts,
            keep_stops,
            lambda start, stop: F.slice(
                words, start + 1, greatest(stop, start) - start
            ),
        )
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))


def _detect_runs(texts: pa.ListArray, min_words: int, min_repeats: int) -> pa.Array:
    word_counts = texts.value_lengths().fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    offsets = lengths_to_offsets(word_counts)
    codes = texts.flatten().dictionary_encode(null_encoding="encode").indices.to_numpy()
    # Give the same word a different id in each text, so that runs cannot cross text boundaries.
    words = codes.astype(np.int64) * len(texts) + text_indices

    def filter_by_length(spans: np.ndarray) -> np.ndarray:
        starts, periods, stops = spans.T
        return spans[stops - starts >= np.maximum(min_words, min_repeats * periods)]

    scanned_spans = (
        filter_by_length(_find_runs_at_lag(words, lag))
        for lag in range(1, DIRECT_LAGS + 1)
    )
    seeded_spans = np.array(
        [
            _extend_seed(words, *seed)
            for seed in _generate_seeds(words, word_counts[text_indices])
        ],
        np.int64,
    ).reshape(-1, 3)
    candidates = np.unique(
        np.vstack([*scanned_spans, filter_by_length(seeded_spans)]), axis=0
    )
    # Multiples of a run's period yield the same span. Deduplicate, keeping the smallest period, which sorts first.
    starts, periods, stops = candidates[
        np.sort(np.unique(candidates[:, ::2], axis=0, return_index=True)[1])
    ].T
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices[starts]], stops - starts, periods],
        type=_RUN_TYPE,
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs)


def _find_runs_at_lag(words: np.ndarray, lag: int) -> np.ndarray:
    boundaries = np.flatnonzero(
        np.diff(words[lag:] == words[:-lag], prepend=False, append=False)
    )
    return np.column_stack(
        [boundaries[::2], np.full(len(boundaries) // 2, lag), boundaries[1::2] + lag]
    )


def _generate_seeds(
    words: np.ndarray, text_lengths: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (position, period) seeds for each scale, skipping texts that are too short for three periods."""
    positions = np.arange(len(words))
    hashes = mix64(words.view(np.uint64) + np.uint64(1))
    width = 1
    min_period = DIRECT_LAGS + 1
    while (is_long_enough := text_lengths[positions] >= MIN_REPEATS * min_period).any():
        positions = positions[is_long_enough]
        hashes = hashes[is_long_enough]
        max_period = min_period + min_period // 2
        while step := min(width, max_period - width):
            hashes = mix64(hashes * np.uint64(3) + np.roll(hashes, -step))
            width = width + step

        minimizers = _find_minimizers(hashes, min_period // 2 + 1)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        starts = minimizers[:-1]
        lags = np.diff(minimizers)
        pairs = np.flatnonzero(
            (np.diff(hashes[minimizers]) == 0)
            & (lags >= min_period)
            & (lags <= max_period)
        )
        pairs = pairs[np.lexsort((starts[pairs], lags[pairs]))]
        # Overlapping pairs with the same lag belong to the same run, which needs only one seed.
        pairs = pairs[
            (np.diff(lags[pairs], prepend=0) != 0)
            | (np.diff(starts[pairs], prepend=0) > width)
        ]
        yield from zip(positions[starts[pairs]].tolist(), lags[pairs].tolist())
        min_period = max_period + 1


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum hash. Positions are packed into the hashes' low bits."""
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima & position_mask).view(np.int64)
    return positions[np.diff(positions, prepend=-1) != 0]


def _extend_seed(words: np.ndarray, position: int, period: int) -> tuple[int, int, int]:
    left_extension = _common_prefix_length(
        words[:position][::-1], words[: position + period][::-1]
    )
    return (
        position - left_extension,
        period,
        position
        + period
        + _common_prefix_length(words[position + period :], words[position:]),
    )


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the length of the common prefix. Block sizes double, so the cost is proportional to the result."""
    start = 0
    while start < len(shorter):
        stop = min(2 * start + 256, len(shorter))
        if len(mismatches := np.flatnonzero(shorter[start:stop] != longer[start:stop])):
            return start + int(mismatches[0])
        start = stop
    return start
