"""A text quality classifier based on zstandard dictionary compression.

One dictionary is trained on text labelled good and one on text labelled bad. The per-byte difference between
the two compressed sizes is calibrated into a probability using out-of-fold features.
Highly repetitive text gains nothing from either dictionary, so the calibrator also uses
the text's length and its compression ratio without a dictionary.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallybook.llm.tasks import apply_text_udf
from tallybook.llm.training import PlattCalibrator, sample_labelled_docs
from tallybook.workspace import materialize

DICTIONARY_BYTES = 110 << 10
# Compress in independent segments, because on long input the compressor's own history outweighs the dictionary.
SEGMENT_BYTES = 4 << 10
COMPRESSION_LEVEL = 3
NUM_FOLDS = 4
# Added to the text length so that a few bytes cannot dominate the score of a short text.
_SMOOTHING_BYTES = 256
# Approximate overhead of a compressed frame.
_FRAME_BYTES = 32
_SENTENCE = re.compile(rb"[^.\n]*[.\n]?")


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on good and bad texts."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, texts: np.ndarray, is_good: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries to the same size, since a larger one would compress any text better."""
        cleaned_texts = _remove_boilerplate(texts)
        class_samples = [
            _select_training_samples(
                texts[is_good == label], cleaned_texts[is_good == label]
            )
            for label in (True, False)
        ]
        dict_size = min(
            DICTIONARY_BYTES,
            *(sum(map(len, samples)) // 2 for samples in class_samples),
        )
        return cls(
            *(_train_dictionary(samples, dict_size) for samples in class_samples)
        )

    def measures(self, texts: list[bytes] | np.ndarray) -> np.ndarray:
        """Compute three features for each text.

        The features are the per-byte saving of the good dictionary over the bad one, the compression ratio without
        a dictionary, and the log length. Long texts are split into equal segments and all sizes are averaged over them.
        """
        segmented_texts = [_split_segments(text) for text in texts]
        good_sizes, bad_sizes, baseline_sizes = (
            _mean_compressed_sizes(segmented_texts, dictionary)
            for dictionary in (self.good, self.bad, b"")
        )
        lengths = np.array(
            [
                len(text) / len(segments)
                for text, segments in zip(texts, segmented_texts)
            ]
        )
        framed_lengths = lengths + _FRAME_BYTES
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / (lengths + _SMOOTHING_BYTES),
                baseline_sizes / framed_lengths,
                np.log(framed_lengths),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: PlattCalibrator

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is good. Null and blank texts score 0."""
        return apply_text_udf(text, self._scores, pa.float64())

    def _scores(self, texts: list[str]) -> np.ndarray:
        scores = self.calibration.probability(
            self.dictionaries.measures([text.encode() for text in texts])
        )
        return np.where([bool(text.strip()) for text in texts], scores, 0.0)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 32 << 20
) -> QualityModel:
    """Fit a quality model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    The training sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` bytes. Null and conflicting
    labels are ignored and texts are deduplicated. Without labels, every non-blank text scores 0.5.
    """
    texts, is_good = _collect_sample(
        sample_labelled_docs(docs, labels, "quality", max_rows), max_bytes
    )
    pa.default_memory_pool().release_unused()
    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % NUM_FOLDS
    features = np.zeros((len(texts), 3))
    for fold in range(NUM_FOLDS):
        held_out = folds == fold
        features[held_out] = CompressionDictionaries.build(
            texts[~held_out], is_good[~held_out]
        ).measures(texts[held_out])
    return QualityModel(
        CompressionDictionaries.build(texts, is_good),
        PlattCalibrator.fit(features, is_good),
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if ``score >= threshold`` and 0 otherwise.

    Only ``text`` is read, so duplicate rows get equal scores. Existing columns with these names are replaced.
    Empty input returns no rows.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _collect_sample(
    sample_df: DataFrame, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect texts and labels in hash order up to ``max_bytes``, skipping texts over 10% of that budget."""
    sample_df = materialize(
        sample_df.withColumns(
            {"place": xxhash64("text", "label"), "size": octet_length("text")}
        ).filter(col("size") <= max_bytes // 10)
    )
    # The unpartitioned window is safe: it processes only two numbers per row of a bounded sample.
    cumulative_size_df = sample_df.select(
        "place", F.sum("size").over(Window.orderBy("place")).alias("filled")
    )
    within_budget_df = sample_df.join(
        broadcast(cumulative_size_df.filter(col("filled") <= max_bytes)),
        "place",
        "semi",
    )
    table = within_budget_df.toArrow().sort_by("place")
    return table["text"].cast(pa.binary()).to_numpy(), table["label"].to_numpy().astype(
        bool
    )


def _remove_boilerplate(texts: np.ndarray) -> np.ndarray:
    """Remove sentences that occur in multiple texts, since they would favour whichever dictionary includes them."""
    doc_freq = Counter(
        sentence for text in texts for sentence in set(_SENTENCE.findall(text))
    )
    sentence_lists = map(_SENTENCE.findall, texts)
    return np.array(
        [
            b"".join(sentence for sentence in sentences if doc_freq[sentence] == 1)
            for sentences in sentence_lists
        ],
        object,
    )


def _select_training_samples(
    texts: np.ndarray, cleaned_texts: np.ndarray
) -> list[bytes]:
    """Return a class's cleaned texts, or the originals if it is mostly boilerplate, which is then the signal."""
    is_boilerplate = 4 * sum(map(len, cleaned_texts)) < sum(map(len, texts))
    return [text for text in (texts if is_boilerplate else cleaned_texts) if text]


def _train_dictionary(samples: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to a raw-content dictionary.
        return b"".join(samples)[:dict_size]


def _split_segments(text: bytes) -> list[bytes]:
    num_segments = len(text) // SEGMENT_BYTES + 1
    return [
        text[len(text) * i // num_segments : len(text) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]


def _mean_compressed_sizes(
    segmented_texts: list[list[bytes]], dictionary: bytes
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array(
        [
            sum(map(len, map(compressor.compress, segments))) / len(segments)
            for segments in segmented_texts
        ]
    )
