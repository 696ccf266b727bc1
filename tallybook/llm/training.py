"""Shared classifier training utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tallybook.llm.tasks import sanitize_text


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows of ``text`` and boolean ``label``.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped.
    """
    consistent_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("lowest"), F.max(label_col).alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", (col("highest") == 1).alias("label"))
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .select("text", "label")
        .distinct()
    )


class PlattCalibrator(NamedTuple):
    """Platt scaling: a logistic regression that maps a few raw features to the probability of the positive class."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.03
    ) -> PlattCalibrator:
        """Fit by Newton's method. The model predicts 0.5 if there are no rows, and a constant if there is only one class."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        num_positives = labels.sum()
        # Label smoothing keeps the weights finite when the classes are linearly separable.
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        inputs = np.column_stack([np.ones(len(labels)), (features - mean) / std])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + l2_penalty * weights @ weights / 2

        weights = np.zeros(inputs.shape[1])
        for _ in range(30):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, inputs.T @ (targets - probs) - l2_penalty * weights
            )
            weights = min(
                (weights + step * step_size for step_size in (1, 0.25, 0.05)), key=loss
            )
        return cls(weights[1:] / std, weights[0] - weights[1:] @ (mean / std))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.weights).sum(axis=1) + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
