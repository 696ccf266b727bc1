"""A small decision tree classifier that is evaluated as a SQL CASE expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    feature: int
    threshold: float
    at_most: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree greedily, pruning subtrees that save fewer than ``min_leaf_size`` errors per added leaf. Ties predict True."""

    def build_subtree(indices: np.ndarray, depth: int) -> tuple[Tree, int]:
        positives = int(labels[indices].sum())
        leaf = 2 * positives >= len(indices)
        errors = min(positives, len(indices) - positives)
        if (
            depth == max_depth
            or errors < min_leaf_size
            or not (
                split := find_best_split(
                    features[indices], labels[indices], min_leaf_size
                )
            )
        ):
            return leaf, errors
        is_left = features[indices, split[0]] <= split[1]
        (left, left_cost), (right, right_cost) = build_subtree(
            indices[is_left], depth + 1
        ), build_subtree(indices[~is_left], depth + 1)
        cost = left_cost + right_cost + min_leaf_size
        return (Split(*split, left, right), cost) if cost <= errors else (leaf, errors)

    return build_subtree(np.arange(len(labels)), 0)[0]


def find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize impurity, the geometric mean of class counts summed over both children.

    Compared with Gini impurity, this favors splits that produce a pure child, which keeps the tree small.
    """
    candidates = []
    for feature, values in enumerate(features.T):
        order = np.argsort(values, kind="stable")
        values = values[order]
        cum_positives = np.cumsum(labels[order])
        left_sizes = np.flatnonzero(np.diff(values)) + 1
        if len(
            left_sizes := left_sizes[
                (left_sizes >= min_leaf_size)
                & (left_sizes <= len(values) - min_leaf_size)
            ]
        ):
            left_positives = cum_positives[left_sizes - 1]
            right_positives = cum_positives[-1] - cum_positives[left_sizes - 1]
            impurities = np.sqrt(
                left_positives * (left_sizes - left_positives)
            ) + np.sqrt(right_positives * (len(values) - left_sizes - right_positives))
            split_index = left_sizes[impurities.argmin()]
            candidates.append(
                (
                    impurities.min(),
                    feature,
                    float(values[split_index - 1] + values[split_index]) / 2,
                )
            )
    return min(candidates)[1:] if candidates else None


def predict(tree: Tree, features: Sequence[Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict(tree.at_most, features)).otherwise(
        predict(tree.above, features)
    )
