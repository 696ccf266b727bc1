"""Randomized SVD for the leading right singular vectors of a sparse document-term matrix.

The matrix is never materialized. In each pass, every task builds its own rows ``A`` and accumulates ``A' A Q`` for a
thin matrix ``Q``, and Spark sums the partial products. See Halko, Martinsson and Tropp, "Finding Structure with
Randomness" (2011), for the subspace iteration and the final Nystrom step, which avoids an extra pass.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallybook.llm.tasks import map_chunks
from tallybook.llm.words import lengths_to_offsets

OVERSAMPLING = 8
_CACHE_BLOCK_ROWS = 256
_RUN_ROWS = 64


class SparseRows(NamedTuple):
    """A sparse matrix whose row ``i`` has ``row_weights[i] * column_weights[c]`` in each column ``c`` of ``columns[i]``.

    Column 0 is reserved for padding and must have weight 0.
    """

    columns: np.ndarray
    row_weights: np.ndarray
    column_weights: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        weighted = np.multiply(dense, self.column_weights[:, None], dtype=np.float32)
        return _sum_selected_rows(weighted, self.columns) * self.row_weights[
            :, None
        ].astype(np.float32)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``A' A dense``. The transpose stores each column's 1-based row indices in fixed-length runs."""
        projected = np.pad(
            self.times(dense) * self.row_weights[:, None].astype(np.float32),
            [(1, 0), (0, 0)],
        )
        nonzero_indices = np.flatnonzero(self.columns)
        nonzero_indices = nonzero_indices[
            np.argsort(self.columns.take(nonzero_indices), kind="stable")
        ]
        counts = np.bincount(self.columns.take(nonzero_indices), minlength=len(dense))
        run_offsets = lengths_to_offsets(counts // _RUN_ROWS + 1)
        transposed = np.zeros((run_offsets[-1], _RUN_ROWS), np.int32)
        positions = np.arange(len(nonzero_indices)) + np.repeat(
            (_RUN_ROWS * run_offsets - lengths_to_offsets(counts))[:-1], counts
        )
        transposed.put(positions, nonzero_indices // self.columns.shape[1] + 1)
        run_sums = _sum_selected_rows(projected, transposed)
        product = run_sums[run_offsets[:-1]]
        for column in np.flatnonzero(counts > _RUN_ROWS).tolist():
            product[column] = run_sums[
                run_offsets[column] : run_offsets[column + 1]
            ].sum(axis=0)
        return product * self.column_weights[:, None]


def compute_right_singular_vectors(
    corpora: Sequence[tuple[DataFrame, Callable[[list[str]], SparseRows]]],
    num_features: int,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values and right singular vectors (as columns) of the vectorized corpora."""
    sketch = np.random.default_rng(seed).standard_normal(
        (num_features, min(rank + OVERSAMPLING, num_features))
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q.astype(np.float32)
        sketch = sum(
            _multiply_corpus_gram(docs, vectorize, basis) for docs, vectorize in corpora
        )

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return singular_values[:rank], singular_vectors[:, :rank].astype(np.float32)


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of ``indices``. Matrix row 0 is zero padding and is mostly skipped."""
    order = np.argsort(np.count_nonzero(indices, axis=1))
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    for block_rows in np.split(
        order, range(_CACHE_BLOCK_ROWS, len(order), _CACHE_BLOCK_ROWS)
    ):
        index_columns = np.sort(indices[block_rows], axis=1).T
        block_sums = np.zeros((len(block_rows), matrix.shape[1]), np.float32)
        for index_column in index_columns[index_columns.any(axis=1)].astype(np.intp):
            block_sums += matrix.take(index_column, axis=0)
        sums[block_rows] = block_sums
    return sums


def _multiply_corpus_gram(
    docs: DataFrame, vectorize: Callable[[list[str]], SparseRows], dense: np.ndarray
) -> np.ndarray:
    num_columns = dense.shape[1]

    def multiply_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(dense.shape)
        for chunk in chunks:
            product += vectorize(chunk["text"].to_pylist()).gram_times(dense)
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        cells = pa.array(
            list(product[nonzero_rows].astype(np.float32)), pa.list_(pa.float32())
        )
        yield pa.record_batch({"term": nonzero_rows, "cells": cells})

    sums = (
        map_chunks(
            docs.select("text"), multiply_partition, "term bigint, cells array<float>"
        )
        .groupBy("term")
        .agg(
            expr(
                f"array({', '.join(f'sum(cells[{i}])' for i in range(num_columns))})"
            ).alias("cells")
        )
        .toArrow()
    )
    product = np.zeros(dense.shape)
    product[sums["term"].to_numpy()] = (
        sums["cells"].combine_chunks().flatten().to_numpy().reshape(-1, num_columns)
    )
    return product
