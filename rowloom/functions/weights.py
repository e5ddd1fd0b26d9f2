"""Named weight vectors held in task memory, and the kernels that score batches of rows against them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowloom.functions.blocks import (
    concatenated_ranges,
    to_dense_block,
    run_starts,
    to_sparse_block,
)

# Score each batch in slices of about this many scores, so memory does not grow with the number of weight vectors.
_SCORES_PER_SLICE = 1 << 19


class WeightSet:
    """Weight vectors sorted by name, from a table with `name`, `intercept` and the same vector columns as the rows."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("name")
        self.names: pa.Array = table["name"].combine_chunks()
        self._intercepts = table["intercept"].to_numpy()
        if "vec" in table.column_names:
            self._scorer = _DenseScorer(table["vec"].combine_chunks(), width)
        else:
            self._scorer = _SparseScorer(table["entries"].combine_chunks())

    def score(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield slices of the batch, each with its (rows, names) score matrix. An empty weight set yields nothing."""
        if len(self.names):
            rows_per_slice = max(1, _SCORES_PER_SLICE // len(self.names))
            for start in range(0, batch.num_rows, rows_per_slice):
                rows = batch.slice(start, rows_per_slice)
                scores = self._scorer(rows)
                scores += self._intercepts
                yield rows, scores


def top_k_indices_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top `k` scores, highest first, breaking ties by the smaller index."""
    remaining = np.maximum(scores, np.finfo(float).min)
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.intp)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[np.arange(len(scores)), top_indices[:, rank]] = -np.inf
    return top_indices


def top_k_ids_per_column(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's top `k` distinct ids and their maximum scores, breaking ties by the smaller id."""
    order = np.argsort(ids)
    starts = run_starts(ids[order])
    max_scores = np.maximum.reduceat(scores[order], starts)
    top_indices = np.argsort(
        np.where(np.isnan(max_scores), -np.inf, -max_scores), axis=0, kind="stable"
    )[:k]
    return ids[order[starts]][top_indices], np.take_along_axis(
        max_scores, top_indices, axis=0
    )


class _DenseScorer:
    def __init__(self, vectors: pa.Array, width: int):
        # Deduplicate the vectors so that identical ones tie exactly, regardless of BLAS summation order.
        self._distinct, self._copies = np.unique(
            to_dense_block(vectors, width), axis=0, return_inverse=True
        )

    def __call__(self, rows: pa.RecordBatch) -> np.ndarray:
        block = to_dense_block(rows["vec"], self._distinct.shape[1])
        return (block @ self._distinct.T).take(self._copies.ravel(), axis=1)


class _SparseScorer:
    """An inverted index from column to weights. Only columns that are non-zero on both sides are multiplied."""

    def __init__(self, entries: pa.Array):
        weights = to_sparse_block(entries)
        order = np.argsort(weights.slots, kind="stable")
        self._count = weights.height
        self._columns = weights.columns[weights.slots[order]]
        self._owners = weights.rows[order]
        self._values = weights.values[order]

    def __call__(self, rows: pa.RecordBatch) -> np.ndarray:
        block = to_sparse_block(rows["entries"])
        match_starts = np.searchsorted(self._columns, block.columns, side="left")[
            block.slots
        ]
        match_counts = (
            np.searchsorted(self._columns, block.columns, side="right")[block.slots]
            - match_starts
        )
        weight_indices = concatenated_ranges(match_starts, match_counts)
        score_indices = (
            np.repeat(block.rows * self._count, match_counts)
            + self._owners[weight_indices]
        )
        products = np.repeat(block.values, match_counts) * self._values[weight_indices]
        scores = np.bincount(score_indices, products, block.height * self._count)
        return scores.astype(float, copy=False).reshape(block.height, self._count)
