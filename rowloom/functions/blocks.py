"""NumPy views of one Arrow batch of matrix rows, for arithmetic inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def to_dense_block(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to an array of shape `(len(vectors), width)`."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_vector_column(block: np.ndarray) -> pa.ListArray:
    """Convert a 2-D array to a column of vectors. Inverse of `to_dense_block`."""
    num_rows, width = block.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, block.ravel()
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])


def factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the inverse indices. Dictionary encoding avoids sorting the full input."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ids, inverse[encoded.indices.to_numpy()]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices, each costing at most `budget` excluding its last item."""
    starts = run_starts((np.cumsum(costs) - costs) // budget).tolist()
    return (
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(costs)])
    )


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about `max_bytes`, splitting oversized batches such as those with long lists."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in _split_batch_by_size(batch, max_bytes)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


class SparseBlock(NamedTuple):
    """Sparse rows in coordinate (COO) format, sorted by row and column, with duplicate entries summed.

    `slots` indexes into `columns`, the sorted ids of the columns in use, so the cost of a product does
    not depend on the matrix width. Dense operands store one vector per array *row*.
    """

    height: int
    columns: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the block by vectors aligned with `columns`, returning one row-indexed vector for each."""
        return _scatter_products(
            vectors, self.slots, self.values, self.rows, self.height
        )

    def transpose_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the transpose by row-indexed vectors, returning one vector aligned with `columns` for each."""
        return _scatter_products(
            vectors, self.rows, self.values, self.slots, len(self.columns)
        )

    def to_dense(self, width: int) -> np.ndarray:
        dense = np.zeros((self.height, width))
        dense[self.rows, self.columns[self.slots]] = self.values
        return dense


def to_sparse_block(entries: pa.Array, keep_zeros: bool = False) -> SparseBlock:
    flat_entries = entries.flatten()
    columns, col_indices = factorize(flat_entries.field("col_id").to_numpy())
    rows = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    linear_indices = rows * len(columns) + col_indices
    order = np.argsort(linear_indices, kind="stable")
    starts = run_starts(linear_indices[order])
    with np.errstate(invalid="ignore"):
        values = np.add.reduceat(flat_entries.field("value").to_numpy()[order], starts)
    keep_mask = (values != 0) | keep_zeros
    entry_indices = order[starts[keep_mask]]
    return SparseBlock(
        len(entries),
        columns,
        rows[entry_indices],
        col_indices[entry_indices],
        values[keep_mask],
    )


def as_dense_block(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Convert a batch of dense or narrow sparse rows to a dense array."""
    if "vec" in batch.schema.names:
        return to_dense_block(batch["vec"], width)
    return to_sparse_block(batch["entries"]).to_dense(width)


def _split_batch_by_size(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    list_columns = (column for column in batch.columns if pa.types.is_list(column.type))
    sizes = sum(
        (np.diff(column.offsets.to_numpy()) for column in list_columns),
        np.ones(batch.num_rows, np.int64),
    )
    return (
        batch[rows]
        for rows in chunk_by_cost(
            sizes, max(1, sizes.sum() * max_bytes // max(1, batch.nbytes))
        )
    )


def _scatter_products(
    vectors: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    length: int,
) -> np.ndarray:
    result = np.empty((len(vectors), length))
    for index, vector in enumerate(vectors):
        result[index] = np.bincount(targets, values * vector[sources], length)
    return result
