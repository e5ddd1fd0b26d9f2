"""Per-task kernels for a band of matrix rows. Dense operands store one vector per array *row*."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rowloom.functions.packing import pack, unpack

# Accumulates each cell's contribution into `totals` in place: `(totals, targets, vectors, sources, values)`.
AddTermsFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], None
]

_ROWS_PER_BLOCK = 1 << 15


def add_products(
    totals: np.ndarray,
    targets: np.ndarray,
    vectors: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
) -> None:
    for total, vector in zip(totals, vectors):
        np.add.at(total, targets, values * vector.take(sources))


def pack_blocks(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, num_rows: int
) -> list[bytes]:
    """Serialize a band's cells into blocks of `_ROWS_PER_BLOCK` rows. Expects local COO indices sorted by row."""
    offsets = rows.searchsorted(
        np.arange(0, num_rows + _ROWS_PER_BLOCK, _ROWS_PER_BLOCK)
    )
    return [
        pack(rows[start:end] % _ROWS_PER_BLOCK, cols[start:end], values[start:end])
        for start, end in pairwise(offsets)
    ]


class RowBand(NamedTuple):
    """A horizontal partition of a matrix. Stores the column ids in use and `pack_blocks` output per column group."""

    row_ids: np.ndarray
    col_ids: dict[int, np.ndarray]
    blocks: dict[int, list[bytes]]

    @property
    def stretches(self) -> list[slice]:
        return [
            slice(start, start + _ROWS_PER_BLOCK)
            for start in range(0, len(self.row_ids), _ROWS_PER_BLOCK)
        ]

    def times(
        self, vectors_by_group: Iterable[tuple[int, np.ndarray]], width: int
    ) -> np.ndarray:
        """Multiply the band by column-indexed vectors, holding only one column group in memory at a time."""
        totals = np.zeros((width, len(self.row_ids)))
        for group, vectors in vectors_by_group:
            for row_slice, (rows, cols, values) in zip(
                self.stretches, map(unpack, self.blocks[group])
            ):
                add_products(totals[:, row_slice], rows, vectors, cols, values)
        return totals

    def row_totals(
        self,
        vectors_by_group: dict[int, np.ndarray],
        add_terms: AddTermsFunction,
        width: int,
    ) -> Iterator[np.ndarray]:
        """For each row block, yield `width` sums per row, accumulated from the cells and column-indexed vectors."""
        for block_index, row_slice in enumerate(self.stretches):
            totals = np.zeros((width, len(self.row_ids[row_slice])))
            for group, vectors in vectors_by_group.items():
                rows, cols, values = unpack(self.blocks[group][block_index])
                add_terms(totals, rows, vectors, cols, values)
            yield totals

    def column_totals(
        self, vectors: np.ndarray, add_terms: AddTermsFunction, width: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each column group, yield `width` sums per column, accumulated from the cells and row-indexed vectors."""
        for group, blocks in self.blocks.items():
            totals = np.zeros((width, len(self.col_ids[group])))
            for row_slice, (rows, cols, values) in zip(
                self.stretches, map(unpack, blocks)
            ):
                add_terms(totals, cols, vectors[:, row_slice], rows, values)
            yield group, totals
