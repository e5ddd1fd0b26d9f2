"""K-means clustering (Lloyd's algorithm) from given initial centres."""

from __future__ import annotations

import numpy as np

from rowloom.cluster.passes import cached_blocks
from rowloom.functions.blocks import as_dense_block
from rowloom.matrix import RowMatrix
from rowloom.operators.local import collect_named_vectors, create_named_vectors


def kmeans(matrix: RowMatrix, initial_centres: RowMatrix, iterations: int) -> RowMatrix:
    """Return the named centres after a fixed number of iterations, with cluster sizes `n` from the last assignment.

    Each record is assigned to the nearest centre, with ties broken by name. The centre of an empty cluster
    is left unchanged. Each iteration is one pass that returns only sums and counts per centre.
    """
    width = matrix.width
    names, centres = collect_named_vectors(initial_centres, width)
    counts = np.zeros(len(names))
    with cached_blocks(
        matrix.keep().rows, lambda batch: as_dense_block(batch, width)
    ) as blocks:
        for _ in range(iterations if names else 0):
            totals = blocks.accumulate(
                _accumulate_cluster_sums, centres, (len(names), width + 1)
            )
            counts = totals[:, -1]
            new_centres = np.divide(
                totals[:, :-1],
                counts[:, None],
                out=centres.copy(),
                where=counts[:, None] > 0,
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
    return create_named_vectors(matrix.spark, names, centres, n=counts.astype(np.int64))


def _accumulate_cluster_sums(
    block: np.ndarray, centres: np.ndarray, totals: np.ndarray
) -> None:
    # Subtract before squaring. Expanding the square causes catastrophic cancellation in columns with a large mean.
    differences = (block - centre for centre in centres)
    assignments = np.argmin(
        [np.einsum("ij,ij->i", difference, difference) for difference in differences],
        axis=0,
    )
    for col_index, column in enumerate(block.T):
        totals[:, col_index] += np.bincount(assignments, column, len(centres))
    totals[:, -1] += np.bincount(assignments, minlength=len(centres))
