"""Thin QR factorisation of a tall matrix using TSQR (Demmel, Grigori, Hoemmen and Langou, 2012)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowloom.cluster.passes import tree_aggregate
from rowloom.functions.blocks import as_dense_block
from rowloom.matrix import RowMatrix
from rowloom.operators.projection import multiply_by_array

# Thresholds on the smallest singular value of the matrix after scaling its columns to unit norm.
_LINEAR_DEPENDENCE_THRESHOLD = 1e-12
_REFINEMENT_THRESHOLD = 1e-3


class ThinQR(NamedTuple):
    q: RowMatrix
    upper: np.ndarray


def compute_triangular_factor(matrix: RowMatrix) -> np.ndarray:
    """Compute the square upper-triangular factor R, with a non-negative diagonal, in one scan.

    Each batch is factorised, then the factors are stacked and factorised again. Unlike forming the Gram
    matrix, this does not square the condition number.
    """
    width = matrix.width

    def compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack(blocks), mode="r")

    upper = np.zeros((width, width))
    r_factor = tree_aggregate(
        matrix.keep().rows,
        lambda batch: compute_r_factor(as_dense_block(batch, width)),
        compute_r_factor,
        width * width,
    )
    if r_factor is not None:
        upper[: len(r_factor)] = r_factor
    return upper * np.where(upper.diagonal() < 0, -1.0, 1.0)[:, None]


def orthonormalize(matrix: RowMatrix) -> ThinQR | None:
    """Return the thin QR factors with `q * upper == matrix`, or None if the columns are linearly dependent."""
    upper = compute_triangular_factor(matrix)
    column_norms = np.linalg.norm(upper, axis=0)
    if not matrix.width or not column_norms.all():
        return None
    min_singular_value = np.linalg.svd(upper / column_norms, compute_uv=False)[-1]
    if min_singular_value < _LINEAR_DEPENDENCE_THRESHOLD:
        return None
    q = multiply_by_array(matrix, np.linalg.inv(upper))
    if min_singular_value < _REFINEMENT_THRESHOLD:
        correction = compute_triangular_factor(q)
        return ThinQR(
            multiply_by_array(q, np.linalg.inv(correction)), correction @ upper
        )
    return ThinQR(q, upper)
