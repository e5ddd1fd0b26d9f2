"""Project rows into a low-dimensional space. None of these operators shuffles the rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from rowloom.cluster.tasks import map_vectors
from rowloom.errors import ShapeError
from rowloom.functions.blocks import to_dense_block, to_sparse_block
from rowloom.functions.hashing import random_signs
from rowloom.limits import require_fits_in_task_memory
from rowloom.matrix import RowMatrix
from rowloom.operators.centering import center_columns, subtract_vector
from rowloom.operators.layout import to_sparse
from rowloom.operators.local import create_labelled_vectors, collect_single_vector
from rowloom.operators.means import compute_group_means
from rowloom.operators.scoring import dot_products


def project_rows(
    matrix: RowMatrix, basis: RowMatrix, mean: RowMatrix | ArrayLike | None = None
) -> DataFrame:
    """Score `x - mean` against each named basis vector. `mean` defaults to the column means.

    To preserve sparsity, sparse rows are scored uncentered, with the negated score of the mean as the intercept.
    """
    basis = basis.keep("name")
    if not matrix.is_sparse:
        return dot_products(
            center_columns(matrix) if mean is None else subtract_vector(matrix, mean),
            basis,
        )
    if mean is None:
        mean_row = compute_group_means(matrix).keep()
    else:
        mean_row = to_sparse(
            create_labelled_vectors(
                matrix.spark, collect_single_vector(mean, matrix.width)[None]
            )
        )
    intercepts_df = dot_products(mean_row, basis).selectExpr(
        "name", "-score AS intercept"
    )
    return dot_products(matrix, basis.with_rows(basis.rows.join(intercepts_df, "name")))


def multiply_by_array(matrix: RowMatrix, array: np.ndarray) -> RowMatrix:
    """Return the dense rows `x * array`. The array must have `matrix.width` rows and fit in task memory."""
    if len(array) != matrix.width:
        raise ShapeError(
            f"the array has {len(array)} rows, but the matrix is {matrix.width} wide"
        )
    require_fits_in_task_memory(matrix.spark, array.size, "the array to multiply by")
    return _multiply(matrix, lambda col_ids: array[col_ids], array.shape[1])


def random_projection(matrix: RowMatrix, width: int, seed: int = 0) -> RowMatrix:
    """Multiply by a random matrix of equally likely signs, scaled to preserve norms (Achlioptas, 2003).

    The signs are hashed from the column id and the seed, so the random matrix is never stored or
    transferred, and is identical across records, tasks and runs.
    """
    return _multiply(
        matrix,
        lambda col_ids: random_signs(col_ids, width, seed) / np.sqrt(width),
        width,
    )


def _multiply(
    matrix: RowMatrix,
    get_factor_rows: Callable[[np.ndarray], np.ndarray],
    result_width: int,
) -> RowMatrix:
    width = matrix.width

    def multiply_dense(batch: pa.RecordBatch) -> np.ndarray:
        return to_dense_block(batch["vec"], width) @ get_factor_rows(np.arange(width))

    def multiply_sparse(batch: pa.RecordBatch) -> np.ndarray:
        block = to_sparse_block(batch["entries"])
        return block.times(np.ascontiguousarray(get_factor_rows(block.columns).T)).T

    return map_vectors(
        matrix, multiply_sparse if matrix.is_sparse else multiply_dense, result_width
    )
