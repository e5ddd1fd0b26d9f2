"""Compute the leading singular values and vectors.

A matrix of cells may be large in both dimensions, so its SVD keeps the left and right vectors distributed. Each
iteration is one pass over the row bands, and only arrays of size O(rank^2) are collected to the driver.
"""

from __future__ import annotations

from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from rowloom.cluster.passes import TASKS_PER_CORE
from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.cluster.sizes import collect_up_to
from rowloom.errors import ConvergenceError
from rowloom.functions.hashing import random_vector
from rowloom.functions.vectors import divide_vector
from rowloom.limits import BROADCAST_BYTES, DOUBLE_BYTES, MODEL_BYTES
from rowloom.matrix import RowMatrix
from rowloom.models.eigen import (
    NOISE_RATIO,
    Eigenpairs,
    gram_operator,
    compute_top_eigenpairs,
    check_basis_memory_limit,
    normalize_signs,
)
from rowloom.models.qr import compute_triangular_factor
from rowloom.operators.layout import collect_row_entries, to_sparse
from rowloom.operators.projection import multiply_by_array
from rowloom.operators.repeated_product import RepeatedProduct

_OVERSAMPLING = 10
_COLLECTED_ENTRY_BYTES = 96
# Rounding errors in a Gram product grow with the square of the condition number.
_MAX_CONDITION_NUMBER = 1e3


class SvdResult(NamedTuple):
    """SVD factors. `left` has one row per row id and `right` has one per column id, both keyed by `row_id`."""

    left: RowMatrix
    singular_values: np.ndarray
    right: RowMatrix


def truncated_svd(
    matrix: RowMatrix, rank: int, tolerance: float = 1e-5, seed: int = 0
) -> Eigenpairs:
    """Return the leading singular values and right vectors, up to the matrix's rank. Each record is one row."""
    check_basis_memory_limit(matrix.spark, matrix.width, rank)
    with gram_operator(
        (matrix if matrix.is_sparse else to_sparse(matrix)).rows
    ) as multiply:
        eigenvalues, eigenvectors = compute_top_eigenpairs(
            multiply, matrix.width, rank, tolerance, seed
        )
    return Eigenpairs(np.sqrt(eigenvalues), normalize_signs(eigenvectors))


def stochastic_svd(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.02,
    seed: int = 0,
    max_iterations: int = 30,
) -> SvdResult:
    """Compute an approximate SVD of distinct cells, with a relative error of about `tolerance` in the singular values.

    Runs randomised subspace iteration (Halko, Martinsson and Tropp, 2011) and raises if the values do not converge.
    Regardless of the tolerance, both factors are orthonormal and `matrix * right == left * singular_values`.
    """
    width = rank + _OVERSAMPLING
    initial_basis = RowMatrix(
        _get_distinct_column_keys(cells).withColumn(
            "vec", random_vector(seed, "row_id", width)
        ),
        width,
    )
    with closing(RepeatedProduct(cells, width)) as product:
        basis, gram_product = initial_basis, _materialize_matrix(
            product.gram_times(initial_basis)
        )
        left_svd = _compute_thin_svd(_select_inner_factors(gram_product))
        for _ in range(max_iterations):
            if left_svd.values.max(
                initial=0.0
            ) <= _MAX_CONDITION_NUMBER * left_svd.values.min(initial=np.inf):
                right_source, right_svd = gram_product, _compute_thin_svd(
                    multiply_by_array(
                        _select_column_sums(gram_product), left_svd.scaling
                    )
                )
            else:
                right_source = _materialize_matrix(
                    product.gram_times(multiply_by_array(basis, left_svd.scaling))
                )
                right_svd = _compute_thin_svd(_select_column_sums(right_source))
                delete_scratch_tables(gram_product.rows)
            delete_scratch_tables(basis.rows)
            basis = _materialize_matrix(right_svd.vectors())
            delete_scratch_tables(right_source.rows)
            gram_product = _materialize_matrix(product.gram_times(basis))
            left_svd = _compute_thin_svd(_select_inner_factors(gram_product))
            singular_values = left_svd.values[:rank]
            if np.all(
                singular_values - right_svd.values[: len(singular_values)]
                <= tolerance / 4 * singular_values
            ):
                delete_scratch_tables(gram_product.rows)
                left_vectors = _materialize_matrix(
                    product.times(multiply_by_array(basis, left_svd.scaling[:, :rank]))
                )
                return SvdResult(
                    left_vectors,
                    singular_values,
                    multiply_by_array(basis, left_svd.rotation[:, :rank]),
                )
    raise ConvergenceError(
        f"the singular values did not settle to {tolerance} in {max_iterations} iterations"
    )


def power_iteration(cells: DataFrame, iterations: int) -> DataFrame:
    """Return the `loading` of each `col_id` in the dominant right singular vector, and the `singular_value`.

    Starting from all ones, the vector is multiplied by the Gram matrix and scaled to unit norm for a fixed
    number of iterations. A vector that becomes zero stays zero.
    """
    column_ids = _collect_column_ids(cells, iterations + 1)
    if column_ids is None:
        return _power_iteration_in_bands(cells, iterations)
    vector = np.ones((1, len(column_ids)))
    with gram_operator(collect_row_entries(cells), column_ids) as multiply:
        for _ in range(iterations):
            vector = multiply(vector)
            vector /= np.linalg.norm(vector) or 1.0
        singular_value = float(np.sqrt(max(0.0, np.vdot(vector, multiply(vector)))))
    loadings = cells.sparkSession.createDataFrame(
        pa.table({"col_id": column_ids, "loading": vector[0]})
    )
    return loadings.withColumn("singular_value", lit(singular_value))


def _collect_column_ids(cells: DataFrame, num_passes: int) -> np.ndarray | None:
    """Collect the column ids in ascending order, or return None if vectors of that length are too large to collect.

    Each task must hold a full row and a few such vectors in memory, and returns one vector per pass.
    """
    spark = cells.sparkSession
    result_bytes_per_column = (
        num_passes
        * TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        * DOUBLE_BYTES
    )
    max_columns = min(
        MODEL_BYTES.of(spark) // _COLLECTED_ENTRY_BYTES,
        BROADCAST_BYTES.of(spark) // result_bytes_per_column,
    )
    table = collect_up_to(cells.select("col_id").distinct(), max_columns)
    return None if table is None else np.sort(table["col_id"].to_numpy())


def _power_iteration_in_bands(cells: DataFrame, iterations: int) -> DataFrame:
    vector = RowMatrix(
        _get_distinct_column_keys(cells).withColumn("vec", array(lit(1.0))), 1
    )
    gram_product = vector
    with closing(RepeatedProduct(cells, 1)) as product:
        for _ in range(iterations):
            previous_product, gram_product = gram_product, _materialize_matrix(
                _select_column_sums(product.gram_times(vector))
            )
            delete_scratch_tables(previous_product.rows)
            vector = gram_product.with_rows(
                gram_product.rows.withColumn(
                    "vec",
                    divide_vector(
                        col("vec"), lit(_compute_l2_norm(gram_product) or 1.0)
                    ),
                )
            )
        singular_value = _compute_l2_norm(product.times(vector))
    return vector.rows.select(
        col("row_id").alias("col_id"),
        col("vec")[0].alias("loading"),
        lit(singular_value).alias("singular_value"),
    )


class _ThinSvd(NamedTuple):
    """A narrow matrix with its singular values and right singular vectors (as columns), truncated to its rank."""

    table: RowMatrix
    values: np.ndarray
    rotation: np.ndarray

    @property
    def scaling(self) -> np.ndarray:
        """The right multiplier that transforms the matrix into its left singular vectors."""
        return self.rotation / self.values

    def vectors(self) -> RowMatrix:
        return multiply_by_array(self.table, self.scaling)


def _compute_thin_svd(matrix: RowMatrix) -> _ThinSvd:
    _, singular_values, right_vectors = np.linalg.svd(compute_triangular_factor(matrix))
    is_significant = singular_values > np.sqrt(NOISE_RATIO) * singular_values.max(
        initial=0.0
    )
    return _ThinSvd(
        matrix, singular_values[is_significant], right_vectors[is_significant].T
    )


def _select_column_sums(gram_product: RowMatrix) -> RowMatrix:
    return gram_product.with_rows(gram_product.rows.where(col("row_id").isNotNull()))


def _select_inner_factors(gram_product: RowMatrix) -> RowMatrix:
    return gram_product.with_rows(gram_product.rows.where(col("row_id").isNull()))


def _get_distinct_column_keys(cells: DataFrame) -> DataFrame:
    return cells.select(col("col_id").alias("row_id")).distinct()


def _materialize_matrix(matrix: RowMatrix) -> RowMatrix:
    return matrix.with_rows(materialize(matrix.rows, "vectors"))


def _compute_l2_norm(column_vector: RowMatrix) -> float:
    return (
        column_vector.rows.selectExpr("sqrt(sum(vec[0] * vec[0]))").collect()[0][0]
        or 0.0
    )
