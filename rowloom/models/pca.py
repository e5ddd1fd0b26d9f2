"""Principal component analysis (PCA): fitting, projection and ranking rows by reconstruction error."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from rowloom.cluster.tasks import map_vectors
from rowloom.functions.blocks import as_dense_block, to_dense_block
from rowloom.matrix import RowMatrix
from rowloom.models.eigen import (
    NOISE_RATIO,
    gram_operator,
    compute_top_eigenpairs,
    check_basis_memory_limit,
    normalize_signs,
)
from rowloom.operators.centering import subtract_vector
from rowloom.operators.covariance import compute_column_moments, compute_moments
from rowloom.operators.layout import to_sparse
from rowloom.operators.projection import multiply_by_array

# Round errors to this many decimals for ranking, so that summation order cannot affect tie-breaking.
ERROR_DECIMALS = 6


class PrincipalComponents(NamedTuple):
    """Unit vectors as the rows of `components`, by descending sample variance. Empty for fewer than two records."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit_pca(matrix: RowMatrix, count: int) -> PrincipalComponents:
    """Fit exact PCA from the covariance matrix, computed in one scan. Intended for narrow matrices."""
    moments = compute_moments(matrix)
    if moments is None or moments.n < 2:
        return _build_empty_model(
            np.zeros(matrix.width) if moments is None else moments.mean
        )
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    components = normalize_signs(eigenvectors.T[::-1][:count])
    return PrincipalComponents(
        moments.mean,
        components,
        variances[::-1][:count].clip(0),
        moments.covariance.trace(),
    )


def fit_stochastic_pca(
    matrix: RowMatrix, count: int, tolerance: float = 0.02, seed: int = 0
) -> PrincipalComponents:
    """Fit approximate PCA on a wide sparse matrix without materialising its centred rows or covariance matrix.

    Variances are exact for the returned vectors and within about `tolerance` of the true eigenvalues.
    Components beyond the rank of the covariance matrix are omitted.
    """
    check_basis_memory_limit(matrix.spark, matrix.width, count)
    matrix = matrix if matrix.is_sparse else to_sparse(matrix)
    moments = compute_column_moments(matrix)
    if moments is None or moments.n < 2:
        return _build_empty_model(
            np.zeros(matrix.width) if moments is None else moments.mean
        )
    mean = moments.mean
    with gram_operator(matrix.rows, mean=mean) as multiply:
        noise_floor = NOISE_RATIO * moments.n * (mean @ mean)
        eigenvalues, eigenvectors = compute_top_eigenpairs(
            multiply, matrix.width, count, tolerance, seed, noise_floor
        )
    return PrincipalComponents(
        mean,
        normalize_signs(eigenvectors),
        eigenvalues / (moments.n - 1),
        moments.covariance.sum(),
    )


def project_onto_components(matrix: RowMatrix, model: PrincipalComponents) -> RowMatrix:
    """Project each centred record onto the principal components and return dense rows."""
    mean = model.mean
    basis = model.components.T
    width = matrix.width
    if matrix.is_sparse:
        return subtract_vector(multiply_by_array(matrix, basis), mean @ basis)
    return map_vectors(
        matrix,
        lambda batch: (to_dense_block(batch["vec"], width) - mean) @ basis,
        basis.shape[1],
    )


def compute_reconstruction_errors(
    matrix: RowMatrix, model: PrincipalComponents
) -> DataFrame:
    """Return each record's labels and `error`, its squared distance from the principal subspace."""
    mean = model.mean
    components = model.components
    width = matrix.width

    def compute_squared_distances(batch: pa.RecordBatch) -> np.ndarray:
        centred = as_dense_block(batch, width) - mean
        return np.square(centred - centred @ components.T @ components).sum(
            axis=1, keepdims=True
        )

    return map_vectors(matrix, compute_squared_distances, 1).rows.select(
        *matrix.labels, col("vec")[0].alias("error")
    )


def get_top_reconstruction_errors(
    matrix: RowMatrix, model: PrincipalComponents, count: int
) -> DataFrame:
    """Return the `count` records with the largest `error` and their `rank`. Each task emits at most `count` rows."""
    errors_df = compute_reconstruction_errors(matrix.keep("row_id"), model)
    keyed_df = errors_df.select(
        struct(-F.round("error", ERROR_DECIMALS), "row_id", "error").alias("record")
    )
    top_errors_df = keyed_df.orderBy("record").limit(
        count if len(model.components) else 0
    )
    ranked_df = top_errors_df.select(posexplode(sort_array(collect_list("record"))))
    return ranked_df.selectExpr("pos + 1 AS rank", "col.row_id", "col.error")


def _build_empty_model(mean: np.ndarray) -> PrincipalComponents:
    return PrincipalComponents(mean, np.empty((0, len(mean))), np.empty(0), 0.0)
