"""Regularised least squares over all pairs of feature and response records that share a `row_id`."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col, count

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.passes import BlockCache, cached_blocks
from rowloom.cluster.scratch import materialize
from rowloom.errors import ConvergenceError
from rowloom.functions.blocks import SparseBlock, to_sparse_block
from rowloom.matrix import RowMatrix
from rowloom.operators.covariance import compute_paired_moments
from rowloom.operators.layout import to_dense, to_sparse

_MAX_PASSES = 5000


class LinearModel(NamedTuple):
    """One weight vector per name, in the rows of `weights`, and an intercept for each."""

    names: list[str]
    weights: np.ndarray
    intercepts: np.ndarray


class _TrainingExamples(NamedTuple):
    """Feature records, each with the count and mean of its responses."""

    features: SparseBlock
    counts: np.ndarray
    targets: np.ndarray


def fit_ridge_regression(
    features: RowMatrix, responses: RowMatrix, penalty: float
) -> LinearModel:
    """For each response column, minimise the mean squared error plus `penalty` times the squared weights.

    The intercepts are not penalised. One scan computes the centred normal equations, which the positive
    penalty keeps solvable despite collinear columns. Constant columns get zero weight. Each weight vector
    is named after its response column index. The model is empty if no records match on `row_id`.
    """
    width = features.width
    moments = compute_paired_moments(features, responses)
    if moments is None:
        return LinearModel([], np.empty((0, width)), np.empty(0))
    covariance = moments.scatter[:width] / moments.n
    weights = np.linalg.solve(
        covariance[:, :width] + penalty * np.eye(width), covariance[:, width:]
    ).T
    intercepts = moments.mean[width:] - weights @ moments.mean[:width]
    return LinearModel(
        [str(index) for index in range(responses.width)], weights, intercepts
    )


def solve_sparse_least_squares(
    features: RowMatrix,
    responses: RowMatrix,
    penalty: float,
    response_index: int = 0,
    tolerance: float = 5e-7,
) -> np.ndarray:
    """Solve ridge regression for one response, with no intercept, on a matrix too wide to form the normal equations.

    The resulting objective is guaranteed to be within a relative `tolerance` of the minimum.
    """
    target = avg(col("vec")[response_index])
    targets = (
        to_dense(responses)
        .rows.groupBy("row_id")
        .agg(count("*").alias("n"), target.alias("target"))
    )
    features = (features if features.is_sparse else to_sparse(features)).keep("row_id")
    examples = lookup_join(
        features.rows, materialize(targets, "targets"), "row_id"
    ).select("entries", "n", "target")

    def to_block(batch: pa.RecordBatch) -> _TrainingExamples:
        return _TrainingExamples(
            to_sparse_block(batch["entries"]),
            batch["n"].to_numpy().astype(float),
            batch["target"].to_numpy(),
        )

    with cached_blocks(examples, to_block) as blocks:
        return _solve_conjugate_gradient(blocks, features.width, penalty, tolerance)


def _solve_conjugate_gradient(
    blocks: BlockCache, width: int, penalty: float, tolerance: float
) -> np.ndarray:
    """Solve the normal equations by matrix-free conjugate gradient, with one pass per iteration."""
    weights = np.zeros(width)
    sums = blocks.accumulate(
        _accumulate_least_squares_stats, np.empty(0), (3, width + 1)
    )
    num_pairs, squared_counts, squared_targets = sums[:, -1]
    if not num_pairs:
        return weights
    rhs = sums[0, :-1] / num_pairs
    gram_diagonal = sums[1, :-1] / num_pairs
    mean_squared_target = squared_targets / num_pairs
    # Jacobi preconditioning compensates for highly skewed column frequencies. With fewer records than
    # columns it slows convergence instead, by spreading out the many eigenvalues that equal the penalty.
    effective_sample_size = num_pairs**2 / squared_counts
    preconditioner = (
        gram_diagonal + penalty
        if effective_sample_size > np.count_nonzero(gram_diagonal)
        else 1.0
    )
    residual = rhs
    direction = residual / preconditioner
    for _ in range(_MAX_PASSES):
        # Every eigenvalue of the system is at least the penalty, which bounds the optimality gap.
        gap_bound = residual @ residual / penalty
        if gap_bound <= tolerance * (
            mean_squared_target - (rhs + residual) @ weights - gap_bound
        ):
            return weights
        product = (
            blocks.accumulate(_accumulate_gram_product, direction, (width,)) / num_pairs
            + penalty * direction
        )
        residual_dot = residual @ (residual / preconditioner)
        step_size = residual_dot / (direction @ product)
        weights = weights + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / preconditioner
            + residual @ (residual / preconditioner) / residual_dot * direction
        )
    raise ConvergenceError(
        f"least squares did not reach a tolerance of {tolerance} in {_MAX_PASSES} passes"
    )


def _accumulate_least_squares_stats(
    examples: _TrainingExamples, _: np.ndarray, sums: np.ndarray
) -> None:
    """Sum feature-target products in row 0, squared features in row 1, and three scalar totals in the last column."""
    block, counts, targets = examples
    sums[0, block.columns] += block.transpose_times((counts * targets)[None])[0]
    sums[1, block.columns] += block._replace(
        values=np.square(block.values)
    ).transpose_times(counts[None])[0]
    sums[:, -1] += counts.sum(), counts @ counts, counts @ np.square(targets)


def _accumulate_gram_product(
    examples: _TrainingExamples, direction: np.ndarray, total: np.ndarray
) -> None:
    block = examples.features
    total[block.columns] += block.transpose_times(
        examples.counts * block.times(direction[block.columns][None])
    )[0]
