"""Compute the leading eigenvectors of a wide sparse matrix's Gram matrix without forming it explicitly.

Uses a randomised block Krylov method (Musco and Musco, 2015). Each iteration multiplies a whole block of
vectors in one pass over the rows, because on a cluster the number of passes costs more than the arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowloom.cluster.passes import cached_blocks
from rowloom.errors import ConvergenceError, TooLargeError
from rowloom.functions.blocks import SparseBlock, to_sparse_block
from rowloom.limits import BASIS_BYTES, DOUBLE_BYTES

# Multiplies each row of an array by a symmetric, positive semi-definite matrix.
MultiplyFn = Callable[[np.ndarray], np.ndarray]

# Eigenvalues below this fraction of the largest are numerical noise and lie beyond the matrix's rank.
NOISE_RATIO = 1e-20
# One search resolves eigenvalues down to this fraction of its largest. Smaller ones need a separate search.
_MIN_EIGENVALUE_RATIO = 1e-7
_OVERSAMPLING = 6
_MAX_BASIS_BLOCKS = 8
_MAX_PASSES = 300


class Eigenpairs(NamedTuple):
    """Values in descending order, with the corresponding unit vectors as the rows of `vectors`."""

    values: np.ndarray
    vectors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Eigenpairs:
        return Eigenpairs(self.values[selection], self.vectors[selection])


@contextmanager
def gram_operator(
    rows: DataFrame, columns: np.ndarray | None = None, mean: np.ndarray | None = None
) -> Iterator[MultiplyFn]:
    """Cache sparse `entries` and yield a function that multiplies by `transpose(X) * X` in one shuffle-free pass.

    If `columns` is given, vector indices map to its ascending column ids. If `mean` is given, X is the rows
    minus that vector. Centring is applied to the products, so the rows stay sparse.
    """
    broadcast_columns = rows.sparkSession.sparkContext.broadcast(columns)

    def to_block(batch: pa.RecordBatch) -> SparseBlock:
        block = to_sparse_block(batch["entries"])
        column_ids = broadcast_columns.value
        return (
            block
            if column_ids is None
            else block._replace(columns=np.searchsorted(column_ids, block.columns))
        )

    # The last column holds each vector's dot product with the mean in `operand`, and its score sum in `total`.
    def accumulate_product(
        block: SparseBlock, operand: np.ndarray, total: np.ndarray
    ) -> None:
        scores = block.times(operand.take(block.columns, axis=1)) - operand[:, -1:]
        total[:, block.columns] += block.transpose_times(scores)
        total[:, -1] += scores.sum(axis=1)

    with cached_blocks(rows.select("entries"), to_block) as blocks:

        def multiply(vectors: np.ndarray) -> np.ndarray:
            centre = np.zeros(vectors.shape[1]) if mean is None else mean
            operand = np.column_stack([vectors, vectors @ centre])
            total = blocks.accumulate(accumulate_product, operand, operand.shape)
            return total[:, :-1] - total[:, -1:] * centre

        yield multiply


def check_basis_memory_limit(spark: SparkSession, width: int, count: int) -> None:
    """Fail before the first pass if computing `count` eigenpairs could exceed `BASIS_BYTES`.

    The solver stores a basis and its matrix product, and holds two copies of each while appending a block.
    """
    max_vectors = min(width, (_MAX_BASIS_BLOCKS + 1) * (count + _OVERSAMPLING))
    required_bytes = 4 * max_vectors * width * DOUBLE_BYTES
    if required_bytes > BASIS_BYTES.of(spark):
        raise TooLargeError(
            f"{count} eigenvectors of width {width} take up to {required_bytes} bytes, more than {BASIS_BYTES.key} allows; "
            "the stochastic SVD of cells has no such limit"
        )


def compute_top_eigenpairs(
    multiply: MultiplyFn,
    width: int,
    count: int,
    tolerance: float,
    seed: int = 0,
    noise_floor: float = 0.0,
) -> Eigenpairs:
    """Return up to `count` eigenpairs, limited by the rank, with relative residuals of at most `tolerance`.

    Eigenvalues up to `noise_floor` are treated as zero. If a few dominate the rest, for example because of a
    single very large cell, they are deflated and the search is repeated in their orthogonal complement.
    """
    rng = np.random.default_rng(seed)
    pairs = Eigenpairs(np.empty(0), np.empty((0, width)))
    while (num_remaining := min(count, width) - len(pairs.values)) > 0:
        initial_block = rng.standard_normal((num_remaining + _OVERSAMPLING, width))
        new_pairs, deflation_error = _search_eigenpairs(
            multiply,
            initial_block,
            pairs.vectors,
            num_remaining,
            tolerance,
            noise_floor,
        )
        if not len(new_pairs.values):
            break
        pairs = Eigenpairs(
            np.concatenate([pairs.values, new_pairs.values]),
            np.vstack([pairs.vectors, new_pairs.vectors]),
        )
        noise_floor = max(
            noise_floor, NOISE_RATIO * pairs.values[0], 10 * deflation_error
        )
    return pairs.take(np.argsort(-pairs.values, kind="stable"))


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its first element of greatest magnitude is positive."""
    if not vectors.size:
        return vectors
    return vectors * np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    )


def _search_eigenpairs(
    multiply: MultiplyFn,
    block: np.ndarray,
    deflated: np.ndarray,
    count: int,
    tolerance: float,
    noise_floor: float,
) -> tuple[Eigenpairs, float]:
    """Expand a Krylov basis with the residuals of its leading Ritz pairs until the target pairs converge.

    Also returns the deflation error: the size of the spurious eigenvalue that inexact pairs introduce into the
    next search. If another search will follow, iteration continues for as long as that error keeps shrinking.
    """
    block_size, deflation_error = len(block), np.inf
    basis = products = np.empty((0, block.shape[1]))
    block = _orthonormalize_against(block, deflated)
    for iteration in range(_MAX_PASSES):
        basis = np.vstack([basis, block])
        products = np.vstack([products, _project_out(multiply(block), deflated)])
        values, rotation = np.linalg.eigh(products @ basis.T)
        values, rotation = values[::-1], rotation.T[::-1]
        ritz_pairs = Eigenpairs(values[:block_size], rotation[:block_size] @ basis)
        residuals = (
            rotation[:block_size] @ products
            - ritz_pairs.values[:, None] * ritz_pairs.vectors
        )
        target_indices = np.flatnonzero(
            ritz_pairs.values[:count]
            > max(noise_floor, _MIN_EIGENVALUE_RATIO * values[0])
        )
        errors = (
            np.linalg.norm(residuals[target_indices], axis=1)
            / ritz_pairs.values[target_indices]
        )
        previous_error = deflation_error
        deflation_error = np.square(errors) @ ritz_pairs.values[target_indices]
        if (
            iteration
            and np.all(errors <= tolerance)
            and (
                len(target_indices) in (0, count)
                or deflation_error >= previous_error / 2
            )
        ):
            return ritz_pairs.take(target_indices), deflation_error
        if len(basis) >= _MAX_BASIS_BLOCKS * block_size:
            basis = rotation[: 3 * block_size] @ basis
            products = rotation[: 3 * block_size] @ products
        block = _orthonormalize_against(residuals, deflated, basis)
        if not len(block):
            return ritz_pairs.take(target_indices), deflation_error
    raise ConvergenceError(
        f"the eigenvectors did not reach a tolerance of {tolerance} in {_MAX_PASSES} passes"
    )


def _project_out(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    for basis in bases:
        vectors = vectors - (vectors @ basis.T) @ basis
    return vectors


def _orthonormalize_against(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormalise `vectors` against `bases`, dropping dependent ones. A second sweep corrects rounding error."""
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]
    for _ in range(2):
        vectors = _project_out(vectors, *bases)
        eigenvalues, rotation = np.linalg.eigh(vectors @ vectors.T)
        is_independent = eigenvalues > 1e-12
        vectors = (
            rotation[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        ).T @ vectors
    return vectors
