"""Low-rank factorisation by alternating least squares (ALS) with bias offsets. Missing cells are unobserved."""

from __future__ import annotations

from contextlib import closing
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.cluster.tasks import map_vectors
from rowloom.functions.bands import RowBand
from rowloom.functions.blocks import to_dense_block
from rowloom.functions.hashing import random_vector
from rowloom.functions.vectors import dense_dot, divide_vector
from rowloom.matrix import RowMatrix
from rowloom.operators.products import transpose_cell_records
from rowloom.operators.repeated_product import VectorGroups, RepeatedProduct


class Factors(NamedTuple):
    """A cell is predicted as `mean`, plus the `offset` of its row and its column, plus their vectors' dot product."""

    mean: float
    rows: RowMatrix
    cols: RowMatrix


def factorize(
    ratings: DataFrame,
    rank: int,
    iterations: int,
    penalty: float = 4.0,
    offset_penalty: float = 2.0,
    seed: int = 0,
) -> Factors:
    """Fit factors to distinct cells. Penalties are relative to the standard deviation, so units do not matter.

    Each iteration is one pass. Each row band solves for its row factors, then computes its partial sums of every
    column's normal equations. The cells of a high-frequency column are therefore aggregated map-side.
    """
    [(mean, stddev)] = ratings.agg(avg("value"), stddev_pop("value")).collect()
    mean, stddev = mean or 0.0, stddev or 1.0
    residuals = ratings.select("row_id", "col_id", (col("value") - mean).alias("value"))
    penalties = np.array([offset_penalty, *[penalty * stddev] * rank])
    col_factors = _initialize_factors(
        transpose_cell_records(residuals), rank, offset_penalty, stddev, seed
    )
    num_params = rank + 1
    num_terms = len(_upper_triangle_indices(rank + 1)[0])

    def fit_rows(band: RowBand, groups: VectorGroups) -> np.ndarray:
        row_params = np.empty((num_params, len(band.row_ids)))
        for row_slice, sums in zip(
            band.stretches,
            band.row_totals(dict(groups), _accumulate_normal_equations, num_terms),
        ):
            row_params[:, row_slice] = _solve_normal_equations(sums.T, penalties).T
        return row_params

    def build_column_equations(band: RowBand, groups: VectorGroups) -> VectorGroups:
        return band.column_totals(
            fit_rows(band, groups), _accumulate_normal_equations, num_terms
        )

    with closing(RepeatedProduct(residuals, num_params)) as product:
        for _ in range(iterations):
            equations = product.to_columns(
                _prepend_offset(col_factors), build_column_equations, num_terms
            )
            solutions = map_vectors(
                equations,
                lambda batch: _solve_normal_equations(
                    to_dense_block(batch["vec"], num_terms), penalties
                ),
                num_params,
            )
            previous_factors, col_factors = col_factors, _materialize_factors(solutions)
            delete_scratch_tables(previous_factors.rows)
        row_factors = _materialize_factors(
            product.to_rows(_prepend_offset(col_factors), fit_rows, num_params)
        )
    return Factors(mean, row_factors, col_factors)


def predict(positions: DataFrame, factors: Factors) -> DataFrame:
    """Add a `prediction` for each `(row_id, col_id)`, falling back to the global mean if either id is unseen."""
    row_factors = factors.rows.rows.selectExpr(
        "row_id", "offset AS _row_offset", "vec AS _row_vec"
    )
    col_factors = factors.cols.rows.selectExpr(
        "row_id AS col_id", "offset AS _col_offset", "vec AS _col_vec"
    )
    joined_df = lookup_join(
        lookup_join(positions, col_factors, "col_id", "left"),
        row_factors,
        "row_id",
        "left",
        like=positions,
    )
    effect = (
        col("_row_offset")
        + col("_col_offset")
        + dense_dot("_row_vec", "_col_vec", factors.rows.width)
    )
    return joined_df.select(
        *positions.columns,
        (factors.mean + coalesce(effect, lit(0.0))).alias("prediction"),
    )


def _initialize_factors(
    cells: DataFrame, rank: int, offset_penalty: float, stddev: float, seed: int
) -> RowMatrix:
    """Initialise each row with its regularised mean as the offset and a small random vector."""
    offsets = cells.groupBy("row_id").agg(
        (F.sum("value") / (count("*") + offset_penalty)).alias("offset")
    )
    vec = divide_vector(random_vector(seed, "row_id", rank), lit(4 / stddev**0.5))
    return RowMatrix(offsets.withColumn("vec", vec), rank)


def _upper_triangle_indices(num_params: int) -> list[np.ndarray]:
    """Return the upper-triangle indices of the normal equations, with the right-hand side as the last column."""
    return [indices[:-1] for indices in np.triu_indices(num_params + 1)]


def _accumulate_normal_equations(
    totals: np.ndarray,
    targets: np.ndarray,
    partners: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
) -> None:
    """For each cell, add the pairwise products of 1, the fixed factor vector and the target value to `totals`."""
    offset, *vector = (component.take(sources) for component in partners)
    for total, (first, second) in zip(
        totals, combinations_with_replacement([1.0, *vector, values - offset], 2)
    ):
        np.add.at(total, targets, first * second)


def _solve_normal_equations(terms: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve for each id's offset and factor vector from its row of summed terms."""
    row_indices, col_indices = _upper_triangle_indices(len(penalties))
    sums = np.zeros((len(terms), len(penalties) + 1, len(penalties) + 1))
    sums[:, row_indices, col_indices] = sums[:, col_indices, row_indices] = terms
    return np.linalg.solve(sums[:, :-1, :-1] + np.diag(penalties), sums[:, :-1, -1:])[
        :, :, 0
    ]


def _prepend_offset(factors: RowMatrix) -> RowMatrix:
    return RowMatrix(
        factors.rows.selectExpr("row_id", "array_prepend(vec, offset) AS vec"),
        factors.width + 1,
    )


def _materialize_factors(solutions: RowMatrix) -> RowMatrix:
    rank = solutions.width - 1
    factors = solutions.rows.selectExpr(
        "row_id", "vec[0] AS offset", f"slice(vec, 2, {rank}) AS vec"
    )
    return RowMatrix(materialize(factors, "factors"), rank)
