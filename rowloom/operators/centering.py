"""Center and scale the columns of a matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, sqrt, when, zip_with

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.scratch import materialize
from rowloom.functions.vectors import subtract_vectors, vector_literal
from rowloom.limits import require_fits_in_task_memory
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import to_dense
from rowloom.operators.local import collect_single_vector
from rowloom.operators.means import compute_mean_vector
from rowloom.operators.profiling import profile_columns


def subtract_vector(matrix: RowMatrix, offset: RowMatrix | ArrayLike) -> RowMatrix:
    """Return `x - offset` as dense rows. The offset is embedded as a literal, which avoids a join or shuffle."""
    require_fits_in_task_memory(matrix.spark, matrix.width, "the offset")
    vector = vector_literal(collect_single_vector(offset, matrix.width))
    return matrix.with_rows(
        to_dense(matrix).rows.withColumn("vec", subtract_vectors(col("vec"), vector))
    )


def center_columns(matrix: RowMatrix) -> RowMatrix:
    """Subtract each column's mean. Scans once for the means and again when the result is evaluated."""
    return subtract_vector(matrix, compute_mean_vector(matrix))


class Scaling(NamedTuple):
    """Per-column mean and sample standard deviation. `stddev` is exactly 0 for constant columns."""

    mean: np.ndarray
    stddev: np.ndarray


def fit_scaling(matrix: RowMatrix) -> Scaling:
    require_fits_in_task_memory(matrix.spark, 2 * matrix.width, "the scaling")
    has_variance = col("min_value") < col("max_value")
    stddev = when(has_variance, sqrt("variance")).otherwise(0.0)
    column_stats = (
        profile_columns(matrix)
        .select("col_id", "mean", stddev.alias("stddev"))
        .toArrow()
    )
    scaling = Scaling(np.zeros(matrix.width), np.zeros(matrix.width))
    for name, vector in scaling._asdict().items():
        vector[column_stats["col_id"].to_numpy()] = column_stats[name].to_numpy()
    return scaling


def standardize(matrix: RowMatrix, scaling: Scaling) -> RowMatrix:
    """Center each column and divide it by its standard deviation. A constant column becomes 0."""
    scaled = zip_with(
        "vec",
        vector_literal(scaling.stddev),
        lambda x, std: when(std > 0, x / std).otherwise(0.0),
    )
    return matrix.with_rows(
        subtract_vector(matrix, scaling.mean).rows.withColumn("vec", scaled)
    )


def center_stored_cells(cells: DataFrame) -> DataFrame:
    """Subtract column means and then row means from distinct cells, treating absent cells as missing values.

    Unlike `center_columns`, this preserves sparsity. The means are aggregated and joined back because
    a window would send all cells of a hot column to one task. `cells` is scanned three times.
    """
    col_means = materialize(
        cells.groupBy("col_id").agg(avg("value").alias("col_mean")), "column-means"
    )
    residuals = lookup_join(cells, col_means, "col_id").withColumn(
        "value", col("value") - col("col_mean")
    )
    row_effects = materialize(
        residuals.groupBy("row_id").agg(avg("value").alias("row_effect")), "row-effects"
    )
    return lookup_join(residuals, row_effects, "row_id", like=cells).select(
        "row_id",
        "col_id",
        "col_mean",
        "row_effect",
        (col("value") - col("row_effect")).alias("value"),
    )
