"""Scatter, covariance and correlation matrices. Every record is one observation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, try_divide

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.passes import tree_aggregate
from rowloom.cluster.scratch import materialize
from rowloom.functions.blocks import as_dense_block, to_sparse_block
from rowloom.functions.moments import (
    Moments,
    block_moments,
    merge_moments,
    sparse_column_moments,
)
from rowloom.functions.vectors import typed_literal, subtract_vectors, vector_literal
from rowloom.limits import fits_in_task_memory, require_fits_in_task_memory
from rowloom.matrix import ENTRIES_TYPE, RowMatrix
from rowloom.operators.adding import column_totals
from rowloom.operators.centering import subtract_vector
from rowloom.operators.layout import (
    assemble_rows,
    explode_elements,
    densify_aggregated_rows,
    merge_duplicate_entries,
    to_dense,
)
from rowloom.operators.local import arrays_to_df
from rowloom.operators.means import compute_group_means, compute_mean_vector
from rowloom.operators.products import gram

# Sparse rows up to this width are densified batch by batch, which gives the same result from a single scan.
_MAX_DENSIFIED_WIDTH = 512
_CELLS_PER_TASK = 4_000_000
_EMPTY_MATRIX = np.empty((0, 0))


def compute_moments(matrix: RowMatrix, count: str | None = None) -> Moments | None:
    """Compute count, means and scatter in one scan, or None if empty. `count` names a frequency weight column."""
    width = matrix.width

    def summarize_batch(batch: pa.RecordBatch) -> Moments:
        return block_moments(
            as_dense_block(batch, width), batch[count].to_numpy() if count else None
        )

    return tree_aggregate(
        (matrix.keep(count) if count else matrix.keep()).rows,
        summarize_batch,
        merge_moments,
        width * width,
    )


def compute_column_moments(matrix: RowMatrix) -> Moments | None:
    """Like `compute_moments`, but compute only the scatter diagonal, for sparse rows of any width."""
    width = matrix.width

    def summarize_batch(batch: pa.RecordBatch) -> Moments:
        return sparse_column_moments(to_sparse_block(batch["entries"]), width)

    return tree_aggregate(
        matrix.rows.select("entries"), summarize_batch, merge_moments, 3 * width
    )


def scatter_matrix(matrix: RowMatrix) -> DataFrame:
    """Compute the `scatter` and sample `covariance` of every pair of columns, including zeros."""
    is_wide_sparse = matrix.is_sparse and matrix.width > _MAX_DENSIFIED_WIDTH
    if is_wide_sparse or not fits_in_task_memory(matrix.spark, matrix.width**2):
        return _compute_wide_scatter_matrix(matrix)
    moments = compute_moments(matrix)
    if moments is None:
        return arrays_to_df(
            matrix.spark, scatter=_EMPTY_MATRIX, covariance=_EMPTY_MATRIX
        )
    return arrays_to_df(
        matrix.spark, scatter=moments.scatter, covariance=moments.covariance
    )


def compute_correlation_matrix(matrix: RowMatrix) -> DataFrame:
    """Compute the Pearson correlation of every pair of columns; null where either column is constant."""
    moments = compute_moments(matrix)
    if moments is None:
        return arrays_to_df(matrix.spark, value=_EMPTY_MATRIX)
    centered_norms = np.sqrt(moments.scatter.diagonal())
    is_constant = centered_norms == 0
    divisor = np.where(is_constant, 1.0, centered_norms)
    correlation = np.clip(moments.scatter / np.outer(divisor, divisor), -1.0, 1.0)
    np.fill_diagonal(correlation, 1.0)
    return arrays_to_df(
        matrix.spark,
        value=np.ma.masked_array(
            correlation, np.logical_or.outer(is_constant, is_constant)
        ),
    )


def compute_paired_moments(left: RowMatrix, right: RowMatrix) -> Moments | None:
    """Compute the moments of concatenated `left` and `right` vectors over all record pairs that share a `row_id`.

    To avoid a many-to-many join, each left record is joined to the mean of its matches and weighted by the
    match count. The result is exact except for the scatter of `right` with itself.
    """
    right_means = compute_group_means(
        to_dense(right), ["row_id"]
    ).rows.withColumnRenamed("vec", "_partner")
    joined = lookup_join(
        to_dense(left.keep("row_id")).rows,
        materialize(right_means, "partners"),
        "row_id",
    )
    concatenated = joined.select("n", concat("vec", "_partner").alias("vec"))
    return compute_moments(RowMatrix(concatenated, left.width + right.width), count="n")


def compute_cross_covariance(left: RowMatrix, right: RowMatrix) -> DataFrame:
    """Compute the sample covariance of each left column (`row_id`) and right column (`col_id`) over `n` pairs."""
    moments = compute_paired_moments(left, right)
    if moments is None or moments.n < 2:
        return arrays_to_df(
            left.spark, n=_EMPTY_MATRIX.astype(np.int64), value=_EMPTY_MATRIX
        )
    covariance = moments.covariance[: left.width, left.width :]
    return arrays_to_df(
        left.spark,
        n=np.full(covariance.shape, moments.n, dtype=np.int64),
        value=covariance,
    )


def compute_class_scatter(matrix: RowMatrix, label_col: str = "label") -> DataFrame:
    """Decompose the scatter matrix into `within_scatter` and `between_scatter` for the classes in `label_col`.

    Each record is split into its class mean and a residual, and both are aggregated in one pass. Neither
    scatter is derived by subtraction, so both stay accurate regardless of class separation.
    """
    matrix, width = to_dense(matrix.keep(label_col)), matrix.width
    class_means = compute_group_means(matrix, [label_col]).rows.select(
        label_col, col("vec").alias("_centre")
    )
    joined = lookup_join(
        matrix.rows, materialize(class_means, "class-means"), label_col
    )
    residual_and_mean = concat(subtract_vectors(col("vec"), col("_centre")), "_centre")
    moments = compute_moments(
        RowMatrix(joined.select(residual_and_mean.alias("vec")), 2 * width)
    )
    scatter = _EMPTY_MATRIX if moments is None else moments.scatter
    # The cross terms would be zero for exact class means, so adding them corrects rounding error in the stored means.
    between = (
        scatter[width:, width:] + scatter[:width, width:] + scatter[width:, :width]
    )
    return arrays_to_df(
        matrix.spark, within_scatter=scatter[:width, :width], between_scatter=between
    )


def _compute_wide_scatter_matrix(matrix: RowMatrix) -> DataFrame:
    """Compute the Gram matrix minus `n * mean[j] * mean[k]`, first shifting rows toward 0 for numerical stability.

    Only non-zero Gram cells are shuffled. The output tasks fill in the zeros row by row.
    """
    spark, width = matrix.spark, matrix.width
    n, shifted = _center_dense_columns(matrix.keep())
    if not n:
        return arrays_to_df(spark, scatter=_EMPTY_MATRIX, covariance=_EMPTY_MATRIX)
    means = vector_literal(compute_mean_vector(shifted))
    products = assemble_rows(gram(shifted), width, spark.range(width).toDF("row_id"))
    num_tasks = math.ceil(width * width / _CELLS_PER_TASK)
    cells = explode_elements(
        densify_aggregated_rows(
            products.with_rows(products.rows.repartition(num_tasks, "row_id"))
        )
    )
    scatter = col("value") - n * means[col("row_id")] * means[col("col_id")]
    covariance = try_divide("scatter", lit(n - 1))
    return cells.select("row_id", "col_id", scatter.alias("scatter")).withColumn(
        "covariance", covariance
    )


def _center_dense_columns(matrix: RowMatrix) -> tuple[int, RowMatrix]:
    """Center the columns stored in more than half of the rows, and return the row count and resulting matrix.

    This at most doubles the number of sparse entries. The mean of any other column is below its standard deviation.
    """
    require_fits_in_task_memory(matrix.spark, matrix.width, "the mean vector")
    totals = column_totals(matrix, stored=F.count("*")).toArrow()
    n = int(totals["n"].fill_null(0).to_numpy().sum())
    dense_cols = (
        totals.drop_columns("n")
        .drop_null()
        .filter(pc.field("stored") > n / 2)
        .sort_by("col_id")
    )
    if not dense_cols.num_rows:
        return n, matrix
    means = dense_cols["total"].to_numpy() / n
    if not matrix.is_sparse:
        return n, subtract_vector(matrix, means)
    offsets = [
        {"col_id": col_id, "value": -mean}
        for col_id, mean in zip(dense_cols["col_id"].to_pylist(), means)
    ]
    shifted = matrix.rows.withColumn(
        "entries", concat("entries", typed_literal(offsets, ENTRIES_TYPE))
    )
    return n, merge_duplicate_entries(matrix.with_rows(shifted))
