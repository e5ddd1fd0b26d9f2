"""Jobs that transpose and multiply matrices whose shapes are declared in JSON files or as explicit sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.cluster.scratch import materialize
from rowloom.errors import ShapeError
from rowloom.functions.rules import ROW_KEY_RULES, row_id_rule
from rowloom.functions.vectors import UNROLLED_WIDTH
from rowloom.limits import fits_in_task_memory, require_fits_in_task_memory
from rowloom.matrix import Layout, RowMatrix
from rowloom.operators.covariance import scatter_matrix
from rowloom.operators.layout import assemble_rows, to_dense, to_sparse
from rowloom.operators.products import (
    Shape,
    gram,
    matmul,
    multiply_by_dense,
    transpose,
    transpose_times,
)
from rowloom.plans.inputs import load_matrix, load_rows
from rowloom.sources.binary_vectors import KeyType, stage_binary_vectors
from rowloom.sources.matrices import repartition_and_sort
from rowloom.sources.output import StagedOutput, staged_output
from rowloom.sources.shapes import (
    UNDECLARED,
    DimensionSpec,
    read_declared_sizes,
    stage_shape,
)


def transpose_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    shape_paths: Sequence[str] = (),
    rows: DimensionSpec = UNDECLARED,
    cols: DimensionSpec = UNDECLARED,
    num_files: int | None = None,
    as_rows: bool = False,
    binary_keys: KeyType | None = None,
    layout: Layout | None = None,
) -> None:
    """Write the transpose of a matrix as cells. Records outside the declared shape are quarantined.

    With `as_rows` or `binary_keys`, write sparse rows that row-based jobs can read directly. Their width
    is the declared number of input rows.
    """
    with staged_output(spark, output_path) as output:
        num_rows, num_cols = map(
            read_declared_sizes(spark, shape_paths).resolve, (rows, cols)
        )
        cells = load_transposed(
            output, input_path, layout, (num_rows, num_cols), finite=False
        )
        if as_rows or binary_keys:
            stage_as_rows(output, cells, (num_cols, num_rows), binary_keys, num_files)
        else:
            output.write(repartition_and_sort(cells, num_files))


def transpose_times_job(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    output_path: str,
    *,
    shape_paths: Sequence[str] = (),
    rows_a: DimensionSpec = UNDECLARED,
    cols_a: DimensionSpec = UNDECLARED,
    rows_b: DimensionSpec = UNDECLARED,
    cols_b: DimensionSpec = UNDECLARED,
    finite: bool = False,
    as_rows: bool = False,
    binary_keys: KeyType | None = None,
    layout_a: Layout | None = None,
    layout_b: Layout | None = None,
) -> None:
    """Write transpose(A) times B as cells, for two matrices with the same row keys.

    With `finite`, records containing NaN or infinity are quarantined instead of propagating through the product.
    With `as_rows` or `binary_keys`, write sparse rows that row-based jobs can read directly.
    """
    with staged_output(spark, output_path) as output:
        sizes = read_declared_sizes(spark, shape_paths)
        height_a, width_a, height_b, width_b = map(
            sizes.resolve, (rows_a, cols_a, rows_b, cols_b)
        )
        a = load_matrix(output, path_a, layout_a, width_a, finite=finite, side="a")
        b = load_matrix(output, path_b, layout_b, width_b, finite=finite, side="b")
        cells = transpose_times(a, b, (height_a, width_a), (height_b, width_b))
        if as_rows or binary_keys:
            stage_as_rows(
                output,
                cells,
                (width_a, b.width if isinstance(b, RowMatrix) else width_b),
                binary_keys,
            )
        else:
            output.write(cells)


def matmul_job(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    output_path: str,
    *,
    width_b: int | None = None,
    layout_a: Layout | None = None,
    layout_b: Layout | None = None,
) -> None:
    """Write the matrix product A times B as sparse rows, or as cells if the width of B is unknown."""
    with staged_output(spark, output_path) as output:
        a = load_matrix(output, path_a, layout_a, None, finite=True, side="a")
        b = load_matrix(output, path_b, layout_b, width_b, finite=True, side="b")
        width = b.width if isinstance(b, RowMatrix) else width_b
        if isinstance(b, RowMatrix) and (not b.is_sparse or width <= UNROLLED_WIDTH):
            # Summing whole vectors produces rows directly, avoiding the extra shuffle to assemble them from cells.
            output.write(
                to_sparse(
                    multiply_by_dense(a, to_dense(b.keep("row_id"))).keep("row_id")
                ).rows
            )
            stage_shape(output, None, width)
        elif width is None:
            output.write(matmul(a, b))
        else:
            stage_as_rows(output, matmul(a, b), (None, width))


def gram_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    centred: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write transpose(X) times X as cells, or the scatter matrix if `centred` is set. Every record is a row of X."""
    with staged_output(spark, output_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True, also=())
        output.write(
            scatter_matrix(matrix).withColumnRenamed("scatter", "value")
            if centred
            else gram(matrix)
        )


def load_transposed(
    output: StagedOutput,
    path: str,
    layout: Layout | None,
    shape: Shape,
    *,
    finite: bool,
) -> DataFrame:
    """Load a matrix and return its transpose as cells, quarantining records that do not fit `shape`."""
    num_rows, num_cols = shape
    id_rules = ROW_KEY_RULES if num_rows is None else [row_id_rule(num_rows)]
    return transpose(
        load_matrix(output, path, layout, num_cols, finite=finite, also=id_rules)
    )


def stage_as_rows(
    output: StagedOutput,
    cells: DataFrame,
    shape: Shape,
    binary_keys: KeyType | None = None,
    num_files: int | None = None,
) -> None:
    """Write distinct cells as sparse rows with `_shape` metadata, in Parquet or as binary vectors.

    Each row is a single record, so it must fit in task memory. If the width alone does not guarantee that, the
    size of the longest row is checked first.
    """
    height, width = shape
    if width is None:
        raise ShapeError(
            "output as rows needs the declared size that gives their width"
        )
    if not fits_in_task_memory(output.spark, 2 * width):
        cells = materialize(cells, "cells")
        max_row_entries = (
            cells.groupBy("row_id").count().agg(F.max("count")).first()[0] or 0
        )
        require_fits_in_task_memory(
            output.spark,
            2 * max_row_entries,
            "the longest row of the result, which cells would avoid,",
        )
    rows = repartition_and_sort(assemble_rows(cells, width).rows, num_files)
    stage_shape(output, height, width)
    if binary_keys:
        stage_binary_vectors(output, RowMatrix(rows, width), binary_keys)
    else:
        output.write(rows)
