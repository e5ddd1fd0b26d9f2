"""Matrix transposes and products. Results are cells, and cells that sum to exactly zero are dropped.

Except in `gram` and `gram_times`, records that share a `row_id` are summed first, and an id present in only
one operand contributes nothing. This pre-aggregation also mitigates skew from heavily duplicated ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, transform, try_divide

from rowloom.cluster.joins import LookupJoiner
from rowloom.cluster.scratch import materialize
from rowloom.cluster.sizes import measure_size_bytes
from rowloom.cluster.tasks import map_arrow_partitions
from rowloom.cluster.threads import run_concurrently
from rowloom.errors import ShapeError
from rowloom.functions.blocks import to_dense_block, to_sparse_block, to_vector_column
from rowloom.functions.rules import row_id_rule
from rowloom.functions.vectors import make_entry
from rowloom.limits import DOUBLE_BYTES, SUM_BYTES, fits_in_task_memory
from rowloom.matrix import Matrix, RowMatrix, get_records_df
from rowloom.operators.adding import add_cells, sum_rows, sum_scaled_rows
from rowloom.operators.layout import explode_elements, to_cells
from rowloom.operators.repeated_product import RepeatedProduct
from rowloom.operators.scorer import Scorer
from rowloom.operators.sparse_product import (
    multiply_cell_logs,
    build_self_pairs,
    sum_outer_products,
)
from rowloom.operators.validation import enforce_rules

Shape = tuple[int | None, int | None]

_ROW_OVERHEAD_WORDS = 5


def transpose(
    matrix: Matrix, num_rows: int | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Swap rows and columns. If `num_rows` is given, an out-of-range row id is an error.

    An output row can have one entry per input row, so the result stays in the cell layout, and
    `num_partitions` repartitions it by cell rather than by row.
    """
    if num_rows is not None:
        validated = enforce_rules(get_records_df(matrix), [row_id_rule(num_rows)])
        matrix = (
            matrix.with_rows(validated) if isinstance(matrix, RowMatrix) else validated
        )
    cells = transpose_cell_records(to_cells(matrix))
    return (
        cells.repartition(num_partitions, "row_id", "col_id")
        if num_partitions
        else cells
    )


def transpose_cell_records(cells: DataFrame) -> DataFrame:
    """Swap `row_id` and `col_id` in each cell record, without aggregating or shuffling."""
    return cells.select(
        col("col_id").alias("row_id"), col("row_id").alias("col_id"), "value"
    )


def transpose_times(
    a: Matrix, b: Matrix, shape_a: Shape = (None, None), shape_b: Shape = (None, None)
) -> DataFrame:
    """Compute `transpose(a) * b` for matrices with the same row ids. Declared `(rows, columns)` must be consistent."""
    _check_declared_shapes(a, b, shape_a, shape_b)
    if _is_dense(a) and _is_dense(b):
        # Both aggregates are already partitioned by the join key, so the join needs no extra shuffle.
        left, right = (
            sum_rows(m, ["row_id"]).rows.select("row_id", "vec") for m in (a, b)
        )
        pairs = left.toDF("row_id", "left").join(
            right.toDF("row_id", "right").hint("merge"), "row_id"
        )
        return _sum_dense_outer_products(pairs.drop("row_id"), a.width, b.width)
    if _is_dense(a):
        return transpose_cell_records(transpose_times(b, a))
    return matmul(transpose_cell_records(_to_cell_log(a)), b)


def matmul(a: Matrix, b: Matrix) -> DataFrame:
    """Compute the matrix product `a * b`, matching the column ids of `a` to the row ids of `b`."""
    if _is_dense(b):
        return explode_elements(multiply_by_dense(a, b).keep("row_id")).where(
            col("value") != 0
        )
    return multiply_cell_logs(transpose_cell_records(_to_cell_log(a)), _to_cell_log(b))


def multiply_chain(left: RowMatrix, middle: Matrix, right: Matrix) -> DataFrame:
    """Compute `transpose(left) * middle * right` for a narrow, dense `left`.

    Evaluating left to right limits the intermediate product to one short vector per column of `middle`.
    """
    return transpose_times(
        multiply_by_dense(transpose_cell_records(_to_cell_log(middle)), left), right
    )


def multiply_by_dense(matrix: Matrix, dense: RowMatrix) -> RowMatrix:
    """Compute `matrix * dense` as dense rows by joining each cell to one vector and summing the scaled vectors.

    Each output row's `n` is its total weight: the sum of its cell values, each counted once per matching record.

    A task may hold one partial sum per cell, so the number of tasks is derived from the size of those sums.
    """
    spark = dense.spark
    raw_cells = _to_cell_log(matrix)
    summed = sum_rows(dense, ["row_id"]).rows.withColumnRenamed("row_id", "col_id")
    lookup, num_cells = run_concurrently(
        spark, lambda: materialize(summed, "summed-rows"), raw_cells.count
    )
    num_tasks = math.ceil(
        num_cells
        * (dense.width + _ROW_OVERHEAD_WORDS)
        * DOUBLE_BYTES
        / SUM_BYTES.of(spark)
    )
    num_tasks = (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )
    joined = LookupJoiner(
        to_cells(matrix), "col_id", measure_size_bytes(lookup), like=raw_cells
    ).join(lookup, tasks=num_tasks)
    return sum_scaled_rows(
        dense.with_rows(joined), ["row_id"], col("value"), count=col("value") * col("n")
    )


@contextmanager
def products_both_ways(
    cells: DataFrame, width: int
) -> Iterator[tuple[RepeatedProduct, RepeatedProduct]]:
    """Yield repeated products for distinct cells and their transpose. Materialize results before the context exits."""
    forward, backward = run_concurrently(
        cells.sparkSession,
        lambda: RepeatedProduct(cells, width),
        lambda: RepeatedProduct(transpose_cell_records(cells), width),
    )
    with closing(forward), closing(backward):
        yield forward, backward


def compute_weighted_means(weights: Matrix, dense: RowMatrix) -> DataFrame:
    """For each row of `weights`, compute the weighted mean of the `dense` records referenced by its column ids.

    Returns one row per `row_id` and `col_id` with the total `weight` and a `value` that is null if `weight` is zero.
    """
    sums = explode_elements(multiply_by_dense(weights, dense))
    return sums.select(
        "row_id",
        "col_id",
        col("n").alias("weight"),
        try_divide("value", "n").alias("value"),
    )


def gram(matrix: RowMatrix, upper_only: bool = False) -> DataFrame:
    """Compute the Gram matrix `transpose(X) * X` without a join, treating each record as a separate row of X."""
    if matrix.is_sparse:
        return sum_outer_products(build_self_pairs(matrix), upper_only=upper_only)
    cells = _sum_dense_outer_products(
        matrix.rows.select(col("vec").alias("left")), matrix.width, matrix.width
    )
    return cells.where(col("row_id") <= col("col_id")) if upper_only else cells


def gram_times(matrix: RowMatrix, vectors: RowMatrix) -> DataFrame:
    """Compute `transpose(X) * X * w` for each named vector, as non-zero `(name, col_id, value)` rows.

    Both multiplications run in the task that reads the rows, and the Gram matrix is never materialized.
    """
    matrix = matrix.keep()
    scorer = Scorer(vectors.keep("name"), matrix)
    width = matrix.width
    is_sparse = matrix.is_sparse

    def multiply_by_transpose(
        batch: pa.RecordBatch, scores: np.ndarray, names: pa.Array
    ) -> pa.RecordBatch:
        if is_sparse:
            block = to_sparse_block(batch["entries"])
            columns = block.columns
            sums = block.transpose_times(scores.T)
        else:
            columns = np.arange(width)
            sums = scores.T @ to_dense_block(batch["vec"], width)
        name_idx, col_idx = np.nonzero(sums)
        return pa.record_batch(
            {
                "name": names.take(name_idx),
                "col_id": columns[col_idx],
                "value": sums[name_idx, col_idx],
            }
        )

    if scorer.is_broadcast:
        terms = scorer.in_tasks(
            matrix, multiply_by_transpose, "name string, col_id bigint, value double"
        )
    else:
        scored = scorer.all_scores(
            matrix.keep(struct(*matrix.layout.fields).alias("_row"))
        )
        terms = explode_elements(
            matrix.with_rows(scored.select("name", "score", "_row.*"))
        )
        terms = terms.withColumn("value", col("value") * col("score"))
    return add_cells(terms, ["name", "col_id"])


def _is_dense(matrix: Matrix) -> bool:
    return isinstance(matrix, RowMatrix) and not matrix.is_sparse


def _check_declared_shapes(
    a: Matrix, b: Matrix, shape_a: Shape, shape_b: Shape
) -> None:
    if None not in (shape_a[0], shape_b[0]) and shape_a[0] != shape_b[0]:
        raise ShapeError(
            f"the factors declare {shape_a[0]} and {shape_b[0]} rows, which must be equal"
        )
    for matrix, (_, declared_width) in ((a, shape_a), (b, shape_b)):
        if isinstance(matrix, RowMatrix) and declared_width not in (None, matrix.width):
            raise ShapeError(
                f"a factor declares {declared_width} columns but has {matrix.width}"
            )


def _to_cell_log(matrix: Matrix) -> DataFrame:
    """Return the matrix as unaggregated cell records."""
    return (
        explode_elements(matrix.keep("row_id"))
        if isinstance(matrix, RowMatrix)
        else matrix
    )


def _sum_dense_outer_products(pairs: DataFrame, height: int, width: int) -> DataFrame:
    """Sum the outer products of `left` with `right` (or itself). Each task emits one partial product using BLAS."""
    if not fits_in_task_memory(pairs.sparkSession, height * width):
        entry_cols = (
            transform(side, lambda value, index: make_entry(index, value)).alias(side)
            for side in pairs.columns
        )
        return sum_outer_products(
            materialize(pairs.select(*entry_cols), "segments"), multiply_zeros=True
        )

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width))
        for batch in batches:
            total += to_dense_block(batch.columns[0], height).T @ to_dense_block(
                batch.columns[-1], width
            )
        yield pa.record_batch(
            {"row_id": np.arange(height), "vec": to_vector_column(total)}
        )

    return to_cells(
        RowMatrix(
            map_arrow_partitions(
                pairs, compute_partial_product, "row_id bigint, vec array<double>"
            ),
            width,
        )
    )
