"""Sum cells or whole rows by group.

Both are hash aggregations of plain sums. Each task partially aggregates its records before the shuffle,
so a skewed group with a third of all records costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from rowloom.functions.vectors import UNROLLED_WIDTH, collect_entries, element_terms
from rowloom.matrix import RowMatrix


def add_cells(cells: DataFrame, by: Sequence[str] = ("row_id", "col_id")) -> DataFrame:
    """Sum the records at each position into a single cell, dropping zero sums."""
    return (
        cells.groupBy(*by).agg(F.sum("value").alias("value")).where(col("value") != 0)
    )


def sum_rows(
    matrix: RowMatrix, by: Sequence[str] = (), *, count: Column | None = None
) -> RowMatrix:
    """Group by the labels in `by` and return each group's vector sum, in the input layout, and record count `n`.

    Each record contributes `count` (default 1) to `n`. An empty matrix returns no rows, even without `by`.
    """
    if matrix.is_sparse:
        return totals_to_sparse_rows(column_totals(matrix, by, count), matrix.width, by)
    return _sum_dense_rows(matrix.keep(*by, _count_expr(count)), by, "{}")


def sum_scaled_rows(
    matrix: RowMatrix, by: Sequence[str], factor: Column, *, count: Column | None = None
) -> RowMatrix:
    """Multiply each dense row by its `factor`, then aggregate as in `sum_rows`."""
    return _sum_dense_rows(
        matrix.keep(*by, _count_expr(count), factor.alias("_factor")),
        by,
        "_factor * {}",
    )


def column_totals(
    matrix: RowMatrix,
    by: Sequence[str] = (),
    count: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the `total` of each stored `col_id` per group, in a single aggregation that also supports streaming.

    Each record is counted in the `n` of its first entry, or under a null `col_id` if it has no entries. Summing
    `n` therefore gives a group's record count without a second scan. `extra_aggs` adds named aggregates.
    """
    rows = matrix.keep(*by, _count_expr(count)).rows
    array_col, col_id, value = (
        ("entries", "_item.col_id", "_item.value")
        if matrix.is_sparse
        else ("vec", "_at", "_item")
    )
    exploded = rows.select(*by, "n", posexplode_outer(array_col).alias("_at", "_item"))
    is_first = coalesce("_at", lit(0)) == 0
    return exploded.groupBy(*by, col(col_id).alias("col_id")).agg(
        F.sum(when(is_first, col("n"))).alias("n"),
        F.sum(value).alias("total"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def totals_to_sparse_rows(
    totals: DataFrame, width: int, by: Sequence[str] = ()
) -> RowMatrix:
    """Convert the output of `column_totals` to one sparse row per group, with at most `width` entries."""
    entries = collect_entries(col("col_id"), col("total")).alias("entries")
    sums = totals.groupBy(*by).agg(
        F.sum("n").alias("n"), lit(width).cast("bigint").alias("size"), entries
    )
    return RowMatrix(_drop_empty_total(sums, by), width)


def _count_expr(count: Column | None) -> Column:
    return (lit(1) if count is None else count).alias("n")


def _drop_empty_total(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums if by else sums.where(col("n").isNotNull())


def _sum_dense_rows(matrix: RowMatrix, by: Sequence[str], template: str) -> RowMatrix:
    width = matrix.width
    sums_sql = ", ".join(
        f"sum({template.format(element)})"
        for element in element_terms("vec", min(width, UNROLLED_WIDTH))
    )
    aggs = [
        F.sum("n").alias("n"),
        expr(f"cast(array({sums_sql}) AS array<double>)").alias("vec"),
    ]
    if width <= UNROLLED_WIDTH:
        return matrix.with_rows(
            _drop_empty_total(matrix.rows.groupBy(*by).agg(*aggs), by)
        )
    # Split wide rows into chunks, sum each chunk independently, then concatenate the results in order.
    chunks = matrix.rows.withColumn(
        "_start", explode(sequence(lit(1), lit(width), lit(UNROLLED_WIDTH)))
    )
    chunks = (
        chunks.withColumn("vec", F.slice("vec", "_start", UNROLLED_WIDTH))
        .groupBy(*by, "_start")
        .agg(*aggs)
    )
    ordered = sort_array(collect_list(struct("_start", "vec")))
    merged = chunks.groupBy(*by).agg(
        F.max("n").alias("n"), F.slice(flatten(ordered["vec"]), 1, width).alias("vec")
    )
    return matrix.with_rows(_drop_empty_total(merged, by))
