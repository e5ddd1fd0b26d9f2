"""Convert a whole matrix between dense rows, sparse rows and cells."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from rowloom.cluster.tasks import map_vectors
from rowloom.errors import ShapeError
from rowloom.functions.blocks import as_dense_block
from rowloom.functions.rules import cell_rules
from rowloom.functions.vectors import (
    collect_entries,
    dense_from_entries,
    entries_from_dense,
    sum_duplicate_entries,
    drop_zero_entries,
)
from rowloom.limits import require_fits_in_task_memory
from rowloom.matrix import Layout, Matrix, RowMatrix, get_records_df
from rowloom.operators.adding import add_cells, sum_rows
from rowloom.operators.validation import enforce_rules


def explode_elements(
    rows: RowMatrix | DataFrame, position: str = "col_id", value: str = "value"
) -> DataFrame:
    """Explode dense or sparse rows into one row per stored element, preserving labels, duplicates and zeros."""
    rows = get_records_df(rows)
    layout = Layout.of(rows)
    labels = [name for name in rows.columns if name not in layout.fields]
    # With a non-outer explode, Spark would add an empty-vector filter that evaluates each vector a second time.
    elements = (
        inline_outer("entries") if layout is Layout.SPARSE else posexplode_outer("vec")
    )
    exploded = rows.select(*labels, elements.alias(position, value)).where(
        col(position).isNotNull()
    )
    return exploded.select(*labels, col(position).cast("bigint"), value)


def to_cells(matrix: Matrix) -> DataFrame:
    """Convert to one cell per non-zero position, summing records that share a `row_id`."""
    if not isinstance(matrix, RowMatrix):
        return add_cells(matrix)
    if matrix.is_sparse:
        return add_cells(explode_elements(matrix.keep("row_id")))
    # Sum dense rows before exploding them, so the shuffle moves one record per row instead of one per cell.
    return explode_elements(sum_rows(matrix, ["row_id"]).keep("row_id")).where(
        col("value") != 0
    )


def to_sparse(
    matrix: Matrix, width: int | None = None, row_ids: DataFrame | None = None
) -> RowMatrix:
    """Convert to sparse rows with distinct, non-zero entries in ascending column order.

    Rows are converted independently, without a shuffle. Cells are summed and require a `width`; see
    `assemble_rows` for `row_ids`.
    """
    if not isinstance(matrix, RowMatrix):
        if width is None:
            raise ShapeError("cells do not know their width; pass one")
        return assemble_rows(
            add_cells(enforce_rules(matrix, cell_rules(width, finite=False))),
            width,
            row_ids,
        )
    if matrix.is_sparse:
        entries = sort_array(drop_zero_entries(sum_duplicate_entries(col("entries"))))
    else:
        entries = entries_from_dense(col("vec"))
    size = lit(matrix.width).cast("bigint")
    return matrix.with_rows(
        matrix.rows.select(*matrix.labels, size.alias("size"), entries.alias("entries"))
    )


def to_dense(
    matrix: Matrix, width: int | None = None, row_ids: DataFrame | None = None
) -> RowMatrix:
    """Convert to dense rows. Takes the same inputs as `to_sparse`."""
    rows = (
        matrix if isinstance(matrix, RowMatrix) else to_sparse(matrix, width, row_ids)
    )
    if not rows.is_sparse:
        return rows
    require_fits_in_task_memory(rows.spark, rows.width, "one dense row")
    return map_vectors(rows, partial(as_dense_block, width=rows.width), rows.width)


def merge_duplicate_entries(matrix: RowMatrix) -> RowMatrix:
    """Sum entries with the same `col_id` within each sparse record. Dense rows are returned unchanged."""
    if not matrix.is_sparse:
        return matrix
    return matrix.with_rows(
        matrix.rows.withColumn("entries", sum_duplicate_entries(col("entries")))
    )


def densify_aggregated_rows(matrix: RowMatrix) -> RowMatrix:
    """Densify a few aggregated rows with unique columns. Slower per row than `to_dense`, but needs no Python worker."""
    if not matrix.is_sparse:
        return matrix
    require_fits_in_task_memory(matrix.spark, matrix.width, "one dense row")
    vec = dense_from_entries(col("entries"), matrix.width)
    return matrix.with_rows(matrix.rows.select(*matrix.labels, vec.alias("vec")))


def assemble_rows(
    cells: DataFrame, width: int, row_ids: DataFrame | None = None
) -> RowMatrix:
    """Group distinct cells into sparse rows. No group can exceed `width` entries.

    The cell layout omits all-zero rows, so any `row_id` in `row_ids` that has no cells gets an empty row.
    """
    cells = cells.select("row_id", "col_id", "value")
    if row_ids is not None:
        cells = cells.unionByName(
            row_ids.select("row_id").dropna().distinct(), allowMissingColumns=True
        )
    rows = _repartition_and_group(cells, "row_id").agg(
        lit(width).cast("bigint").alias("size"),
        collect_entries(col("col_id"), col("value")).alias("entries"),
    )
    return RowMatrix(rows, width)


def assemble_segments(cells: DataFrame, length: int) -> DataFrame:
    """Group distinct cells into row segments, for rows that are too long to fit in one record.

    Segment `s` holds the row's entries with `s * length <= col_id < (s + 1) * length`, in ascending order.
    """
    segment = expr(f"col_id div {length} - if(col_id % {length} < 0, 1, 0)")
    return _repartition_and_group(
        cells.withColumn("segment", segment), "row_id", "segment"
    ).agg(
        count("*").alias("n_entries"),
        collect_entries(col("col_id"), col("value")).alias("entries"),
    )


def collect_row_entries(cells: DataFrame) -> DataFrame:
    """Group distinct cells into unsorted `entries` per `row_id`. The column count must already be validated."""
    return _repartition_and_group(cells, "row_id").agg(
        collect_list(struct("col_id", "value")).alias("entries")
    )


def _repartition_and_group(cells: DataFrame, *keys: str) -> GroupedData:
    # Repartition first to skip map-side aggregation: partial lists are no smaller than the cells they contain.
    return cells.repartition(*keys).groupBy(*keys)
