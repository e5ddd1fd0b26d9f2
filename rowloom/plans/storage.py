"""Jobs that change how a matrix is stored without changing its values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowloom.matrix import Layout, get_records_df
from rowloom.operators.indexing import compact_indices
from rowloom.operators.layout import to_cells, to_dense, to_sparse
from rowloom.operators.shape import check_shape
from rowloom.plans.inputs import load_cells, load_matrix, load_rows
from rowloom.sources.binary_vectors import KeyType, stage_binary_vectors
from rowloom.sources.matrices import repartition_and_sort, read_records
from rowloom.sources.output import staged_output
from rowloom.sources.shapes import (
    UNDECLARED,
    DimensionSpec,
    read_declared_sizes,
    stage_shape,
)

ROW_DICTIONARY = "_row_dictionary"
COL_DICTIONARY = "_col_dictionary"


def validate_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Copy the valid records of a raw matrix unchanged, and quarantine invalid records in full with a reason."""
    with staged_output(spark, output_path) as output:
        output.write(
            get_records_df(load_matrix(output, input_path, layout, width, finite=True))
        )


def check_shape_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    shape_paths: Sequence[str] = (),
    rows: DimensionSpec = UNDECLARED,
    cols: DimensionSpec = UNDECLARED,
    layout: Layout | None = None,
) -> None:
    """Check a raw row matrix against its declared shape and write a one-row report."""
    with staged_output(spark, output_path) as output:
        declared_shape = map(
            read_declared_sizes(spark, shape_paths).resolve, (rows, cols)
        )
        output.write(
            check_shape(read_records(spark, input_path, layout), *declared_shape)
        )


def compaction_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_files: int,
    *,
    replace: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Compact a matrix into `num_files` files, each sorted by row key. Set `replace` to allow in-place compaction."""
    with staged_output(spark, output_path, replace) as output:
        matrix = load_matrix(output, input_path, layout, width, finite=False)
        output.write(repartition_and_sort(get_records_df(matrix), num_files))


def convert_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target: Layout,
    *,
    row_id_paths: Sequence[str] = (),
    finite: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Rewrite a matrix as Parquet in the `target` layout.

    Converting cells to rows requires `width`. In that case, every `row_id` in the tables at `row_id_paths` gets
    an output row, even if it is all zeros.
    """
    with staged_output(spark, output_path) as output:
        matrix = load_matrix(output, input_path, layout, width, finite=finite)
        if target is Layout.CELLS:
            output.write(to_cells(matrix))
            return
        id_tables = [
            spark.read.schema("row_id bigint").parquet(path) for path in row_id_paths
        ]
        convert = to_dense if target is Layout.DENSE else to_sparse
        output.write(
            convert(
                matrix, width, reduce(DataFrame.union, id_tables) if id_tables else None
            ).rows
        )


def export_vectors_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    key_type: KeyType = KeyType.LONG,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the rows of a matrix as SequenceFiles of binary vectors, a format every job also accepts as input."""
    with staged_output(spark, output_path) as output:
        stage_binary_vectors(
            output, load_rows(output, input_path, layout, width, finite=False), key_type
        )


def compact_indices_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
) -> None:
    """Reindex rows and columns contiguously from 0, and write the cells with both ID mappings and the new `_shape`."""
    with staged_output(spark, output_path) as output:
        reindexed = compact_indices(load_cells(output, input_path, layout))
        output.attach(ROW_DICTIONARY, reindexed.rows.table)
        output.attach(COL_DICTIONARY, reindexed.cols.table)
        stage_shape(output, reindexed.rows.size, reindexed.cols.size)
        output.write(reindexed.cells)
