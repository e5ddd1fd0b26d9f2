"""Two-stage pipelines in which the second job reads the first job's output as is. Reruns reuse that output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowloom.matrix import Layout
from rowloom.operators.products import transpose_times
from rowloom.plans.inputs import load_matrix, load_rows
from rowloom.plans.means import column_means_job
from rowloom.plans.products import load_transposed, stage_as_rows
from rowloom.plans.scoring import dot_products_job
from rowloom.plans.stages import StageCheckpoints
from rowloom.sources.binary_vectors import KeyType
from rowloom.sources.output import StagedOutput, require_path_absent
from rowloom.sources.shapes import UNDECLARED, DimensionSpec, read_declared_sizes


def transpose_then_means_job(
    spark: SparkSession,
    input_path: str,
    transpose_path: str,
    means_path: str,
    *,
    shape_paths: Sequence[str] = (),
    rows: DimensionSpec = UNDECLARED,
    cols: DimensionSpec = UNDECLARED,
    binary_keys: KeyType | None = None,
    layout: Layout | None = None,
) -> None:
    """Write the transpose of a matrix as sparse rows, then write their column means as one sparse vector.

    Each mean is the sum of an input row divided by the number of non-empty columns. The number of rows must
    be declared. Records that are out of bounds or contain NaN or infinity are quarantined.
    """
    num_rows, num_cols = map(
        read_declared_sizes(spark, shape_paths).resolve, (rows, cols)
    )

    def write_transpose(output: StagedOutput) -> None:
        cells = load_transposed(
            output, input_path, layout, (num_rows, num_cols), finite=True
        )
        stage_as_rows(output, cells, (num_cols, num_rows), binary_keys)

    StageCheckpoints(
        spark, input_path, shape=[num_rows, num_cols], binary_keys=binary_keys
    ).run(transpose_path, write_transpose)
    column_means_job(
        spark, transpose_path, means_path, sparse=True, layout=Layout.SPARSE
    )


def product_then_scores_job(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    weights_path: str,
    product_path: str,
    scores_path: str,
    *,
    width_b: int | None = None,
    layout_a: Layout | None = None,
    layout_b: Layout | None = None,
) -> None:
    """Write `transpose(A) * B` as sparse rows, one per column of A, then score them against named weights.

    All-zero rows are not written, so they are not scored. Records with NaN or infinity are quarantined.
    """

    def write_product(output: StagedOutput) -> None:
        matrix_a = load_matrix(output, path_a, layout_a, None, finite=True, side="a")
        matrix_b = load_rows(output, path_b, layout_b, width_b, finite=True, side="b")
        stage_as_rows(
            output, transpose_times(matrix_a, matrix_b), (None, matrix_b.width)
        )

    require_path_absent(spark, scores_path)
    StageCheckpoints(spark, path_a, path_b, width=width_b).run(
        product_path, write_product
    )
    dot_products_job(
        spark,
        product_path,
        weights_path,
        scores_path,
        finite=True,
        layout=Layout.SPARSE,
    )
