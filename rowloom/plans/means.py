"""Jobs that compute column statistics and use them to centre or standardize a matrix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

from rowloom.cluster.scratch import materialize
from rowloom.functions.rules import ROW_KEY_RULES
from rowloom.limits import fits_in_task_memory
from rowloom.matrix import Layout
from rowloom.operators.centering import fit_scaling, standardize, subtract_vector
from rowloom.operators.layout import densify_aggregated_rows, to_dense, to_sparse
from rowloom.operators.means import compute_group_means
from rowloom.operators.profiling import compute_column_quantiles
from rowloom.plans.inputs import (
    load_labelled_rows,
    load_rows,
    require_rows,
    validate_input,
    make_width_resolver,
)
from rowloom.plans.one_scan import (
    REJECTED,
    ScannedMeans,
    scan_means,
    with_rejected_placeholders,
    write_and_quarantine,
)
from rowloom.plans.stages import StageCheckpoints
from rowloom.sources.binary_vectors import KeyType, stage_binary_vectors
from rowloom.sources.output import StagedOutput, staged_output
from rowloom.sources.side_files import (
    SINGLE_VECTOR_KEY,
    as_offset_file,
    create_offset_file,
    offset_width,
    read_offset,
)

SCALING_MEANS = "_means"
SCALING_STDDEVS = "_stddevs"
MEDIANS = "_medians"


def column_means_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    sparse: bool = False,
    binary_keys: KeyType | None = None,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the column means of a matrix as one vector in a single file, overwriting any existing output.

    The vector is dense unless `sparse` is set or it would not fit in task memory. Sparse Parquet output also
    includes the record count `n`. The matrix is read once.
    """
    with staged_output(spark, output_path, replace=True) as output:
        means, _, rejected = scan_means(
            spark, input_path, layout, width, finite=False, also=()
        )
        output.quarantine(rejected)
        means = (
            to_sparse(means)
            if sparse or not fits_in_task_memory(spark, means.width)
            else densify_aggregated_rows(means)
        )
        if binary_keys:
            keyed_means = means.with_rows(means.rows.coalesce(1)).keep(
                lit(SINGLE_VECTOR_KEY).alias("row_id")
            )
            stage_binary_vectors(output, keyed_means, binary_keys)
        else:
            output.write(
                as_offset_file(means, "n") if means.is_sparse else as_offset_file(means)
            )


def subtract_vector_job(
    spark: SparkSession,
    input_path: str,
    vector_path: str,
    output_path: str,
    *,
    binary_keys: KeyType | None = None,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Subtract a stored vector from every row of a matrix, and write dense rows with their original keys.

    For Parquet output the matrix is read once.
    """
    with staged_output(spark, output_path) as output:
        find_width = make_width_resolver(partial(offset_width, spark, vector_path))
        validation = validate_input(
            spark, input_path, layout, width, finite=False, find_width=find_width
        )
        matrix = require_rows(validation.matrix, input_path).keep("row_id")
        offset = read_offset(spark, vector_path, matrix.width)
        if binary_keys:
            output.quarantine(validation.rejected)
            stage_binary_vectors(output, subtract_vector(matrix, offset), binary_keys)
        else:
            shifted = subtract_vector(
                with_rejected_placeholders(validation, input_path, "row_id"), offset
            )
            write_and_quarantine(
                output,
                shifted.rows.select("row_id", "vec", REJECTED),
                validation,
                output.data_path,
            )


def center_columns_job(
    spark: SparkSession,
    input_path: str,
    means_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Prepare a matrix for PCA: write its column means, then its mean-centred rows.

    The matrix is read twice, and reruns skip completed stages. Rows with NaN or infinity are quarantined,
    since a single non-finite value would propagate to the whole column.
    """

    def write_means(output: StagedOutput) -> ScannedMeans:
        scan_result = scan_means(
            spark, input_path, layout, width, finite=True, also=ROW_KEY_RULES
        )
        output.write(as_offset_file(densify_aggregated_rows(scan_result.means)))
        return scan_result

    def write_centred(scan_result: ScannedMeans | None, output: StagedOutput) -> None:
        if scan_result:
            _, validation, rejected = scan_result
        else:
            find_width = make_width_resolver(partial(offset_width, spark, means_path))
            validation = validate_input(
                spark, input_path, layout, width, finite=True, find_width=find_width
            )
            rejected = validation.rejected
        output.quarantine(rejected)
        # The means are missing only for an empty matrix, so the zero default never affects a row.
        means = read_offset(
            spark, means_path, validation.width, default=np.zeros(validation.width)
        )
        output.write(subtract_vector(validation.matrix.keep("row_id"), means).rows)

    checkpoints = StageCheckpoints(spark, input_path, width=width)
    checkpoints.run(
        output_path, partial(write_centred, checkpoints.run(means_path, write_means))
    )


def standardize_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Scale every column to mean 0 and variance 1, saving `_means` and `_stddevs` for scaling new data."""
    with staged_output(spark, output_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True).keep(
            "row_id"
        )
        scaling = fit_scaling(matrix)
        output.attach(SCALING_MEANS, create_offset_file(spark, scaling.mean))
        output.attach(SCALING_STDDEVS, create_offset_file(spark, scaling.stddev))
        output.write(standardize(matrix, scaling).rows)


def quantiles_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write approximate percentiles of every column, plus a `_medians` vector for outlier-robust centring."""
    percentiles = sorted({*percents, 50})
    with staged_output(spark, output_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True, also=())
        quantiles = materialize(
            compute_column_quantiles(
                matrix, [percent / 100 for percent in percentiles]
            ),
            "quantiles",
        )
        medians = quantiles.selectExpr(
            "0L AS row_id", "col_id", f"quantiles[{percentiles.index(50)}] AS value"
        )
        output.attach(MEDIANS, as_offset_file(to_dense(medians, matrix.width)))
        percentile_pairs = inline(arrays_zip(lit(percentiles), "quantiles")).alias(
            "percent", "value"
        )
        output.write(
            quantiles.select("col_id", "n", percentile_pairs).select(
                "col_id", "percent", "n", "value"
            )
        )


def class_centroids_job(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write each class centroid as a named vector that the scoring job can load, with the class size `n`."""
    with staged_output(spark, output_path) as output:
        labelled_rows = load_labelled_rows(
            output, input_path, labels_path, layout, width
        )
        output.write(
            compute_group_means(labelled_rows, ["label"]).rows.withColumnRenamed(
                "label", "name"
            )
        )
