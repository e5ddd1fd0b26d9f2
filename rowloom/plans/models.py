"""Jobs that fit a decomposition or a linear model and save it in a format that other jobs can load.

Rows with NaN or infinity are quarantined, since a single one would corrupt the whole model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, lit, pmod

from rowloom.cluster.scratch import materialize
from rowloom.errors import DependentColumnsError
from rowloom.matrix import Layout
from rowloom.models.factorization import factorize, predict
from rowloom.models.kmeans import kmeans
from rowloom.models.logistic import fit_logistic_regression
from rowloom.models.naive_bayes import fit_naive_bayes
from rowloom.models.pca import fit_pca, fit_stochastic_pca, project_onto_components
from rowloom.models.qr import orthonormalize
from rowloom.models.regression import fit_ridge_regression, solve_sparse_least_squares
from rowloom.models.svd import stochastic_svd, truncated_svd
from rowloom.operators.local import create_labelled_vectors, create_named_vectors
from rowloom.plans.inputs import (
    load_cells,
    load_labelled_rows,
    load_matrix,
    load_rows,
    require_rows,
    validate_input,
)
from rowloom.plans.stages import StageCheckpoints
from rowloom.sources.models import (
    create_components_df,
    read_pca,
    stage_linear_model,
    stage_pca,
)
from rowloom.sources.output import StagedOutput, staged_output
from rowloom.sources.side_files import read_weights

UPPER_FACTOR = "_upper"
LEFT_VECTORS = "left"
RIGHT_VECTORS = "right"
SINGULAR_VALUES = "singular_values"
ROW_FACTORS = "row_factors"
COL_FACTORS = "col_factors"
HELD_OUT = "held_out"


def pca_job(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    components: int,
    *,
    stochastic: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Fit PCA and write the column `means` and leading `components`. Wide sparse matrices require `stochastic`."""
    with staged_output(spark, model_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True, also=())
        stage_pca(
            output, (fit_stochastic_pca if stochastic else fit_pca)(matrix, components)
        )


def pca_reduce_job(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    components: int,
    *,
    stochastic: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Fit PCA and write each row's projection onto the principal components. Reruns skip completed stages."""
    validation = validate_input(spark, input_path, layout, width, finite=True)
    matrix = require_rows(validation.matrix, input_path).keep("row_id")
    fit = fit_stochastic_pca if stochastic else fit_pca

    def write_reduced(output: StagedOutput) -> None:
        output.quarantine(validation.rejected)
        output.write(
            project_onto_components(
                matrix, read_pca(spark, model_path, matrix.width)
            ).rows
        )

    options = {
        "width": matrix.width,
        "components": components,
        "stochastic": stochastic,
    }
    checkpoints = StageCheckpoints(spark, input_path, **options)
    checkpoints.run(
        model_path, lambda output: stage_pca(output, fit(matrix, components))
    )
    checkpoints.run(output_path, write_reduced)


def qr_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the QR decomposition of a tall matrix: Q as dense rows, and the triangular factor R in `_upper`."""
    with staged_output(spark, output_path) as output:
        factors = orthonormalize(
            load_rows(output, input_path, layout, width, finite=True).keep("row_id")
        )
        if factors is None:
            raise DependentColumnsError(
                f"the columns of {input_path} are linearly dependent"
            )
        upper = create_labelled_vectors(
            spark, factors.upper, row_id=pa.array(range(len(factors.upper)))
        )
        output.attach(UPPER_FACTOR, upper.rows)
        output.write(factors.q.rows)


def truncated_svd_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rank: int,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the leading right singular vectors of a row matrix as named vectors, with their singular values."""
    with staged_output(spark, output_path) as output:
        values, vectors = truncated_svd(
            load_rows(output, input_path, layout, width, finite=True, also=()), rank
        )
        output.write(create_components_df(spark, vectors, singular_value=values))


def stochastic_svd_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rank: int,
    *,
    seed: int = 0,
    layout: Layout | None = None,
) -> None:
    """Write an approximate SVD of a matrix that is both tall and wide: `left`, `right` and `singular_values`."""
    with staged_output(spark, output_path) as output:
        left, values, right = stochastic_svd(
            load_cells(output, input_path, layout), rank, seed=seed
        )
        output.attach(LEFT_VECTORS, left.rows)
        output.attach(RIGHT_VECTORS, right.rows)
        output.attach(
            SINGULAR_VALUES, create_labelled_vectors(spark, values[None]).rows
        )


def kmeans_job(
    spark: SparkSession,
    input_path: str,
    starts_path: str,
    output_path: str,
    *,
    iterations: int = 10,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Run k-means from named initial centroids, and write the final centroids with their cluster sizes `n`."""
    with staged_output(spark, output_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True, also=())
        output.write(
            kmeans(
                matrix,
                read_weights(spark, starts_path, matrix.width, finite=True),
                iterations,
            ).rows
        )


def ridge_job(
    spark: SparkSession,
    features_path: str,
    responses_path: str,
    model_path: str,
    *,
    penalty: float = 0.01,
    layout: Layout | None = None,
    width: int | None = None,
    responses_width: int | None = None,
) -> None:
    """Fit ridge regression for each column of a dense response matrix, and write `weights` and `intercepts`."""
    with staged_output(spark, model_path) as output:
        features = load_rows(
            output, features_path, layout, width, finite=True, side="features"
        )
        responses = load_rows(
            output,
            responses_path,
            Layout.DENSE,
            responses_width,
            finite=True,
            side="responses",
        )
        stage_linear_model(output, fit_ridge_regression(features, responses, penalty))


def least_squares_job(
    spark: SparkSession,
    features_path: str,
    responses_path: str,
    output_path: str,
    *,
    response: int = 0,
    penalty: float = 0.001,
    layout: Layout | None = None,
    width: int | None = None,
    responses_width: int | None = None,
) -> None:
    """Regress one response column on a wide sparse matrix (no intercept), and write the weights as a named vector."""
    with staged_output(spark, output_path) as output:
        features = load_rows(
            output, features_path, layout, width, finite=True, side="features"
        )
        responses = load_rows(
            output,
            responses_path,
            Layout.DENSE,
            responses_width,
            finite=True,
            side="responses",
        )
        weights = solve_sparse_least_squares(features, responses, penalty, response)
        output.write(
            create_named_vectors(spark, [str(response)], np.array([weights])).rows
        )


def logistic_regression_job(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    model_path: str,
    *,
    penalty: float = 0.005,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Fit multinomial logistic regression on labelled dense rows, and write class `weights` and `intercepts`."""
    with staged_output(spark, model_path) as output:
        labelled_rows = load_labelled_rows(
            output, input_path, labels_path, layout, width
        )
        stage_linear_model(output, fit_logistic_regression(labelled_rows, penalty))


def naive_bayes_job(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    model_path: str,
    *,
    smoothing: float = 1.0,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Fit naive Bayes on labelled sparse rows, and write class `weights` and `intercepts` (the log priors)."""
    with staged_output(spark, model_path) as output:
        labelled_rows = load_labelled_rows(
            output, input_path, labels_path, layout, width
        )
        stage_linear_model(output, fit_naive_bayes(labelled_rows, smoothing))


def factorize_job(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    *,
    rank: int = 8,
    iterations: int = 3,
    hold_out_one_in: int | None = None,
) -> None:
    """Fit `row_factors` and `col_factors` from a cell log, using each pair's mean positive value as its rating.

    If `hold_out_one_in` is set, pairs whose row and column ids are equal modulo that number are excluded from
    training. Their predictions are written to `held_out` to evaluate how well the factors generalise.
    """
    with staged_output(spark, model_path) as output:
        positive_cells = load_matrix(
            output, input_path, Layout.CELLS, None, finite=True
        ).where(col("value") > 0)
        ratings = materialize(
            positive_cells.groupBy("row_id", "col_id").agg(avg("value").alias("value")),
            "ratings",
        )
        is_held_out = lit(False)
        if hold_out_one_in:
            is_held_out = pmod("row_id", lit(hold_out_one_in)) == pmod(
                "col_id", lit(hold_out_one_in)
            )
        factors = factorize(ratings.where(~is_held_out), rank, iterations)
        output.attach(
            ROW_FACTORS, factors.rows.rows.withColumn("mean", lit(factors.mean))
        )
        output.attach(COL_FACTORS, factors.cols.rows)
        if hold_out_one_in:
            output.attach(
                HELD_OUT,
                predict(
                    ratings.where(is_held_out).withColumnRenamed("value", "rating"),
                    factors,
                ),
            )
