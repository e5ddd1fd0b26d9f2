"""Jobs that score a stored matrix against a directory of named weight vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from rowloom.errors import InputError
from rowloom.functions.rules import CELL_IDS_RULE
from rowloom.matrix import Layout
from rowloom.operators.local import create_empty_df
from rowloom.operators.pair_scores import compute_pair_scores
from rowloom.operators.projection import project_rows
from rowloom.operators.scorer import Scorer
from rowloom.operators.scoring import keyed_scores
from rowloom.operators.validation import ValidationResult
from rowloom.plans.inputs import load_rows, validate_input, make_width_resolver
from rowloom.plans.one_scan import (
    REJECTED,
    with_rejected_placeholders,
    write_and_quarantine,
)
from rowloom.sources.matrices import read_records
from rowloom.sources.output import staged_output
from rowloom.sources.scores import SCORES_SCHEMA, ScoreFormat, stage_scores
from rowloom.sources.side_files import read_offset, read_weights, weights_width


def dot_products_job(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    output_path: str,
    *,
    file_format: ScoreFormat = ScoreFormat.PARQUET,
    sort: bool = False,
    finite: bool = False,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the dot product of every row with every named vector, keyed by "<row_id>_<name>".

    The matrix is read once, and only `sort` causes a shuffle. With `finite`, rows and weights containing NaN or
    infinity are excluded.
    """
    with staged_output(spark, output_path) as output:
        width_resolver = make_width_resolver(
            partial(weights_width, spark, weights_path)
        )
        validation = validate_input(
            spark, input_path, layout, width, finite=finite, find_width=width_resolver
        )
        matrix = with_rejected_placeholders(validation, input_path, "row_id")
        scorer = Scorer(read_weights(spark, weights_path, matrix.width, finite), matrix)
        if (first_vector_name := scorer.first_name()) is None:
            output.quarantine(validation.rejected)
            stage_scores(
                output, create_empty_df(spark, SCORES_SCHEMA), file_format, sort=False
            )
            return
        # Scoring duplicates each invalid record once per weight vector, so keep only one copy.
        scores = scorer.all_scores(matrix).where(
            col(REJECTED).isNull() | (col("name") == first_vector_name)
        )
        is_direct_write = ScoreFormat(file_format) is ScoreFormat.PARQUET and not sort
        scores_path = (
            output.data_path if is_direct_write else output.work_folder("scores").uri
        )
        write_and_quarantine(
            output,
            keyed_scores(scores, REJECTED),
            validation,
            scores_path,
            carrier="key",
        )
        if not is_direct_write:
            stage_scores(
                output,
                spark.read.schema(SCORES_SCHEMA).parquet(scores_path),
                file_format,
                sort,
            )


def pair_scores_job(
    spark: SparkSession,
    pairs_path: str,
    rows_path: str,
    weights_path: str,
    output_path: str,
    *,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Write the `score` of each requested (row, item) pair, using a weight matrix with one row per item.

    The pairs are the distinct (`row_id`, `col_id`) keys of a cell table, whose values are ignored. A pair scores 0
    if its row or item has no valid record.
    """
    with staged_output(spark, output_path) as output:
        cells = read_records(spark, pairs_path, Layout.CELLS)
        if Layout.of(cells) is not Layout.CELLS:
            raise InputError(f"{pairs_path} holds rows, but the pairs must be cells")
        pairs = ValidationResult(cells, None, [CELL_IDS_RULE])
        output.quarantine(pairs.rejected, "pairs")
        weights = load_rows(
            output, weights_path, layout, width, finite=True, side="weights"
        )
        rows = load_rows(output, rows_path, layout, width, finite=True, side="rows")
        output.write(
            compute_pair_scores(
                pairs.accepted.withColumnRenamed("col_id", "item_id"), rows, weights
            )
        )


def project_rows_job(
    spark: SparkSession,
    input_path: str,
    basis_path: str,
    output_path: str,
    *,
    means_path: str | None = None,
    layout: Layout | None = None,
    width: int | None = None,
) -> None:
    """Centre rows on stored or computed column means and write their projection `score` for each named basis vector."""
    with staged_output(spark, output_path) as output:
        matrix = load_rows(output, input_path, layout, width, finite=True).keep(
            "row_id"
        )
        mean = read_offset(spark, means_path, matrix.width) if means_path else None
        output.write(
            project_rows(
                matrix, read_weights(spark, basis_path, matrix.width, finite=True), mean
            )
        )
