"""Stateless streaming jobs that score each incoming row independently."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowloom.functions.rules import ROW_KEY_RULES
from rowloom.matrix import Layout
from rowloom.operators.projection import project_rows
from rowloom.operators.scoring import dot_products
from rowloom.sources.side_files import read_offset, read_weights
from rowloom.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun


def stream_dot_products(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Score incoming rows against named weight vectors and append the scores. Weights are read once at startup."""
    run = StreamRun(spark, output_path, pace)
    matrix = run.read(input_path, layout, width, finite=False, also=ROW_KEY_RULES).keep(
        "row_id", "load_date"
    )
    return run.start_appending(
        dot_products(matrix, read_weights(spark, weights_path, width))
    )


def stream_project_rows(
    spark: SparkSession,
    input_path: str,
    offset_path: str,
    basis_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Project incoming rows into the reduced space defined by a stored offset and basis, and append the results."""
    run = StreamRun(spark, output_path, pace)
    matrix = run.read(input_path, layout, width, finite=True, also=ROW_KEY_RULES).keep(
        "row_id"
    )
    basis = read_weights(spark, basis_path, width, finite=True)
    return run.start_appending(
        project_rows(matrix, basis, read_offset(spark, offset_path, width))
    )
