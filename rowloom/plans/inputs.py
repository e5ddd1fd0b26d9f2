"""Input loading shared by all jobs: read a matrix, validate it and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowloom.cluster.scratch import materialize
from rowloom.errors import InputError
from rowloom.functions.rules import ROW_KEY_RULES, ValidationRule
from rowloom.matrix import Layout, Matrix, RowMatrix
from rowloom.operators.evaluation import join_labels
from rowloom.operators.layout import to_cells
from rowloom.operators.validation import (
    ValidationResult,
    common_width,
    likely_width,
    screen,
)
from rowloom.sources.matrices import read_labels, read_records
from rowloom.sources.output import StagedOutput
from rowloom.sources.shapes import read_stored_width

# Infers the width of raw rows when none is declared.
WidthResolver = Callable[[DataFrame], int]


def validate_input(
    spark: SparkSession,
    path: str,
    layout: Layout | None,
    width: int | None,
    *,
    finite: bool,
    also: Sequence[ValidationRule] = ROW_KEY_RULES,
    find_width: WidthResolver = common_width,
) -> ValidationResult:
    """Read and validate the records at `path`. Jobs that ignore row ids pass an empty `also`.

    The expected row width comes from `width`, the stored metadata or `find_width`, in that order of precedence.
    """
    records = read_records(spark, path, layout)
    if width is None and Layout.of(records) is not Layout.CELLS:
        width = read_stored_width(spark, path)
        width = find_width(records) if width is None else width
    return screen(records, width, finite=finite, also=also)


def make_width_resolver(get_operand_width: Callable[[], int]) -> WidthResolver:
    """Build a resolver that uses the other operand's width, or a full scan if the first rows suggest another width."""

    def resolve_width(records: DataFrame) -> int:
        width = get_operand_width()
        return width if width == likely_width(records) else common_width(records)

    return resolve_width


def load_matrix(
    output: StagedOutput,
    path: str,
    layout: Layout | None,
    width: int | None,
    *,
    finite: bool,
    also: Sequence[ValidationRule] = ROW_KEY_RULES,
    side: str | None = None,
) -> Matrix:
    """Load the valid records at `path` and quarantine the rest. Use `side` to give each input its own quarantine."""
    validation = validate_input(
        output.spark, path, layout, width, finite=finite, also=also
    )
    output.quarantine(validation.rejected, side)
    return validation.matrix


def load_rows(
    output: StagedOutput,
    path: str,
    layout: Layout | None,
    width: int | None,
    *,
    finite: bool,
    also: Sequence[ValidationRule] = ROW_KEY_RULES,
    side: str | None = None,
) -> RowMatrix:
    """Like `load_matrix`, but require a row layout, since the cell layout does not preserve all-zero rows."""
    return require_rows(
        load_matrix(output, path, layout, width, finite=finite, also=also, side=side),
        path,
    )


def load_labelled_rows(
    output: StagedOutput,
    path: str,
    labels_path: str,
    layout: Layout | None,
    width: int | None,
) -> RowMatrix:
    """Load the finite rows and join each to its `label`, dropping unlabelled rows."""
    return join_labels(
        load_rows(output, path, layout, width, finite=True),
        read_labels(output.spark, labels_path),
    )


def load_cells(output: StagedOutput, path: str, layout: Layout | None) -> DataFrame:
    """Load a matrix in any layout as distinct, finite cells, materialized for repeated reads."""
    return materialize(
        to_cells(load_matrix(output, path, layout, None, finite=True)), "cells"
    )


def require_rows(matrix: Matrix, path: str) -> RowMatrix:
    if not isinstance(matrix, RowMatrix):
        raise InputError(
            f"{path} holds cells, but this job needs rows; convert it first"
        )
    return matrix
