"""Convert raw records to a validated matrix, either filtering out invalid records or failing on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import multimode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, desc, lit, raise_error, when

from rowloom.errors import InputError
from rowloom.functions.rules import (
    ValidationRule,
    all_rules_pass,
    cell_rules,
    dense_rules,
    first_failure_reason,
    sparse_rules,
)
from rowloom.matrix import Layout, Matrix, RowMatrix

_RULES = {
    Layout.DENSE: dense_rules,
    Layout.SPARSE: sparse_rules,
    Layout.CELLS: cell_rules,
}
_WIDTH_INFERENCE_SAMPLE_SIZE = 100


@dataclass(frozen=True, eq=False)
class ValidationResult:
    """Records split by a list of validation rules. Each record is either accepted or rejected, never both."""

    records: DataFrame
    width: int | None
    rules: Sequence[ValidationRule]

    @property
    def accepted(self) -> DataFrame:
        return self.records.where(all_rules_pass(self.rules))

    @property
    def rejected(self) -> DataFrame:
        """The invalid records with all their columns, plus the `reason` from the first failed rule."""
        is_invalid = ~all_rules_pass(self.rules).eqNullSafe(True)
        return self.records.where(is_invalid).withColumn(
            "reason", first_failure_reason(self.rules)
        )

    @property
    def matrix(self) -> Matrix:
        """The accepted records as a `Matrix` that can be passed to operators."""
        return _to_matrix_unchecked(self.accepted, self.width)


def screen(
    records: DataFrame,
    width: int | None = None,
    *,
    finite: bool = False,
    also: Sequence[ValidationRule] = (),
) -> ValidationResult:
    """Validate dense rows, sparse rows or cells.

    For rows, `width` defaults to the most common width. NaN and infinities are invalid only if `finite`
    is set. The additional rules in `also` are evaluated after the layout's built-in rules.
    """
    layout = Layout.of(records)
    if width is None and layout is not Layout.CELLS:
        width = common_width(records)
    return ValidationResult(records, width, [*_RULES[layout](width, finite), *also])


def as_matrix(
    records: DataFrame, width: int | None = None, *, finite: bool = False
) -> Matrix:
    """Validate like `screen`, but return a matrix that fails any action that reads an invalid record."""
    validation = screen(records, width, finite=finite)
    return _to_matrix_unchecked(
        enforce_rules(records, validation.rules), validation.width
    )


def enforce_rules(records: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Fail on the first record that violates a rule. The check is a filter, so column pruning cannot drop it."""
    error_message = concat(lit("faulty matrix record: "), first_failure_reason(rules))
    return records.where(
        when(all_rules_pass(rules), True).otherwise(raise_error(error_message))
    )


def record_width(layout: Layout) -> Column:
    """Return an expression for a raw row's unvalidated width, which is null if missing."""
    if layout is Layout.CELLS:
        raise InputError("cells have no width of their own")
    return col("size") if layout is Layout.SPARSE else array_size("vec").cast("bigint")


def common_width(records: DataFrame, count: str | None = None) -> int:
    """Return the most common row width (the smallest on a tie), or 0 if there are no rows. Requires one scan.

    `count` optionally names a column with the number of rows that each record represents.
    """
    widths = records.withColumn("width", record_width(Layout.of(records))).where(
        col("width") >= 0
    )
    width_counts = widths.groupBy("width").agg(F.sum(count or lit(1)).alias("votes"))
    most_common = width_counts.orderBy(desc("votes"), "width").first()
    return most_common["width"] if most_common else 0


def likely_width(records: DataFrame) -> int:
    """Estimate `common_width` from the first records. Callers must verify the estimate."""
    widths = records.select(record_width(Layout.of(records)).alias("width")).where(
        col("width") >= 0
    )
    return min(
        multimode(row["width"] for row in widths.take(_WIDTH_INFERENCE_SAMPLE_SIZE)),
        default=0,
    )


def _to_matrix_unchecked(records: DataFrame, width: int | None) -> Matrix:
    return records if Layout.of(records) is Layout.CELLS else RowMatrix(records, width)
