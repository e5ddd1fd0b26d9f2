"""Record validation rules and their failure reasons."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class ValidationRule(NamedTuple):
    """A SQL condition that a valid record must satisfy. A null result counts as a failure.

    If `each` is set, the condition applies to every element `e` of that array column.
    """

    reason: str
    condition: str
    each: str | None = None


CELL_IDS_RULE = ValidationRule("null_id", "row_id IS NOT NULL AND col_id IS NOT NULL")


def dense_rules(width: int, finite: bool) -> list[ValidationRule]:
    rules = [
        ValidationRule("null_vector", "vec IS NOT NULL"),
        ValidationRule("wrong_width", f"size(vec) = {width}"),
        ValidationRule("null_element", "e IS NOT NULL", each="vec"),
    ]
    return [*rules, finite_rule("e", each="vec")] if finite else rules


def sparse_rules(width: int | str, finite: bool) -> list[ValidationRule]:
    rules = [
        ValidationRule("null_vector", "entries IS NOT NULL"),
        ValidationRule("wrong_width", f"size = {width}"),
        ValidationRule(
            "null_element",
            "e.col_id IS NOT NULL AND e.value IS NOT NULL",
            each="entries",
        ),
        ValidationRule(
            "bad_index", f"e.col_id >= 0 AND e.col_id < {width}", each="entries"
        ),
    ]
    return [*rules, finite_rule("e.value", each="entries")] if finite else rules


def cell_rules(width: int | None, finite: bool) -> list[ValidationRule]:
    """Return the validation rules for matrix cells. If `width` is None, column ids are not range-checked."""
    rules = [CELL_IDS_RULE, ValidationRule("null_element", "value IS NOT NULL")]
    if width is not None:
        rules.append(ValidationRule("bad_index", f"col_id >= 0 AND col_id < {width}"))
    return [*rules, finite_rule("value")] if finite else rules


def finite_rule(value_expr: str, each: str | None = None) -> ValidationRule:
    """Return a rule that rejects infinite values. It also rejects NaN, which Spark orders above infinity."""
    return ValidationRule("not_finite", f"abs({value_expr}) < double('Infinity')", each)


def row_id_rule(num_rows: int) -> ValidationRule:
    return ValidationRule("bad_row_id", f"row_id >= 0 AND row_id < {num_rows}")


def not_null_rule(column: str) -> ValidationRule:
    return ValidationRule(f"null_{column}", f"{column} IS NOT NULL")


# Additional rules for rows whose ids appear in the output.
ROW_KEY_RULES = (not_null_rule("row_id"),)


def all_rules_pass(rules: Sequence[ValidationRule]) -> Column:
    """Combine the rules into one predicate. Scalar conditions can be pushed down, and each array is traversed once."""
    conditions: dict[str | None, list[str]] = {}
    for rule in rules:
        conditions.setdefault(rule.each, []).append(f"({rule.condition})")
    return expr(
        " AND ".join(
            _wrap_forall(array_col, " AND ".join(parts))
            for array_col, parts in conditions.items()
        )
    )


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason of the first failing rule, or null for a valid record."""
    reason_exprs = (
        f"if({_wrap_forall(rule.each, rule.condition)}, NULL, '{rule.reason}')"
        for rule in rules
    )
    return expr(f"coalesce({', '.join(reason_exprs)})")


def _wrap_forall(array_col: str | None, condition: str) -> str:
    return condition if array_col is None else f"forall({array_col}, e -> {condition})"
