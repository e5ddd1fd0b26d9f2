"""Column expressions on dense vectors (`array<double>`) and sparse entry lists."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

# Up to these widths, sums and dot products are unrolled so that they stay in whole-stage code generation.
# A dot product becomes a single generated method, which the JVM would not compile if it were any longer.
UNROLLED_WIDTH = 64
UNROLLED_DOT_WIDTH = 32


def typed_literal(value: object, ddl: str) -> Column:
    """Build a literal of any nested type. It is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), ddl)


def vector_literal(vector: ArrayLike) -> Column:
    return typed_literal(np.asarray(vector, dtype=float).tolist(), "array<double>")


def subtract_vectors(vec: Column, other: Column) -> Column:
    return zip_with(vec, other, lambda x, y: x - y)


def divide_vector(vec: Column, divisor: Column) -> Column:
    return transform(vec, lambda x: x / divisor)


def element_terms(column: str, width: int) -> list[str]:
    """Return a SQL expression for each element of a dense vector column."""
    return [f"get({column}, {index})" for index in range(width)]


def sum_of_products(left: Sequence[str], right: Sequence[str]) -> Column:
    """Compute the dot product of two lists of SQL expressions."""
    return expr(
        " + ".join(f"{x} * {y}" for x, y in zip(left, right, strict=True)) or "0D"
    )


def dense_dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two dense vector columns. Zero times NaN or infinity is NaN."""
    if width <= UNROLLED_DOT_WIDTH:
        return sum_of_products(element_terms(left, width), element_terms(right, width))
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def sparse_dot(entries: Column, weights: Column) -> Column:
    """Compute the dot product of sparse entries and a column-to-weight map, over the columns present in both."""
    return aggregate(
        entries,
        lit(0.0),
        lambda acc, entry: acc
        + coalesce(entry["value"] * try_element_at(weights, entry["col_id"]), lit(0.0)),
    )


def make_entry(col_id: Column, value: Column) -> Column:
    return struct(col_id.cast("bigint").alias("col_id"), value.alias("value"))


def drop_zero_entries(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["value"] != 0)


def entries_from_dense(vec: Column) -> Column:
    """Convert a dense vector to its non-zero entries, sorted by column. NaN counts as non-zero."""
    return drop_zero_entries(
        transform(vec, lambda value, index: make_entry(index, value))
    )


def sum_duplicate_entries(entries: Column) -> Column:
    """Sum entries that share a column id. Lists without duplicates are returned unchanged."""

    def merge_duplicates(sorted_entries: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return ~get(sorted_entries, end)["col_id"].eqNullSafe(
                sorted_entries[end - 1]["col_id"]
            )

        def sum_runs(run_ends: Column) -> Column:
            def sum_run(end: Column, run_index: Column) -> Column:
                start = coalesce(get(run_ends, run_index - 1), lit(0))
                values = F.slice(sorted_entries, start + 1, end - start)["value"]
                return make_entry(
                    sorted_entries[start]["col_id"],
                    aggregate(values, lit(0.0), lambda a, b: a + b),
                )

            return transform(run_ends, sum_run)

        return _evaluate_once(
            F.filter(sequence(lit(1), size(sorted_entries)), is_run_end), sum_runs
        )

    has_duplicates = size(array_distinct(entries["col_id"])) < size(entries)
    return when(
        has_duplicates, _evaluate_once(sort_array(entries), merge_duplicates)
    ).otherwise(entries)


def dense_from_entries(entries: Column, width: int | Column) -> Column:
    """Convert entries with unique column ids to a dense vector of length `width`, in O(width) time.

    Each entry is padded with zeros to fill the gap since the previous one. A sentinel entry at index `width`
    supplies the trailing zeros and is then sliced off.
    """

    def fill_gaps(sorted_entries: Column) -> Column:
        def pad_entry(entry: Column, index: Column) -> Column:
            gap = (
                entry["col_id"]
                - coalesce(get(sorted_entries, index - 1)["col_id"], lit(-1))
                - 1
            )
            return concat(
                array_repeat(lit(0.0), gap.cast("int")), array(entry["value"])
            )

        return F.slice(flatten(transform(sorted_entries, pad_entry)), 1, width)

    return _evaluate_once(
        concat(sort_array(entries), array(make_entry(lit(width), lit(0.0)))), fill_gaps
    )


def collect_entries(col_id: Column, value: Column) -> Column:
    """Aggregate a group's non-zero cells into entries sorted by column. Null values are dropped."""
    return sort_array(collect_list(when(value != 0, make_entry(col_id, value))))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` per element in lambdas that reference it."""
    return transform(array(value), func)[0]
