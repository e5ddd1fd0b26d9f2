"""Compare a Spark result with the result of a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

RELATIVE_ERROR = 1e-9
ABSOLUTE_ERROR = 1e-8


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source_path = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source_path}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)


def _sorted_rows(table):
    columns_floats_last = sorted(
        table.columns, key=lambda column: "double" in str(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=_sort_key
    )


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(ours, theirs):
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return _is_close(list(ours.items()), list(theirs.items()))
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(
            ours, theirs, rel_tol=RELATIVE_ERROR, abs_tol=ABSOLUTE_ERROR
        )
    return ours == theirs
