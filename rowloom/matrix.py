"""The three DataFrame layouts for storing a matrix. Indices are zero-based and missing entries are zero."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession

from rowloom.errors import InputError

ENTRIES_TYPE = "array<struct<col_id:bigint,value:double>>"


class Layout(str, Enum):
    DENSE = "dense"
    SPARSE = "sparse"
    CELLS = "cells"

    @property
    def fields(self) -> dict[str, str]:
        """Names and Spark SQL types of the columns that hold the matrix data."""
        return _FIELDS[self]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @classmethod
    def of(cls, df: DataFrame) -> Layout:
        columns = set(df.columns)
        for layout in cls:
            if columns.issuperset(layout.fields):
                return layout
        raise InputError(
            f"the columns {df.columns} hold neither dense rows, sparse rows nor cells"
        )


_FIELDS = {
    Layout.DENSE: {"vec": "array<double>"},
    Layout.SPARSE: {"size": "bigint", "entries": ENTRIES_TYPE},
    Layout.CELLS: {"col_id": "bigint", "value": "double"},
}

CELLS_SCHEMA = f"row_id bigint, {Layout.CELLS.ddl}"


@dataclass(frozen=True, eq=False)
class RowMatrix:
    """Dense or sparse row vectors, validated to have length `width` and no nulls.

    Create one with `screen`, which quarantines invalid records, or with `as_matrix`, which fails on them.
    Sparse entries may still be unsorted, zero or duplicated; duplicates are summed.

    All non-vector columns are *labels*: `row_id` for a matrix, `name` for a set of weight
    vectors, and any other columns the caller keeps. Row-wise operators pass labels through.
    """

    rows: DataFrame
    width: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def layout(self) -> Layout:
        return Layout.of(self.rows)

    @property
    def is_sparse(self) -> bool:
        return self.layout is Layout.SPARSE

    @property
    def labels(self) -> list[str]:
        vector_fields = self.layout.fields
        return [name for name in self.rows.columns if name not in vector_fields]

    def keep(self, *labels: str | Column) -> RowMatrix:
        """Return the same vectors with only the given label columns."""
        return self.with_rows(self.rows.select(*labels, *self.layout.fields))

    def with_rows(self, rows: DataFrame) -> RowMatrix:
        return RowMatrix(rows, self.width)


# Operators that support every layout accept either a RowMatrix or a plain DataFrame of cells.
Matrix = RowMatrix | DataFrame


def get_records_df(matrix: Matrix) -> DataFrame:
    return matrix.rows if isinstance(matrix, RowMatrix) else matrix
