"""Map arbitrary 64-bit ids to contiguous indices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rowloom.cluster.joins import LookupJoiner
from rowloom.cluster.threads import run_concurrently
from rowloom.operators.ordering import with_row_index

_DICTIONARY_ROW_BYTES = 24


class Dictionary(NamedTuple):
    """An id-to-index lookup table and its row count."""

    table: DataFrame
    size: int


class CompactMatrix(NamedTuple):
    cells: DataFrame
    rows: Dictionary
    cols: Dictionary


def build_id_dictionary(df: DataFrame, id_col: str, index_col: str) -> Dictionary:
    """Assign each distinct id a zero-based index in ascending order. The ids are range-partitioned, not collected."""
    table = with_row_index(df.select(id_col).distinct().orderBy(id_col), index_col)
    return Dictionary(table, table.count())


def compact_indices(cells: DataFrame) -> CompactMatrix:
    """Replace cell ids with order-preserving indices, keeping the originals as `source_row_id` and `source_col_id`.

    `cells` is scanned three times.
    """
    row_dict, col_dict = run_concurrently(
        cells.sparkSession,
        lambda: build_id_dictionary(cells, "row_id", "row_index"),
        lambda: build_id_dictionary(cells, "col_id", "col_index"),
    )
    indexed = cells
    for key, dictionary in (("col_id", col_dict), ("row_id", row_dict)):
        indexed = LookupJoiner(
            indexed, key, dictionary.size * _DICTIONARY_ROW_BYTES, like=cells
        ).join(dictionary.table)
    reindexed = indexed.selectExpr(
        "row_index AS row_id",
        "col_index AS col_id",
        "value",
        "row_id AS source_row_id",
        "col_id AS source_col_id",
    )
    return CompactMatrix(reindexed, row_dict, col_dict)
