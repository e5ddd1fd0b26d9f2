"""Small test matrices and helpers for collecting results. All values are exactly representable as floats."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rowloom import as_matrix
from tests.made_up_shop import SCHEMAS

A = [[1, 2, 3], [4, 0, 6], [7, 8, 12], [0, 6, -1]]
B = [[1, 0], [0, 1], [1, 1], [2, -1]]
P = [[1, 0], [0, 2], [-1, 1]]
WEIGHTS = {"a": [1, 0, -1], "b_x": [0.5, 0.5, 0]}
# Five columns wide, with an empty row, a gap in its ids and two all-zero columns.
S = {0: [2, 0, 0, 4, 0], 1: [0, 0, 0, 0, 0], 2: [0, -4, 0, 8, 0], 5: [6, 0, 0, 0, 0]}

_TYPES = dict(field for fields in SCHEMAS.values() for field in fields)


def to_keyed_rows(rows):
    """Return (key, vector) pairs from a dict, a list of such pairs, or a list of vectors keyed by index."""
    if isinstance(rows, dict):
        return list(rows.items())
    return [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]


def to_arrow_table(**columns):
    return pa.table(
        {name: pa.array(values, _TYPES[name]) for name, values in columns.items()}
    )


def dense_table(rows, key="row_id", **columns):
    pairs = to_keyed_rows(rows)
    return to_arrow_table(
        **{key: [key for key, _ in pairs]}, vec=[vec for _, vec in pairs], **columns
    )


def sparse_table(rows, key="row_id", **columns):
    """Build a sparse table with entries reversed and split in half, to mimic unsorted, duplicated raw entries."""
    pairs = to_keyed_rows(rows)
    entries = [
        [(col, value / 2) for col, value in enumerate(vec) if value != 0][::-1] * 2
        for _, vec in pairs
    ]
    return to_arrow_table(
        **{key: [key for key, _ in pairs]},
        size=[len(vec) for _, vec in pairs],
        entries=entries,
        **columns
    )


def dense(spark, rows, key="row_id", **columns):
    return as_matrix(
        spark.createDataFrame(dense_table(rows, key, **columns)),
        len(to_keyed_rows(rows)[0][1]),
    )


def sparse(spark, rows, key="row_id", **columns):
    return as_matrix(
        spark.createDataFrame(sparse_table(rows, key, **columns)),
        len(to_keyed_rows(rows)[0][1]),
    )


def cells(spark, rows):
    nonzero_cells = [
        (key, col, float(value))
        for key, vec in to_keyed_rows(rows)
        for col, value in enumerate(vec)
        if value != 0
    ]
    row_ids, col_ids, values = zip(*nonzero_cells) if nonzero_cells else ([], [], [])
    return spark.createDataFrame(
        to_arrow_table(row_id=row_ids, col_id=col_ids, value=values)
    )


def write(path, table):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def vectors(matrix, key="row_id"):
    """Collect the dense vectors of a matrix or DataFrame, sorted by key."""
    return [
        row.vec
        for row in sorted(
            getattr(matrix, "rows", matrix).collect(), key=lambda row: row[key]
        )
    ]


def as_lists(df, shape, value_col="value"):
    """Collect cells into nested lists, asserting that their coordinates are unique."""
    rows = df.collect()
    assert len({(row.row_id, row.col_id) for row in rows}) == len(rows)
    array = np.zeros(shape)
    for row in rows:
        array[row.row_id, row.col_id] = row[value_col]
    return array.tolist()


def scores_by_name(df):
    scores = {}
    for row in sorted(df.collect(), key=lambda row: row.row_id):
        scores.setdefault(row.name, []).append(row.score)
    return scores
