"""Convert model-sized arrays, such as a mean or a few components, between NumPy and DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowloom.cluster.sizes import collect_or_raise
from rowloom.errors import InputError, ShapeError
from rowloom.functions.blocks import to_vector_column
from rowloom.limits import DOUBLE_BYTES, MODEL_BYTES
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import to_dense


def collect_single_vector(source: RowMatrix | ArrayLike, width: int) -> np.ndarray:
    """Return a sequence or a single-row matrix as an array of `width` doubles."""
    if isinstance(source, RowMatrix):
        rows = to_dense(source.keep()).rows.take(2)
        if len(rows) != 1:
            raise InputError(
                f"expected exactly one vector, found {'several' if rows else 'none'}"
            )
        source = rows[0]["vec"]
    vector = np.asarray(source, dtype=float)
    if vector.shape != (width,):
        raise ShapeError(
            f"the vector has shape {vector.shape}, but the matrix is {width} wide"
        )
    return vector


def collect_named_vectors(
    vectors: RowMatrix, width: int
) -> tuple[list[str], np.ndarray]:
    """Collect the names in UTF-8 byte order and their vectors as rows of an array, which must fit in task memory."""
    if vectors.width != width:
        raise ShapeError(
            f"the vectors are {vectors.width} wide, but the matrix is {width} wide"
        )
    max_rows = MODEL_BYTES.of(vectors.spark) // (DOUBLE_BYTES * (width + 1))
    rows = collect_or_raise(
        to_dense(vectors.keep("name")).rows, max_rows, "named vectors"
    )
    rows.sort(key=lambda row: row["name"])
    return [row["name"] for row in rows], np.array(
        [row["vec"] for row in rows]
    ).reshape(len(rows), width)


def create_labelled_vectors(
    spark: SparkSession, vectors: np.ndarray, **labels: pa.Array
) -> RowMatrix:
    """Create dense rows from a two-dimensional array and one array per label column."""
    table = pa.table({**labels, "vec": to_vector_column(vectors)})
    return RowMatrix(spark.createDataFrame(table).coalesce(1), vectors.shape[1])


def create_named_vectors(
    spark: SparkSession,
    names: Sequence[str],
    vectors: np.ndarray,
    **extra_cols: np.ndarray,
) -> RowMatrix:
    """Create dense rows with a `name`, as the scoring operators expect, plus any extra numeric columns."""
    arrow_cols = {label: pa.array(values) for label, values in extra_cols.items()}
    return create_labelled_vectors(
        spark, vectors, name=pa.array(names, pa.string()), **arrow_cols
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).drop("id").to(struct_type.toNullable())


def arrays_to_df(spark: SparkSession, **arrays: np.ndarray) -> DataFrame:
    """Convert same-shaped arrays to one row per position and one column per array. Masked values become null."""
    row_ids, col_ids = np.indices(next(iter(arrays.values())).shape, dtype=np.int64)
    columns = {"row_id": row_ids, "col_id": col_ids, **arrays}
    return spark.createDataFrame(
        pa.table({name: pa.array(array.ravel()) for name, array in columns.items()})
    )
