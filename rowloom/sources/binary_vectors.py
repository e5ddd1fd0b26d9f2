"""Read and write matrices and named vectors in the binary SequenceFile format used by Hadoop-based solvers."""

from __future__ import annotations

from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError, ShapeError
from rowloom.functions import writables
from rowloom.functions.blocks import to_dense_block, to_sparse_block
from rowloom.functions.rules import all_rules_pass, sparse_rules
from rowloom.functions.vectors import (
    dense_from_entries,
    entries_from_dense,
    sum_duplicate_entries,
)
from rowloom.matrix import Layout, RowMatrix
from rowloom.sources.output import StagedOutput, staged_output
from rowloom.sources.sequence_files import (
    Header,
    read_header,
    read_sequence_files,
    write_sequence_files,
)


class KeyType(str, Enum):
    INT = "int"
    LONG = "long"
    TEXT = "text"


_KEY_CLASSES = {
    KeyType.INT: writables.INT_CLASS,
    KeyType.LONG: writables.LONG_CLASS,
    KeyType.TEXT: writables.TEXT_CLASS,
}
_INTEGER_KEYS = {writables.INT_CLASS: np.int32, writables.LONG_CLASS: np.int64}
_ID_FIELD = "row_id", "bigint"
_MAX_WIDTH = 2**31 - 1


def read_binary_vectors(
    spark: SparkSession, path: str, layout: Layout | None = None, prefix: str = ""
) -> DataFrame:
    """Read unvalidated vectors with their `row_id` (`name` for text keys), `file_name` and increasing `pos`.

    Files may mix dense and sparse vectors. All are converted to `layout`, which defaults to the layout of
    the first vector. Only files whose names start with `prefix` are read. Keys other than int, long or text
    become null ids, so jobs that ignore ids can still read the file.
    """
    sample_file = HadoopPath(spark, path).first_data_file(prefix)
    if sample_file is None:
        raise InputError(f"{path} holds no files")
    key_col, key_type = (
        ("name", "string")
        if read_header(sample_file).key_class == writables.TEXT_CLASS
        else _ID_FIELD
    )
    schema = f"key {key_type}, {Layout.DENSE.ddl}, {Layout.SPARSE.ddl}"
    records = read_sequence_files(spark, path, _decode, schema, prefix)
    if layout is None:
        first_row = records.select(col("vec").isNull()).first()
        layout = Layout.SPARSE if first_row and first_row[0] else Layout.DENSE
    size = col("size")
    entries = col("entries")
    vec = col("vec")
    if layout is Layout.DENSE:
        densified = dense_from_entries(sum_duplicate_entries(entries), size)
        vec_cols = [
            coalesce(
                vec, when(all_rules_pass(sparse_rules("size", finite=False)), densified)
            ).alias("vec")
        ]
    else:
        vec_cols = [size, coalesce(entries, entries_from_dense(vec)).alias("entries")]
    return records.select(col("key").alias(key_col), *vec_cols, "file_name", "pos")


def write_binary_vectors(
    matrix: RowMatrix, path: str, key_type: KeyType = KeyType.LONG
) -> None:
    """Write vectors to a new directory, keyed by `row_id`, or by text keys for named vectors.

    Most solvers expect int keys. The write fails if an id overflows the key type; use `compact_indices`
    to bring ids into range.
    """
    with staged_output(matrix.spark, path) as output:
        stage_binary_vectors(output, matrix, key_type)


def stage_binary_vectors(
    output: StagedOutput, matrix: RowMatrix, key_type: KeyType
) -> None:
    width = matrix.width
    is_sparse = matrix.is_sparse
    key_class = _KEY_CLASSES[KeyType(key_type)]
    if width > _MAX_WIDTH:
        raise ShapeError(
            f"binary vectors can be at most {_MAX_WIDTH} wide, not {width}"
        )

    def encode(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        keys = _encode_keys(batch["key"], key_class)
        if is_sparse:
            return keys, writables.encode_sparse_vectors(
                to_sparse_block(batch["entries"]), width
            )
        return keys, writables.encode_dense_vectors(to_dense_block(batch["vec"], width))

    keyed_matrix = matrix.keep(
        col("row_id" if "row_id" in matrix.labels else "name").alias("key")
    )
    write_sequence_files(
        keyed_matrix.rows, output.data_path, key_class, writables.VECTOR_CLASS, encode
    )


def _encode_keys(keys: pa.Array, key_class: str) -> pa.Array:
    if key_class in _INTEGER_KEYS:
        return writables.to_big_endian(
            keys.cast(pa.from_numpy_dtype(_INTEGER_KEYS[key_class])).to_numpy()
        )
    return writables.encode_texts(keys.cast(pa.string()))


def _decode(header: Header, keys: pa.Array, values: pa.Array) -> dict[str, pa.Array]:
    if header.value_class != writables.VECTOR_CLASS:
        raise InputError(
            f"records of {header.key_class} and {header.value_class} are not keyed vectors"
        )
    if header.key_class in _INTEGER_KEYS:
        keys = pa.array(
            writables.from_big_endian(keys, _INTEGER_KEYS[header.key_class]), pa.int64()
        )
    elif header.key_class == writables.TEXT_CLASS:
        keys = writables.decode_texts(keys)
    else:
        keys = pa.nulls(len(keys), pa.int64())
    return {"key": keys, **writables.decode_vectors(values)}
