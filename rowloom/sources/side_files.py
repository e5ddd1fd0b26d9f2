"""Small vector files used as side inputs to matrix jobs: named weights and offsets to subtract.

A location is a file, a directory, a versioned table, or `TABLE#FOLDER`. The last form selects one of many
small folders packed into a single Parquet table, where the `folder`, `file_name` and `pos` columns locate each
record. Records are ordered by file name and then position, and the last valid one takes precedence.

A packed table cannot distinguish an empty folder from a mistyped name, so a folder with no records raises an
error unless it is marked optional with `TABLE#FOLDER?`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError
from rowloom.functions.rules import not_null_rule
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import to_dense
from rowloom.operators.local import create_empty_df, create_labelled_vectors
from rowloom.operators.validation import common_width, screen
from rowloom.operators.versions import get_latest_records
from rowloom.sources.binary_vectors import read_binary_vectors
from rowloom.sources.matrices import infer_stored_layout
from rowloom.sources.sequence_files import is_sequence_file
from rowloom.sources.tables import is_table, read_table

# Job output files start with this prefix; anything else in a weights directory is ignored.
PART_PREFIX = "part-"
# The key under which a single vector, such as the column means, is stored.
SINGLE_VECTOR_KEY = 1

_POSITION_COLUMNS = ["file_name", "pos"]


def split_location(location: str) -> tuple[str, str | None]:
    """Split `TABLE#FOLDER` into its path and folder. The folder is None for any other location."""
    table_path, separator, folder = location.rpartition("#")
    return (table_path, folder) if separator and "/" not in folder else (location, None)


def select_packed_folder(packed_df: DataFrame, folder: str) -> DataFrame:
    """Filter a packed table to the records of one folder."""
    records = packed_df.where(col("folder") == folder.removesuffix("?"))
    if not folder.endswith("?") and records.isEmpty():
        raise InputError(f"the packed table has no folder {folder!r}")
    return records


def weights_width(spark: SparkSession, location: str) -> int:
    """Return the most common width among the named vectors."""
    return common_width(_read_vectors(spark, location, "name string", PART_PREFIX))


def offset_width(spark: SparkSession, location: str) -> int:
    """Return the most common width among the stored offsets."""
    return common_width(_read_vectors(spark, location, "vec_key int", ""))


def read_weights(
    spark: SparkSession, location: str, width: int, finite: bool = False
) -> RowMatrix:
    """Read the latest valid weight vector for each name. In a directory, only `part-` files are read."""
    return get_latest_vectors(
        _read_vectors(spark, location, "name string", PART_PREFIX), width, finite
    ).keep("name")


def get_latest_vectors(
    records: DataFrame,
    width: int,
    finite: bool = False,
    by: tuple[str, ...] = ("name",),
) -> RowMatrix:
    """Return the latest valid record per `by` key, with `n_overridden` counting the valid records it supersedes."""
    valid_df = screen(
        records, width, finite=finite, also=[not_null_rule("name")]
    ).accepted
    latest_df = get_latest_records(valid_df, by, _POSITION_COLUMNS)
    return RowMatrix(
        latest_df.withColumn("n_overridden", col("n_records") - 1).drop("n_records"),
        width,
    )


def read_offset(
    spark: SparkSession, location: str, width: int, default: np.ndarray | None = None
) -> np.ndarray:
    """Read the last vector of the given `width` with no nulls. If none exists, return `default` or raise if unset."""
    valid_matrix = screen(
        _read_vectors(spark, location, "vec_key int", ""), width
    ).matrix
    last_row = (
        to_dense(valid_matrix.keep(*_POSITION_COLUMNS))
        .rows.orderBy(*map(desc, _POSITION_COLUMNS))
        .first()
    )
    if last_row is None and default is None:
        raise InputError(f"{location} holds no usable vector of width {width}")
    return default if last_row is None else np.array(last_row["vec"])


def as_offset_file(vector: RowMatrix, *labels: str) -> DataFrame:
    """Convert a one-row matrix to a single-partition DataFrame in the format that `read_offset` expects."""
    return vector.keep(lit(SINGLE_VECTOR_KEY).alias("vec_key"), *labels).rows.coalesce(
        1
    )


def create_offset_file(spark: SparkSession, vector: np.ndarray) -> DataFrame:
    """Create an offset DataFrame from a NumPy array, in the same format as `as_offset_file`."""
    return create_labelled_vectors(
        spark, vector[None], vec_key=pa.array([SINGLE_VECTOR_KEY], pa.int32())
    ).rows


def _read_vectors(
    spark: SparkSession, location: str, key_field: str, prefix: str
) -> DataFrame:
    """Read each record's key, vector, file name and position from files whose names start with `prefix`."""
    path, folder = split_location(location)
    if folder is not None:
        return select_packed_folder(spark.read.parquet(path), folder).where(
            col("file_name").startswith(prefix)
        )
    input_path = HadoopPath(spark, path)
    if not input_path.exists():
        raise InputError(f"{path} does not exist")
    if is_table(spark, path):
        return read_table(spark, path).selectExpr("*", "'' AS file_name", "0L AS pos")
    prefix = "" if input_path.is_file() else prefix
    sample_file = input_path.first_data_file(prefix)
    if sample_file is None:
        return create_empty_df(
            spark, f"{key_field}, vec array<double>, file_name string, pos bigint"
        )
    if is_sequence_file(sample_file):
        return read_binary_vectors(spark, path, prefix=prefix)
    reader = spark.read.schema(
        f"{key_field}, {infer_stored_layout(spark, sample_file).ddl}"
    )
    records = reader.parquet(path, pathGlobFilter=f"{prefix}*")
    return records.selectExpr("*", "_metadata.file_name", "_metadata.row_index AS pos")
