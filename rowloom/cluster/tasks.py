"""Run NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.scratch import new_scratch_path
from rowloom.functions.blocks import to_vector_column
from rowloom.matrix import RowMatrix

BatchesFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_NUMBERS_PER_SLICE = 1 << 20
_PACKAGE = __name__.partition(".")[0]
_shipped_to: set[str] = set()
_lock = threading.Lock()


def map_arrow_partitions(
    df: DataFrame, func: BatchesFunction, schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on the non-empty batches, suppressing NumPy's invalid-value and overflow warnings."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_wrap_task(func), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_arrow_partitions`, but call `func` once per batch."""
    return map_arrow_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: BatchesFunction, schema: str
) -> DataFrame:
    """Like `map_arrow_partitions`, but call `func` once per `key` group. The caller must bound the work per group."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(_wrap_task(func), schema)


def map_vectors(
    matrix: RowMatrix, func: Callable[[pa.RecordBatch], np.ndarray], width: int
) -> RowMatrix:
    """Replace the vectors in each slice of rows with the dense block returned by `func`, preserving the labels."""
    labels = matrix.labels
    slice_size = max(1, _NUMBERS_PER_SLICE // max(1, width))

    def transform_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, slice_size)
            for start in range(0, batch.num_rows, slice_size)
        ):
            yield pa.record_batch(
                {
                    **{label: rows[label] for label in labels},
                    "vec": to_vector_column(func(rows)),
                }
            )

    fields = [
        *(matrix.rows.schema[label] for label in labels),
        StructField("vec", ArrayType(DoubleType())),
    ]
    return RowMatrix(
        map_batches(matrix.rows, transform_batch, StructType(fields)), width
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        path = HadoopPath(spark, f"{new_scratch_path(spark, _PACKAGE)}.zip")
        path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(path.uri)
        _shipped_to.add(app_id)


def _wrap_task(func: BatchesFunction) -> BatchesFunction:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(invalid="ignore", over="ignore"):
            yield from func(batch for batch in batches if batch.num_rows)

    return wrapper


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for child in directory.iterdir():
        if child.is_dir():
            _add_sources(archive, child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            archive.writestr(f"{prefix}/{child.name}", child.read_bytes())
