"""Size measurements used to decide whether a DataFrame can be broadcast or collected."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rowloom.errors import TooLargeError

_WORD_BYTES = 8


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of `df` with a single aggregation over the data."""
    row_bytes = sum(
        (_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(_WORD_BYTES),
    )
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def collect_up_to(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    table = _limit_plus_one(df, max_rows).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_or_raise(df: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect a DataFrame that is expected to be small, raising `TooLargeError` if it exceeds `max_rows`."""
    rows = _limit_plus_one(df, max_rows).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"there are more than {max_rows} {description}")
    return [row.asDict() for row in rows]


def _limit_plus_one(df: DataFrame, max_rows: int) -> DataFrame:
    return df.limit(min(max_rows + 1, 2**31 - 1))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes. Supports scalars, strings, and arrays of numbers or flat numeric structs."""
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        words_per_element = (
            len(data_type.elementType) + 2
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return _WORD_BYTES * (
            3 + words_per_element * coalesce(array_size(value), lit(0)).cast("bigint")
        )
    return _WORD_BYTES
