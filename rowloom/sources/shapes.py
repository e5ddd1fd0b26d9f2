"""Matrix dimensions declared in small JSON metadata files rather than computed from the data.

Only the first line of a shape file is parsed, and it is ignored unless it is a JSON object of integers.
Files in a directory are merged in name order, with later fields overriding earlier ones.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.sizes import collect_or_raise
from rowloom.errors import ShapeError
from rowloom.sources.output import StagedOutput
from rowloom.sources.side_files import select_packed_folder, split_location

SHAPE = "_shape"
_SHAPE_FILE = f"{SHAPE}/part-00000"
_MAX_SHAPE_FILES = 100_000


@dataclass(frozen=True)
class DimensionSpec:
    """Specifies how to resolve a matrix dimension.

    `field` is looked up in every shape folder, and later folders take precedence. If the folders use
    different field names, pass a list with one name per folder. An explicit `number` overrides all of them.
    """

    field: Sequence[str] | str | None = None
    number: int | None = None


UNDECLARED = DimensionSpec()


class DeclaredSizes:
    """Dimension fields read from shape folders, ordered from lowest to highest precedence."""

    def __init__(self, folders: Sequence[Mapping[str, int]]):
        self._folders = folders

    def find(self, field: str | Sequence[str]) -> int | None:
        names = [field] if isinstance(field, str) else list(field)
        if len(names) == 1:
            names *= len(self._folders)
        if len(names) != len(self._folders):
            raise ShapeError(
                f"{len(names)} field names were given for {len(self._folders)} shape folders"
            )
        matches = [
            folder[name] for folder, name in zip(self._folders, names) if name in folder
        ]
        return matches[-1] if matches else None

    def resolve(self, spec: DimensionSpec) -> int | None:
        """Return the dimension's size, or None if `spec` is empty. Raise if no folder declares its field."""
        declared_size = None if spec.field is None else self.find(spec.field)
        if spec.field is not None and declared_size is None:
            raise ShapeError(f"no shape file declares {spec.field!r}")
        return declared_size if spec.number is None else spec.number


def read_declared_sizes(spark: SparkSession, locations: Sequence[str]) -> DeclaredSizes:
    """Read dimensions from shape files, directories of shape files, or packed folders with a `content` column."""
    folder_fields: list[dict[str, int]] = [{} for _ in locations]
    if locations:
        line_dfs = [
            _read_first_lines(spark, location, index)
            for index, location in enumerate(locations)
        ]
        rows = collect_or_raise(
            reduce(DataFrame.union, line_dfs), _MAX_SHAPE_FILES, "shape files"
        )
        for row in sorted(rows, key=lambda row: row["file_name"]):
            folder_fields[row["source"]].update(_parse_integer_fields(row["line"]))
    return DeclaredSizes(folder_fields)


def stage_shape(output: StagedOutput, num_rows: int | None, num_cols: int) -> None:
    """Stage the output's shape file with `numCols` and, if the row ids are bounded, `numRows`."""
    num_rows_field = {} if num_rows is None else {"numRows": num_rows}
    output.attach_text(
        _SHAPE_FILE, json.dumps({**num_rows_field, "numCols": num_cols}) + "\n"
    )


def read_stored_width(spark: SparkSession, path: str) -> int | None:
    """Return the width recorded in the matrix's shape file, or None if there is none."""
    matrix_path = HadoopPath(spark, path)
    if matrix_path.is_file() or not (matrix_path / _SHAPE_FILE).exists():
        return None
    return _parse_integer_fields((matrix_path / _SHAPE_FILE).read_bytes().decode()).get(
        "numCols"
    )


def _read_first_lines(
    spark: SparkSession, location: str, source_index: int
) -> DataFrame:
    path, folder = split_location(location)
    if folder is None:
        files = spark.read.text(path, wholetext=True).selectExpr(
            "_metadata.file_name", "value AS content"
        )
    else:
        packed_df = spark.read.schema(
            "folder string, file_name string, content string"
        ).parquet(path)
        files = select_packed_folder(packed_df, folder)
    first_line = regexp_extract("content", r"^[^\r\n]*", 0)
    return files.select(
        lit(source_index).alias("source"), "file_name", first_line.alias("line")
    )


def _parse_integer_fields(line: str | None) -> dict[str, int]:
    try:
        fields = json.loads((line or "").strip())
    except ValueError:
        return {}
    is_valid_shape = isinstance(fields, dict) and all(
        type(value) is int for value in fields.values()
    )
    return fields if is_valid_shape else {}
