"""Table definitions for the shop dataset: paths, declared layouts and widths."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowloom.cluster.scratch import materialize, new_scratch_path
from rowloom.matrix import Layout, Matrix, RowMatrix
from rowloom.operators.adding import add_cells
from rowloom.operators.evaluation import join_labels
from rowloom.operators.layout import explode_elements
from rowloom.operators.validation import screen
from rowloom.sources.matrices import read_labels, read_records
from rowloom.sources.side_files import read_weights


class TableSpec(NamedTuple):
    name: str
    layout: Layout
    width: int | None

    @property
    def declaration(self) -> dict:
        """The table's layout and width as job keyword arguments."""
        return {"layout": self.layout, "width": self.width}


FEATURES = TableSpec("dense_rows", Layout.DENSE, 24)
RESPONSES = TableSpec("response_rows", Layout.DENSE, 6)
TERMS = TableSpec("sparse_rows", Layout.SPARSE, 20_000)
TAGS = TableSpec("item_tag_rows", Layout.SPARSE, 48)
ITEM_TERMS = TableSpec("item_term_rows", Layout.SPARSE, 20_000)
INTERESTS = TableSpec("user_item_cells", Layout.CELLS, None)


@dataclass(frozen=True)
class ShopDataset:
    spark: SparkSession
    data_dir: str

    def path(self, table: TableSpec | str) -> str:
        return f"{self.data_dir}/{table.name if isinstance(table, TableSpec) else table}.parquet"

    def weights_path(self, table: TableSpec, folder: str) -> str:
        """Return the path to a folder of named weight vectors for `table`. Any folder in this dataset may be empty."""
        return f"{self.path('sparse_weights' if table.layout is Layout.SPARSE else 'weight_vectors')}#{folder}?"

    def offset_path(self, folder: str) -> str:
        return f"{self.path('offset_vectors')}#{folder}?"

    @property
    def shape_paths(self) -> list[str]:
        return [f"{self.path('shape_files')}#{folder}?" for folder in ("dims", "dims2")]

    @property
    def labels_path(self) -> str:
        return self.path("row_labels")

    def records(self, table: TableSpec) -> DataFrame:
        return read_records(self.spark, self.path(table), table.layout)

    def matrix(self, table: TableSpec, finite: bool = True) -> Matrix:
        """Load a table's valid records as a matrix."""
        return screen(self.records(table), table.width, finite=finite).matrix

    def labelled(self, table: TableSpec) -> RowMatrix:
        return join_labels(
            self.matrix(table), read_labels(self.spark, self.labels_path)
        )

    def weights(self, table: TableSpec, folder: str) -> RowMatrix:
        return read_weights(
            self.spark, self.weights_path(table, folder), table.width, finite=True
        )

    def interest_cells(self) -> DataFrame:
        """Return the user-item matrix with duplicate cells summed, materialized for multi-pass operators."""
        return materialize(add_cells(self.matrix(INTERESTS)), "interests")

    def new_output(self, name_hint: str) -> str:
        return new_scratch_path(self.spark, name_hint)

    def read_back(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def read_elements(
        self,
        path: str,
        metadata_schema: str,
        pos_col: str = "col_id",
        value: str = "value",
    ) -> DataFrame:
        """Read stored dense vectors and explode them into one row per element."""
        return explode_elements(
            self.read_back(path, f"{metadata_schema}, {Layout.DENSE.ddl}"),
            pos_col,
            value,
        )
