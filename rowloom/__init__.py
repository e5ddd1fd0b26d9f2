"""Large dense and sparse matrices as Spark DataFrames: means, centring, scoring, products and decompositions."""

from rowloom.errors import MatrixError
from rowloom.matrix import Layout, RowMatrix
from rowloom.operators.centering import center_columns, subtract_vector
from rowloom.operators.covariance import scatter_matrix
from rowloom.operators.layout import to_cells, to_dense, to_sparse
from rowloom.operators.means import column_means, column_sums, merge_column_sums
from rowloom.operators.products import gram, matmul, transpose, transpose_times
from rowloom.operators.projection import project_rows
from rowloom.operators.scoring import dot_products, keyed_scores
from rowloom.operators.shape import check_shape
from rowloom.operators.validation import as_matrix, screen
from rowloom.session import get_session
from rowloom.sources.matrices import read_matrix, read_records, write_matrix
from rowloom.sources.scores import write_scores
from rowloom.sources.side_files import read_offset, read_weights
from rowloom.sources.tables import read_table

__all__ = [
    "Layout",
    "MatrixError",
    "RowMatrix",
    "as_matrix",
    "center_columns",
    "check_shape",
    "column_means",
    "column_sums",
    "dot_products",
    "get_session",
    "gram",
    "keyed_scores",
    "matmul",
    "merge_column_sums",
    "project_rows",
    "read_matrix",
    "read_offset",
    "read_records",
    "read_table",
    "read_weights",
    "scatter_matrix",
    "screen",
    "subtract_vector",
    "to_cells",
    "to_dense",
    "to_sparse",
    "transpose",
    "transpose_times",
    "write_matrix",
    "write_scores",
]
