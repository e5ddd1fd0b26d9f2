"""Property-based tests for algebraic identities and agreement with NumPy."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

import rowloom
from rowloom.functions.blocks import to_sparse_block
from rowloom.functions.outer_products import (
    Cells,
    Segments,
    TilePartitioner,
    reduce_tile,
    build_tile_payloads,
    top_k_per_row,
)
from tests.builders import as_lists, cells, dense, sparse, sparse_table, vectors

spark_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
local_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)

numbers = st.sampled_from([0.0, 0.0, 1.0, -1.0, 0.25, 7.5])
heights = st.shared(st.integers(1, 9))
matrices = arrays(
    float, st.tuples(heights, st.integers(1, 30)), elements=numbers, fill=st.nothing()
)


@spark_settings
@given(matrices)
def test_double_transpose_returns_original_matrix(spark, array):
    assert_array_equal(
        as_lists(
            rowloom.transpose(rowloom.transpose(dense(spark, array))), array.shape
        ),
        array,
    )


@spark_settings
@given(matrices, matrices, st.sampled_from([dense, sparse, cells]))
def test_swapping_operands_transposes_product(spark, a, b, build):
    product = a.T @ b
    assert_array_equal(
        as_lists(
            rowloom.transpose_times(build(spark, a), build(spark, b)), product.shape
        ),
        product,
    )
    assert_array_equal(
        as_lists(
            rowloom.transpose_times(build(spark, b), build(spark, a)), product.T.shape
        ),
        product.T,
    )


@spark_settings
@given(matrices, st.integers(1, 5))
def test_center_columns_is_independent_of_layout_and_partitioning(
    spark, array, num_partitions
):
    for matrix in (dense(spark, array), sparse(spark, array)):
        centred = rowloom.center_columns(
            matrix.with_rows(matrix.rows.repartition(num_partitions))
        )
        assert_allclose(vectors(centred), array - array.mean(axis=0), atol=1e-14)


@local_settings
@given(matrices, matrices)
def test_sparse_block_multiplication_matches_numpy(a, b):
    block = to_sparse_block(sparse_table(a)["entries"].combine_chunks())
    assert_array_equal(block.to_dense(a.shape[1]), a)
    assert_array_equal(block.times(a[:, block.columns]), a @ a.T)
    assert_array_equal(block.transpose_times(b.T), (b.T @ a)[:, block.columns])


@local_settings
@given(
    matrices, matrices, st.integers(1, 6), st.sets(st.integers(0, 30)), st.booleans()
)
def test_each_product_cell_is_reduced_in_exactly_one_tile(
    a, b, num_tiles, heavy_ids, upper_only
):
    left, right = (
        Segments.from_lists(sparse_table(array)["entries"].combine_chunks())
        for array in (a, b)
    )
    partitioner = TilePartitioner(
        num_tiles,
        num_tiles * len(heavy_ids),
        np.array(sorted(heavy_ids), int),
        np.arange(1, len(heavy_ids) + 1),
    )
    # Simulate two map tasks with identical segments so that every tile must aggregate payloads from both.
    payloads = list(build_tile_payloads(left, right, partitioner, upper_only)) * 2
    product = np.zeros((a.shape[1], b.shape[1]))
    for tile in {tile for batch in payloads for tile in batch["tile"].to_pylist()}:
        tile_input = pa.Table.from_batches(
            [batch.filter(batch["tile"].to_numpy() == tile) for batch in payloads]
        )
        for tile_cells in reduce_tile(tile_input, False, upper_only):
            assert (
                tile_cells.value.all()
                and not product[tile_cells.row_id, tile_cells.col_id].any()
            )
            product[tile_cells.row_id, tile_cells.col_id] = tile_cells.value
    apply_mask = np.triu if upper_only else np.asarray
    assert_array_equal(product, apply_mask(2 * a.T @ b))


@local_settings
@given(matrices, st.integers(1, 12))
def test_top_k_per_row_matches_full_sort(array, k):
    nonzero_cells = Cells(*np.nonzero(array), array[array != 0])
    top_cells = top_k_per_row(nonzero_cells, nonzero_cells.value, k)
    expected = [
        (i, j)
        for i, row in enumerate(array)
        for j in sorted(np.flatnonzero(row), key=lambda j: -row[j])[:k]
    ]
    assert list(zip(top_cells.row_id, top_cells.col_id)) == expected
