"""Tests for transposes and matrix products. Non-square inputs catch accidentally transposed operands."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length

import rowloom
from rowloom.errors import ShapeError
from rowloom.limits import MODEL_BYTES, TILE_TERMS
from rowloom.operators.products import gram_times, products_both_ways
from rowloom.operators.similarity import (
    sample_cells,
    find_similar_columns,
    find_similar_columns_approx,
)
from rowloom.operators.sparse_product import (
    build_shuffle_payloads,
    plan_tiles,
    build_self_pairs,
    multiply_sparse_matrices,
)
from tests.builders import (
    WEIGHTS,
    A,
    B,
    P,
    S,
    to_arrow_table,
    as_lists,
    cells,
    dense,
    sparse,
)
from tests.metrics import collect_stage_metrics

LAYOUT_PAIRS = [
    (dense, dense),
    (dense, sparse),
    (sparse, dense),
    (sparse, cells),
    (cells, dense),
    (cells, sparse),
]


@pytest.mark.parametrize("build", [dense, sparse, cells])
def test_transpose(spark, build):
    assert as_lists(rowloom.transpose(build(spark, A)), (3, 4)) == [
        [1, 4, 7, 0],
        [2, 0, 8, 6],
        [3, 6, 12, -1],
    ]


def test_transpose_drops_zeros_and_respects_num_partitions(spark):
    result = rowloom.transpose(sparse(spark, S), num_rows=6, num_partitions=3)
    assert sorted(result.collect()) == [
        (0, 0, 2),
        (0, 5, 6),
        (1, 2, -4),
        (3, 0, 4),
        (3, 2, 8),
    ]
    assert result.rdd.getNumPartitions() == 3


def test_transpose_rejects_out_of_range_row_ids(spark):
    with pytest.raises(Exception, match="bad_row_id"):
        rowloom.transpose(sparse(spark, S), num_rows=4).count()


@pytest.mark.parametrize(("left", "right"), LAYOUT_PAIRS)
def test_transpose_times(spark, left, right):
    assert as_lists(
        rowloom.transpose_times(left(spark, A), right(spark, B)), (3, 2)
    ) == [[8, 11], [22, 2], [13, 19]]


@pytest.mark.parametrize(("left", "right"), LAYOUT_PAIRS)
def test_matmul(spark, left, right):
    assert as_lists(rowloom.matmul(left(spark, A), right(spark, P)), (4, 2)) == [
        [-2, 7],
        [-2, 6],
        [-5, 28],
        [1, 11],
    ]


@pytest.mark.parametrize("build", [dense, sparse])
def test_transpose_times_treats_missing_row_as_zero(spark, build):
    product = rowloom.transpose_times(build(spark, A), build(spark, B[:3]))
    assert as_lists(product, (3, 2)) == [[8, 11], [10, 8], [15, 18]]


def test_transpose_times_rejects_mismatched_shapes(spark):
    with pytest.raises(ShapeError, match="4 and 3 rows"):
        rowloom.transpose_times(dense(spark, A), dense(spark, P), (4, 3), (3, 2))
    with pytest.raises(ShapeError, match="9 columns"):
        rowloom.transpose_times(dense(spark, A), dense(spark, B), (4, 9), (4, 2))


@pytest.mark.parametrize("model_bytes", [1000, 8])
def test_dense_product_does_not_skip_zeros(spark, configure, model_bytes):
    configure(MODEL_BYTES, model_bytes)
    product = rowloom.transpose_times(
        dense(spark, [[math.inf, 1]]), dense(spark, [[0, 2]])
    )
    assert_array_equal(as_lists(product, (2, 2)), [[math.nan, math.inf], [0, 2]])


@pytest.mark.parametrize("build", [dense, sparse])
@pytest.mark.parametrize("model_bytes", [1000, 50])
def test_gram_and_scatter(spark, configure, build, model_bytes):
    configure(MODEL_BYTES, model_bytes)
    matrix = build(spark, A)
    assert as_lists(rowloom.gram(matrix), (3, 3)) == [
        [66, 58, 111],
        [58, 104, 96],
        [111, 96, 190],
    ]
    assert as_lists(rowloom.gram(matrix, upper_only=True), (3, 3)) == [
        [66, 58, 111],
        [0, 104, 96],
        [0, 0, 190],
    ]
    scatter = as_lists(rowloom.scatter_matrix(matrix), (3, 3), "scatter")
    assert_allclose(scatter, [[30, 10, 51], [10, 40, 16], [51, 16, 90]], rtol=1e-14)


def test_sparse_gram_has_only_non_zero_cells(spark):
    expected = [
        (0, 0, 40),
        (0, 3, 8),
        (1, 1, 16),
        (1, 3, -32),
        (3, 0, 8),
        (3, 1, -32),
        (3, 3, 80),
    ]
    assert sorted(rowloom.gram(sparse(spark, S)).collect()) == expected


@pytest.mark.parametrize("build", [dense, sparse])
def test_gram_times_vectors(spark, any_scale, build):
    weights = {**WEIGHTS, "c": [1, 1, 1], "d": [0, 0, 2]}
    result = {
        (row.name, row.col_id): row.value
        for row in gram_times(build(spark, A), build(spark, weights, "name")).collect()
    }
    expected = {name: np.transpose(A) @ A @ vector for name, vector in weights.items()}
    assert result == {
        (name, col): value
        for name, vector in expected.items()
        for col, value in enumerate(vector)
    }


def test_sparse_product_with_dense_row_and_column(spark, any_scale):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-3, 4, (120, width)) * (rng.random((120, width)) < 0.1)
        for width in (70, 50)
    )
    left[0], right[0], left[:, 0], right[:, 0] = 1, 2, 3, -1
    product = multiply_sparse_matrices(cells(spark, left), cells(spark, right))
    assert_array_equal(as_lists(product, (70, 50)), left.T @ right)
    assert product.count() == np.count_nonzero(left.T @ right)


def test_sparse_product_handles_int64_min_and_max_ids(spark):
    ids = [-(2**63), 2**63 - 1]
    left = spark.createDataFrame(to_arrow_table(row_id=[0], col_id=[5], value=[2]))
    right = spark.createDataFrame(
        to_arrow_table(row_id=[0, 0], col_id=ids, value=[3, 4])
    )
    assert sorted(multiply_sparse_matrices(left, right).collect()) == [
        (5, ids[0], 6),
        (5, ids[1], 8),
    ]


def test_gram_handles_records_too_long_for_one_task(spark, as_if_huge):
    rows = np.eye(6, 60)
    rows[:2] = np.arange(120).reshape(2, 60)
    product = rowloom.gram(sparse(spark, [(0, row) for row in rows]), upper_only=True)
    assert_array_equal(as_lists(product, (60, 60)), np.triu(rows.T @ rows))


def test_duplicate_keys_are_summed_before_multiplication(spark, any_scale):
    left = cells(spark, [(0, [0.1, 1]), (0, [-0.1, 2]), *[(1, [0, 1])] * 30])
    product = rowloom.transpose_times(
        left, sparse(spark, [(0, [math.inf, 1]), (1, [0, 2]), (1, [0, 3])])
    )
    assert sorted(product.collect()) == [(1, 0, math.inf), (1, 1, 153)]


def test_similarity_excludes_orthogonal_columns(spark, any_scale):
    orthogonal = np.kron(np.eye(4), [[1, 5], [2, 2], [3, -3]])
    assert find_similar_columns(cells(spark, orthogonal), 3).collect() == []


def test_approx_similarity_returns_exact_cosines_for_high_frequency_columns(spark):
    ratings = np.random.default_rng(0).integers(0, 3, (20_000, 4))
    normalized = ratings / np.linalg.norm(ratings, axis=0)
    pairs = find_similar_columns_approx(cells(spark, ratings), threshold=0.2).collect()
    errors = [
        abs(pair.cosine - normalized[:, pair.col_id] @ normalized[:, pair.other_id])
        for pair in pairs
    ]
    assert len(errors) == 6 and max(errors) < 1e-12


def test_similarity_keeps_near_zero_positive_cosines(spark, any_scale):
    ratings = np.kron(np.eye(4), [[1e7, 0], [0, 1e7], [1, 1]])
    pairs = sorted(find_similar_columns(cells(spark, ratings), 10).collect())
    assert pairs == [
        (item, 1, item ^ 1, pytest.approx(1e-14, rel=1e-12, abs=0)) for item in range(8)
    ]


def test_sampling_finds_high_similarity_pairs_with_fewer_terms(spark, any_scale):
    rng = np.random.default_rng(0)
    row_density = np.where(np.arange(3000) < 10, 0.9, 0.06)[:, None]
    ratings = rng.integers(1, 6, (3000, 40)) * (rng.random((3000, 40)) < row_density)
    ratings[:, 1::4] += ratings[:, ::4] // 2
    normalized = ratings / np.linalg.norm(ratings, axis=0)
    pairs = find_similar_columns_approx(cells(spark, ratings), threshold=0.2).collect()
    assert (
        {pair[:2] for pair in pairs}
        >= set(zip(*np.nonzero(np.triu(normalized.T @ normalized, 1) >= 0.3)))
        != set()
    )
    assert_allclose(
        [pair.cosine for pair in pairs],
        [normalized[:, i] @ normalized[:, j] for i, j, _ in pairs],
    )
    sampled_nnz = (
        sample_cells(cells(spark, normalized), 0.125)
        .groupBy("row_id")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )
    assert (
        sampled_nnz @ sampled_nnz
        < 0.4 * np.square(np.count_nonzero(ratings, axis=1)).sum()
    )


@pytest.mark.parametrize(
    "tile_terms", [10_000, 25_000], ids=["heavy rows", "light rows"]
)
def test_partial_aggregation_reduces_shuffle_size_with_many_tiles(
    spark, configure, tile_terms
):
    configure(TILE_TERMS, tile_terms)
    rows = np.random.default_rng(0).random((24_000, 300)) < 0.05
    matrix = sparse(spark, rows.tolist())
    pairs = build_self_pairs(
        rowloom.to_sparse(matrix.with_rows(matrix.rows.coalesce(2)))
    )
    partitioner = plan_tiles(pairs)
    num_terms = np.square(rows.sum(axis=1)).sum()
    assert partitioner.light_tiles + partitioner.heavy_tiles >= 200
    shuffle_bytes = (
        build_shuffle_payloads(pairs, partitioner)
        .agg(F.sum(length(concat("left", "right", "lengths"))))
        .first()[0]
    )
    assert shuffle_bytes < 0.6 * num_terms
    assert_array_equal(
        as_lists(rowloom.gram(matrix), (300, 300)), rows.T @ rows.astype(float)
    )


def test_repeated_product_shuffles_one_sum_per_row(spark):
    cells_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 300 AS row_id", "id div 300 AS col_id", "1D AS value"
    )
    ones, result = dense(spark, np.ones((200, 2))), []
    with products_both_ways(cells_df, 2) as (forward, _):
        stages = collect_stage_metrics(
            spark,
            lambda: result.extend(
                forward.times(ones).rows.select("row_id", "vec").collect()
            ),
        )
    assert sorted(result) == [(row_id, [200, 200]) for row_id in range(300)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 300 + 8
