"""Test means, subtraction, scoring and layout conversions on matrices small enough to verify by hand."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

import rowloom
from rowloom.errors import InputError, ShapeError, TooLargeError
from rowloom.limits import MODEL_BYTES
from rowloom.operators.layout import assemble_segments
from rowloom.operators.projection import random_projection
from rowloom.operators.scoring import (
    classify,
    split_keys,
    rank_top_names,
    rank_top_rows,
)
from tests.builders import (
    WEIGHTS,
    A,
    S,
    as_lists,
    cells,
    dense,
    dense_table,
    scores_by_name,
    sparse,
    vectors,
)

in_both_layouts = pytest.mark.parametrize("build", [dense, sparse])


@in_both_layouts
def test_column_sums_and_means(spark, build):
    assert rowloom.column_sums(build(spark, A)).collect() == [(4, [12, 16, 20])]
    assert rowloom.column_means(build(spark, A)).rows.collect() == [(4, [3, 4, 5])]


def test_sparse_means_divide_by_row_count_and_keep_empty_columns(spark):
    assert rowloom.column_means(sparse(spark, S)).rows.collect() == [
        (4, [2, -1, 0, 3, 0])
    ]


@in_both_layouts
def test_empty_matrix_has_no_means(spark, build):
    matrix = build(spark, A)
    assert (
        rowloom.column_means(matrix.with_rows(matrix.rows.limit(0))).rows.collect()
        == []
    )


@in_both_layouts
@pytest.mark.parametrize("width", [0, 64, 65, 200])
def test_column_means_across_widths(spark, build, width):
    rows = np.arange(4 * width, dtype=float).reshape(4, width)
    assert rowloom.column_means(build(spark, rows)).rows.collect() == [
        (4, rows.mean(axis=0).tolist())
    ]


@in_both_layouts
def test_nan_and_infinity_do_not_affect_other_columns(spark, build):
    matrix = build(spark, [[math.nan, math.inf, math.inf, 1], [1, 1, -math.inf, 3]])
    [means] = rowloom.column_means(matrix).rows.collect()
    assert_array_equal(means.vec, [math.nan, math.inf, math.nan, 2])


def test_merge_column_sums_weights_means_by_row_count(spark):
    partial_sums = rowloom.column_sums(
        dense(spark, A, label=["x", "y", "y", "y"]), ["label"]
    )
    assert rowloom.merge_column_sums(partial_sums).collect() == [
        (4, [12, 16, 20], [3, 4, 5])
    ]


@in_both_layouts
def test_subtract_vector(spark, build):
    expected = [[0, 2, 1], [3, 0, 4], [6, 8, 10], [-1, 6, -3]]
    assert vectors(rowloom.subtract_vector(build(spark, A), [1, 0, 2])) == expected
    assert (
        vectors(rowloom.subtract_vector(dense(spark, A), build(spark, [[1, 0, 2]])))
        == expected
    )


def test_subtract_vector_preserves_64_bit_ids(spark):
    assert rowloom.subtract_vector(
        dense(spark, {4294967297: [3]}), [1]
    ).rows.collect() == [(4294967297, [2])]


@pytest.mark.parametrize("count", [0, 2])
def test_subtract_vector_requires_exactly_one_vector(spark, count):
    matrix = dense(spark, A)
    with pytest.raises(InputError):
        rowloom.subtract_vector(matrix, matrix.with_rows(matrix.rows.limit(count)))


def test_width_mismatch_raises_shape_error(spark):
    with pytest.raises(ShapeError):
        rowloom.subtract_vector(dense(spark, A), [1, 2])
    with pytest.raises(ShapeError):
        rowloom.dot_products(dense(spark, A), dense(spark, {"w": [1, 2]}, "name"))


@in_both_layouts
def test_center_columns(spark, build):
    assert vectors(rowloom.center_columns(build(spark, A))) == [
        [-2, -2, -2],
        [1, -4, 1],
        [4, 4, 7],
        [-3, 2, -6],
    ]
    expected = [[0, 1, 0, 1, 0], [-2, 1, 0, -3, 0], [-2, -3, 0, 5, 0], [4, 1, 0, -3, 0]]
    assert vectors(rowloom.center_columns(build(spark, S))) == expected


@in_both_layouts
@pytest.mark.parametrize("build_weights", [dense, sparse])
def test_dot_products(spark, any_scale, build, build_weights):
    weights = build_weights(
        spark, {**WEIGHTS, "zero": [0, 0, 0], "z": [0, 0, 1]}, "name"
    )
    expected = {
        "a": [-2, -2, -5, 1],
        "b_x": [1.5, 2, 7.5, 3],
        "zero": [0, 0, 0, 0],
        "z": [3, 6, 12, -1],
    }
    assert scores_by_name(rowloom.dot_products(build(spark, A), weights)) == expected


def test_dot_products_of_wide_dense_rows(spark, any_scale):
    rows = np.arange(300.0).reshape(3, 100)
    scores = rowloom.dot_products(
        dense(spark, rows), dense(spark, {"w": rows[1]}, "name")
    )
    assert scores_by_name(scores) == {"w": (rows @ rows[1]).tolist()}


@in_both_layouts
def test_empty_and_duplicate_rows_are_scored(spark, build):
    matrix = build(spark, [*S.items(), (5, S[5])])
    scores = rowloom.dot_products(matrix, dense(spark, {"w": [1, 2, 3, 1, 5]}, "name"))
    assert scores_by_name(scores) == {"w": [6, 0, 0, 6, 6]}


@pytest.mark.parametrize(("build", "expected"), [(dense, math.nan), (sparse, 6)])
def test_nan_times_zero_weight_propagates_only_in_dense_layout(spark, build, expected):
    scores = rowloom.dot_products(
        build(spark, [[math.nan, 2]]), build(spark, {"w": [0, 3]}, "name")
    )
    assert_array_equal(scores_by_name(scores)["w"], [expected])


@in_both_layouts
def test_empty_weights_produce_no_rows(spark, build):
    weights = build(spark, WEIGHTS, "name")
    empty_weights = weights.with_rows(weights.rows.limit(0))
    assert rowloom.dot_products(build(spark, A), empty_weights).count() == 0
    assert classify(build(spark, A), empty_weights).count() == 0


@in_both_layouts
def test_project_rows(spark, build):
    matrix = build(spark, A)
    basis = dense(spark, WEIGHTS, "name")
    assert scores_by_name(rowloom.project_rows(matrix, basis)) == {
        "a": [0, 0, -3, 3],
        "b_x": [-2, -1.5, 4, -0.5],
    }
    assert scores_by_name(rowloom.project_rows(matrix, basis, [1, 0, 2]))["a"] == [
        -1,
        -1,
        -4,
        2,
    ]


def test_score_keys_split_on_first_underscore(spark):
    scores = rowloom.keyed_scores(
        rowloom.dot_products(dense(spark, {-7: A[0]}), dense(spark, WEIGHTS, "name"))
    )
    assert sorted(split_keys(scores).collect()) == [
        ("-7_a", -2, -7, "a"),
        ("-7_b_x", 1.5, -7, "b_x"),
    ]


def test_top_k_breaks_ties_and_handles_fewer_than_k_candidates(spark, any_scale):
    matrix = dense(spark, [(2, [1] * 9), (1, [1] * 9), (1, [0] * 9)])
    weights = dense(spark, {"b": [1] * 9, "B": [1] * 9}, "name")
    assert sorted(rank_top_names(matrix, weights, 3).where("row_id = 2").collect()) == [
        (2, 1, "B", 9),
        (2, 2, "b", 9),
    ]
    assert sorted(rank_top_rows(matrix, weights, 5).where("name = 'b'").collect()) == [
        ("b", 1, 1, 9),
        ("b", 2, 2, 9),
    ]


def test_classify_returns_null_margin_for_single_class(spark):
    assert classify(
        dense(spark, [[2]]), dense(spark, {"only": [-3]}, "name")
    ).collect() == [(0, "only", -6, None)]


def test_layout_conversions_preserve_empty_rows_and_width(spark):
    ids_df = spark.createDataFrame(dense_table(S))
    assert vectors(rowloom.to_dense(sparse(spark, S))) == list(S.values())
    assert vectors(rowloom.to_dense(cells(spark, S), 5, ids_df)) == list(S.values())
    expected = [
        (0, 5, [(0, 2), (3, 4)]),
        (1, 5, []),
        (2, 5, [(1, -4), (3, 8)]),
        (5, 5, [(0, 6)]),
    ]
    for source in (dense(spark, S), sparse(spark, S), cells(spark, S)):
        assert sorted(rowloom.to_sparse(source, 5, ids_df).rows.collect()) == expected


@pytest.mark.parametrize("build", [dense, sparse, cells])
def test_to_cells_sums_duplicates_and_drops_zero_sums(spark, build):
    result = rowloom.to_cells(build(spark, [(0, [1, 2]), (0, [-1, 3])]))
    assert result.count() == 1 and as_lists(result, (1, 2)) == [[0, 5]]


def test_segments_use_floor_division_for_negative_and_large_ids(spark):
    col_ids = [-(2**63), -11, -10, -1, 0, 9, 2**63 - 1]
    cells_df = spark.createDataFrame(
        [(0, col_id, 1.0) for col_id in col_ids],
        "row_id bigint, col_id bigint, value double",
    )
    actual = {
        entry.col_id: row.segment
        for row in assemble_segments(cells_df, 10).collect()
        for entry in row.entries
    }
    assert actual == {col_id: col_id // 10 for col_id in col_ids}


def test_to_dense_rejects_rows_exceeding_memory_limit(spark, configure):
    configure(MODEL_BYTES, 32)
    with pytest.raises(TooLargeError):
        rowloom.to_dense(sparse(spark, S))


def test_random_projection_depends_only_on_seed(spark):
    baseline = vectors(random_projection(sparse(spark, A), 100))
    assert vectors(random_projection(sparse(spark, A[3:]), 100)) == baseline[3:]
    assert_allclose(
        vectors(random_projection(dense(spark, A), 100)), baseline, atol=1e-14
    )
    assert vectors(random_projection(sparse(spark, A), 100, seed=1)) != baseline
