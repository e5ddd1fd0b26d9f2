"""Test raw record validation and checks against a declared matrix shape."""

import math

import pytest

import rowloom
from rowloom.errors import InputError
from rowloom.operators.shape import estimate_shape
from tests.builders import A, to_arrow_table, dense_table


def get_rejection_reasons(validation_result):
    return {row.row_id: row.reason for row in validation_result.rejected.collect()}


def test_dense_records_report_first_failed_check(spark):
    records_df = spark.createDataFrame(
        dense_table([[1, 2], None, [None], [math.nan, None], [-math.inf, 0]])
    )
    strict_result = rowloom.screen(records_df, 2, finite=True)
    assert get_rejection_reasons(strict_result) == {
        1: "null_vector",
        2: "wrong_width",
        3: "null_element",
        4: "not_finite",
    }
    assert strict_result.accepted.collect() == [(0, [1, 2])]
    assert 4 not in get_rejection_reasons(rowloom.screen(records_df, 2))


def test_sparse_records_report_first_failed_check(spark):
    entries = [
        [(1, 0.0), (0, 1.0), (1, 2.0)],
        [],
        None,
        [],
        [(9, 1.0), None],
        [(2, math.nan)],
        [(0, math.nan)],
    ]
    records_df = spark.createDataFrame(
        to_arrow_table(
            row_id=range(7), size=[2, 2, None, None, 2, 2, 2], entries=entries
        )
    )
    expected = {
        2: "null_vector",
        3: "wrong_width",
        4: "null_element",
        5: "bad_index",
        6: "not_finite",
    }
    assert get_rejection_reasons(rowloom.screen(records_df, 2, finite=True)) == expected


def test_cells_report_first_failed_check(spark):
    records_df = spark.createDataFrame(
        to_arrow_table(
            row_id=range(5), col_id=[0, None, 0, -1, 0], value=[0, 1, None, 1, math.inf]
        )
    )
    expected = {1: "null_id", 2: "null_element", 3: "bad_index", 4: "not_finite"}
    assert get_rejection_reasons(rowloom.screen(records_df, 2, finite=True)) == expected


def test_width_defaults_to_most_common_vector_length(spark):
    assert (
        rowloom.screen(
            spark.createDataFrame(dense_table([[1], None, None, None, [1, 2], [3, 4]]))
        ).width
        == 2
    )


@pytest.mark.parametrize(
    "rows", [[[1, 2, 3], [1, 2]], [[1, 2], [1, 2, 3]], [[1], None], [[1], [None]]]
)
def test_unfiltered_invalid_records_raise_even_on_count(spark, rows):
    with pytest.raises(Exception, match="faulty matrix record"):
        rowloom.as_matrix(spark.createDataFrame(dense_table(rows))).rows.count()


def test_dataframe_without_matrix_columns_raises_input_error(spark):
    with pytest.raises(InputError):
        rowloom.screen(spark.range(1))


@pytest.mark.parametrize(
    ("rows", "shape", "ok"),
    [
        (A, (4, 3), True),
        (A, (3, 3), False),
        (A, (4, 2), False),
        (A, (None, 3), False),
        ([(0, A[0]), (0, A[1])], (4, 3), False),
        ([(-1, A[0])], (4, 3), False),
        ([A[0], None], (4, 3), False),
    ],
)
def test_check_shape_validates_declared_dimensions(spark, rows, shape, ok):
    assert (
        rowloom.check_shape(spark.createDataFrame(dense_table(rows)), *shape).first().ok
        is ok
    )


def test_check_shape_reports_metrics_without_declared_dimensions(spark):
    report_df = rowloom.check_shape(spark.createDataFrame(dense_table(A)))
    assert report_df.collect() == [(None, None, 4, 4, 0, 3, 3, 3, 10, False)]


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    log_df = spark.range(200_000).selectExpr(
        "id div 2 AS row_id", "id % 1000 AS col_id", "DATE '2024-03-01' AS load_date"
    )
    baseline, with_duplicates = (
        estimate_shape(df).where("period = 'all'").first()
        for df in (log_df, log_df.union(log_df).repartition(3))
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((100_000, 1000, 200_000), rel=0.03)
    )
    assert with_duplicates.n_records == 400_000
