"""Tests for decompositions and models on numerical edge cases: low rank, large means and an extreme outlier."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector

import rowloom
from rowloom.cluster.scratch import new_scratch_path
from rowloom.errors import ConvergenceError, TooLargeError
from rowloom.limits import BASIS_BYTES, MODEL_BYTES
from rowloom.models.eigen import compute_top_eigenpairs, check_basis_memory_limit
from rowloom.models.factorization import factorize, predict
from rowloom.models.kmeans import kmeans
from rowloom.models.logistic import fit_logistic_regression
from rowloom.models.pca import fit_pca, fit_stochastic_pca, project_onto_components
from rowloom.models.qr import orthonormalize
from rowloom.models.svd import power_iteration, stochastic_svd, truncated_svd
from rowloom.operators.covariance import (
    compute_correlation_matrix,
    compute_cross_covariance,
)
from tests.builders import A, as_lists, cells, dense, scores_by_name, sparse, vectors

random = np.random.default_rng


def test_scatter_and_projection_match_mllib_pca(spark):
    matrix = dense(spark, random(0).normal(size=(60, 5)) * [5, 4, 3, 2, 1] + 7)
    _, eigenvectors = np.linalg.eigh(
        as_lists(rowloom.scatter_matrix(matrix), (5, 5), "scatter")
    )
    basis = dense(spark, {"0": eigenvectors[:, -1], "1": eigenvectors[:, -2]}, "name")
    actual = scores_by_name(rowloom.project_rows(matrix, basis))
    centred_df = (
        rowloom.center_columns(matrix)
        .rows.withColumn("features", array_to_vector("vec"))
        .drop("vec")
    )
    expected = np.abs(
        vectors(
            PCA(k=2, inputCol="features", outputCol="vec")
            .fit(centred_df)
            .transform(centred_df)
        )
    )
    assert_allclose(np.abs([actual["0"], actual["1"]]).T, expected, atol=1e-9)
    assert_allclose(
        np.abs(vectors(project_onto_components(matrix, fit_pca(matrix, 2)))),
        expected,
        atol=1e-9,
    )


@pytest.mark.parametrize("build", [dense, sparse])
def test_scatter_matrix_is_unaffected_by_large_mean(spark, build):
    rows = random(0).integers(-500, 500, (50, 3)) / 256
    scatter = as_lists(
        rowloom.scatter_matrix(build(spark, rows + [0, 1e12, -1e9])), (3, 3), "scatter"
    )
    assert_allclose(scatter, 49 * np.cov(rows.T), rtol=1e-12)


def test_covariance_is_undefined_for_single_row(spark):
    single_row = dense(spark, [[1, 2]])
    assert {tuple(row[2:]) for row in rowloom.scatter_matrix(single_row).collect()} == {
        (0, None)
    }
    assert {row.value for row in compute_correlation_matrix(single_row).collect()} == {
        None
    }
    assert (
        compute_cross_covariance(single_row, single_row).count()
        == len(fit_pca(single_row, 1).components)
        == 0
    )


def test_stochastic_pca_matches_exact_pca_with_large_mean(spark):
    rows = random(0).normal(size=(80, 30)) * 0.7 ** np.arange(30) + 1e6 * (
        np.arange(30) == 4
    )
    exact = fit_pca(dense(spark, rows), 3)
    approximate = fit_stochastic_pca(sparse(spark, rows), 3, tolerance=1e-7)
    for actual, expected in zip(approximate, exact):
        assert_allclose(actual, expected, atol=1e-6)
    assert_allclose(
        vectors(project_onto_components(sparse(spark, rows), exact)),
        (rows - exact.mean) @ exact.components.T,
        atol=1e-8,
    )


def test_component_count_is_capped_at_matrix_rank(spark):
    rank_two = random(0).normal(size=(30, 2)) @ random(1).normal(size=(2, 40))
    assert_allclose(
        truncated_svd(sparse(spark, rank_two), 5).values,
        np.linalg.svd(rank_two, compute_uv=False)[:2],
    )
    assert len(fit_stochastic_pca(sparse(spark, rank_two + 0.3), 5).components) == 2
    assert (
        len(fit_stochastic_pca(sparse(spark, [[0.1, 0.7, 0]] * 9), 5).components) == 0
    )


@pytest.mark.parametrize(
    "values",
    [[1e18, 9, 8, 7], [5, 5, 5, 5, 5, 1], np.linspace(2, 1, 200)],
    ids=["dwarfed", "equal", "flat"],
)
def test_eigensolver_handles_dominant_repeated_and_clustered_eigenvalues(values):
    diagonal = np.pad(values, (0, 300 - len(values)))
    eigenpairs = compute_top_eigenpairs(
        lambda block: block * diagonal, 300, 4, tolerance=1e-6
    )
    assert_allclose(eigenpairs.values, values[:4], rtol=1e-9)
    assert_allclose(eigenpairs.vectors @ eigenpairs.vectors.T, np.eye(4), atol=1e-12)


@pytest.mark.parametrize(
    "model_bytes", [1 << 20, 2000], ids=["roomy tasks", "cramped tasks"]
)
@pytest.mark.parametrize("rank", [2, 25])
def test_svd_recovers_small_singular_values_with_extreme_outlier(
    spark, configure, model_bytes, rank
):
    configure(MODEL_BYTES, model_bytes)
    rows = random(0).normal(size=(40, rank)) @ random(1).normal(size=(rank, 30))
    rows[3, 4] = 1e9
    left, singular_values, right = stochastic_svd(cells(spark, rows), 4)
    u = np.array(vectors(left))
    v = np.array(vectors(right))
    assert_allclose(
        singular_values,
        np.linalg.svd(rows, compute_uv=False)[: min(4, rank + 1)],
        rtol=0.02,
    )
    assert_allclose([u.T @ u, v.T @ v], [np.eye(len(singular_values))] * 2, atol=1e-6)
    assert_allclose(np.diag(u.T @ rows @ v), singular_values, rtol=1e-6)


def test_qr_of_nearly_and_exactly_dependent_columns(spark):
    rows = random(0).normal(size=(50, 3))
    rows[:, 2] = rows[:, 0] + rows[:, 1]
    assert orthonormalize(dense(spark, rows)) is None
    assert orthonormalize(dense(spark, A[:2])) is None
    rows[:, 2] += 1e-8 * random(1).normal(size=50)
    factors = orthonormalize(dense(spark, rows))
    q = np.array(vectors(factors.q))
    assert_allclose(q.T @ q, np.eye(3), atol=1e-13)
    assert_allclose(q @ factors.upper, rows, atol=1e-13)


def test_kmeans_breaks_ties_by_name_and_keeps_empty_cluster_centroids(spark):
    centroids = kmeans(
        dense(spark, [[1], [1]]),
        dense(spark, {"b": [0], "a": [2], "c": [50]}, "name"),
        3,
    )
    assert centroids.rows.collect() == [("a", 2, [1]), ("b", 0, [0]), ("c", 0, [50])]


def test_logistic_regression_newton_solver_matches_mllib(spark, configure):
    classes = np.arange(90) % 3
    rows = random(0).normal(size=(90, 3)) + np.eye(3)[classes] + [0, 1000, 0]
    training_data = dense(
        spark, rows, label=[f"class {class_id}" for class_id in classes]
    )
    newton_model = fit_logistic_regression(training_data, 0.005, tolerance=1e-10)
    configure(MODEL_BYTES, 200)
    mllib_model = fit_logistic_regression(training_data, 0.005, tolerance=1e-10)
    assert_allclose(newton_model.weights, mllib_model.weights, atol=1e-4)
    assert_allclose(
        np.diff(newton_model.intercepts), np.diff(mllib_model.intercepts), rtol=1e-3
    )


def test_logistic_regression_handles_separable_classes_and_single_class(spark):
    rows = np.array([[-1e4, 1], [-2e4, 0], [1e4, 1], [3e4, 0], [0, 1e5]])
    model = fit_logistic_regression(dense(spark, rows, label=list("aabbc")), 0.005)
    assert (rows @ model.weights.T + model.intercepts).argmax(axis=1).tolist() == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert fit_logistic_regression(
        dense(spark, rows, label=list("aaaaa")), 0.005
    ).weights.tolist() == [[0, 0]]


def test_factorization_recovers_noise_free_matrix_and_predicts_mean_on_cold_start(
    spark,
):
    ratings = 300 + 100 * random(0).normal(size=(80, 2)) @ random(1).normal(
        size=(2, 60)
    )
    train_mask = random(2).random(ratings.shape) < 0.7
    factors = factorize(
        cells(spark, ratings * train_mask),
        rank=2,
        iterations=4,
        penalty=0.01,
        offset_penalty=0.01,
    )
    predicted = np.array(
        as_lists(
            predict(cells(spark, np.ones((81, 60))), factors), (81, 60), "prediction"
        )
    )
    assert np.std((predicted[:80] - ratings)[~train_mask]) < 0.02 * np.std(ratings)
    assert_allclose(predicted[80], ratings[train_mask].mean())


@pytest.mark.parametrize("width", [512, 513])
def test_scatter_of_wide_sparse_rows_with_large_means_matches_numpy(spark, width):
    rows = np.zeros((400, width))
    rows[:, :4] = (
        random(0).integers(-500, 500, (400, 4))
        / 256
        * (random(1).random((400, 4)) < [1, 1, 0.6, 0.1])
    )
    scatter_df = rowloom.scatter_matrix(
        sparse(spark, rows + np.pad([1e6, 1e8], (0, width - 2)))
    )
    scatter = scatter_df.toArrow().sort_by(
        [("row_id", "ascending"), ("col_id", "ascending")]
    )["scatter"]
    assert_allclose(
        scatter.to_numpy().reshape(width, width), 399 * np.cov(rows.T), rtol=1e-11
    )


def test_svd_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        stochastic_svd(
            cells(spark, random(0).normal(size=(60, 50))),
            3,
            tolerance=1e-9,
            max_iterations=1,
        )


def test_svd_driver_memory_does_not_scale_with_column_count(spark, configure):
    configure(MODEL_BYTES, max_bytes := 1 << 20)
    wide_df = spark.range(200_000).selectExpr(
        "id % 3 AS row_id", "id AS col_id", "double(1 + id % 3) AS value"
    )
    stochastic_svd(wide_df.limit(3), 2)
    tracemalloc.start()
    try:
        singular_values = stochastic_svd(wide_df, 2).singular_values
        assert tracemalloc.get_traced_memory()[1] < max_bytes
    finally:
        tracemalloc.stop()
    assert_allclose(singular_values, np.sqrt(200_000 / 3) * np.array([3, 2]), rtol=1e-4)


@pytest.mark.parametrize(
    ("solve", "tables"),
    [
        (lambda ratings: stochastic_svd(ratings, 2, tolerance=1e-3), 2),
        (lambda ratings: power_iteration(ratings, 3), 1),
        (lambda ratings: factorize(ratings, 2, 2), 2),
    ],
    ids=["svd", "power iteration", "factorization"],
)
def test_solvers_leave_fixed_number_of_scratch_tables(spark, configure, solve, tables):
    configure(MODEL_BYTES, 2000)
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_tables = set(scratch_dir.glob("*/"))
    solve(cells(spark, random(0).normal(size=(40, 30))))
    assert len(set(scratch_dir.glob("*/")) - existing_tables) == tables


@pytest.mark.parametrize("solve", [truncated_svd, fit_stochastic_pca])
def test_rejects_basis_exceeding_memory_limit(spark, configure, solve):
    configure(BASIS_BYTES, 10_000)
    with pytest.raises(TooLargeError, match=BASIS_BYTES.key):
        solve(sparse(spark, np.eye(40)), 3)


def test_basis_memory_estimate_covers_eigensolver_peak_usage(spark, configure):
    diagonal = np.pad(np.linspace(2, 1, 200), (0, 2800))
    tracemalloc.start()
    try:
        compute_top_eigenpairs(
            lambda block: block * diagonal, len(diagonal), 4, tolerance=1e-6
        )
        configure(BASIS_BYTES, tracemalloc.get_traced_memory()[1])
    finally:
        tracemalloc.stop()
    with pytest.raises(TooLargeError):
        check_basis_memory_limit(spark, len(diagonal), 4)
