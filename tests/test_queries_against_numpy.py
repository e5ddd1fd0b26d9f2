"""Test queries with no SQL equivalent against NumPy reference implementations or expected invariants."""

from functools import cached_property

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from rowloom.limits import MODEL_BYTES
from rowloom.queries import inspection, models, scoring, similarity, sql, storage
from tests.comparison import assert_same_rows, run_sql

on_both_shops = pytest.mark.parametrize(
    "shop_dir", ["given_shop", "skewed_shop_as_if_huge"], indirect=True
)


class LocalShop:
    """Valid records of the shop dataset, loaded into memory. Sparse matrices omit unused columns."""

    def __init__(self, shop_dir):
        self.dir = shop_dir

    def frame(self, *sql_parts):
        return run_sql(sql.build_statement(*sql_parts), self.dir).to_pandas()

    @cached_property
    def features(self):
        return self.frame(sql.FEATURES_CTE, "SELECT row_id, vec FROM x")

    @cached_property
    def terms(self):
        cells = self.frame(
            sql.TERMS_CTE,
            "SELECT rec, s.row_id, coalesce(col_id, 0) AS col_id, value FROM s LEFT JOIN s_cells USING (rec)",
        )
        return (
            cells.pivot(index=["rec", "row_id"], columns="col_id", values="value")
            .fillna(0)
            .droplevel("rec")
        )

    @cached_property
    def interests(self):
        return (
            self.frame(sql.INTERESTS_CTE, "FROM r")
            .pivot(index="row_id", columns="col_id", values="value")
            .fillna(0)
        )

    @cached_property
    def pca(self):
        x = np.stack(self.features.vec)
        centered = (x - x[0]) - (x - x[0]).mean(axis=0)
        _, singular_values, vectors = np.linalg.svd(centered, full_matrices=False)
        components = np.array(
            [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in vectors[:5]
            ]
        )
        return centered, components, singular_values**2 / (len(x) - 1)


@pytest.fixture
def local(shop_dir):
    return LocalShop(shop_dir)


@pytest.fixture
def run(spark, shop_dir):
    return lambda query: query(spark, shop_dir).toArrow().to_pandas()


def table(df, index_col, value_col, columns="col_id"):
    return df.pivot(index=index_col, columns=columns, values=value_col)


def assert_orthonormal_rows(vectors):
    assert_allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-8)


def assert_same_per_id(result, position_col, value_col, row_ids, expected, atol):
    """Assert that a long-format result matches an array with one row per record. Duplicate IDs are allowed."""
    expected_df = (
        pd.DataFrame(expected)
        .assign(row_id=row_ids)
        .melt("row_id", var_name=position_col, value_name=value_col)
    )
    sort_cols = ["row_id", position_col, value_col]
    actual_sorted = result.sort_values(sort_cols)
    expected_sorted = expected_df.sort_values(sort_cols)
    assert_array_equal(actual_sorted[sort_cols[:2]], expected_sorted[sort_cols[:2]])
    assert_allclose(
        actual_sorted[value_col], expected_sorted[value_col], rtol=1e-9, atol=atol
    )


@on_both_shops
def test_feature_components(run, local):
    _, components, variances = local.pca
    result = run(models.feature_components)
    assert_allclose(table(result, "component", "loading"), components, atol=1e-9)
    assert_allclose(result.variance, variances[result.component])
    assert_allclose(result.share, variances[result.component] / variances.sum())


@on_both_shops
def test_reduced_features(run, local):
    centered, components, _ = local.pca
    assert_same_per_id(
        run(models.reduced_features),
        "component",
        "score",
        local.features.row_id,
        centered @ components.T,
        1e-8,
    )


@on_both_shops
def test_feature_outliers(run, local):
    centered, components, _ = local.pca
    errors = np.square(centered).sum(axis=1) - np.square(centered @ components.T).sum(
        axis=1
    )
    outlier_indices = np.lexsort((local.features.row_id, -errors.round(6)))[:100]
    result = run(models.feature_outliers).sort_values("rank")
    assert_array_equal(result["rank"], np.arange(1, 101))
    assert_array_equal(result.row_id, local.features.row_id[outlier_indices])
    assert_allclose(result.error, errors[outlier_indices])


@on_both_shops
def test_orthonormal_responses(run, local):
    responses = local.frame(sql.RESPONSES_CTE, "FROM y")
    q, r = np.linalg.qr(np.stack(responses.vec))
    assert_same_per_id(
        run(models.orthonormal_responses),
        "col_id",
        "value",
        responses.row_id,
        q * np.sign(r.diagonal()),
        1e-12,
    )


@pytest.mark.parametrize(
    ("shop_dir", "model_bytes"),
    [("given_shop", 1 << 20), ("skewed_shop_as_if_huge", 100)],
    indirect=["shop_dir"],
)
def test_dominant_items(run, local, configure, model_bytes):
    configure(MODEL_BYTES, model_bytes)
    matrix = local.interests.to_numpy()
    vector = np.ones(matrix.shape[1])
    for _ in range(10):
        vector = matrix.T @ (matrix @ vector)
        vector /= np.linalg.norm(vector)
    result = run(models.dominant_items).sort_values("col_id")
    assert_array_equal(result.col_id, local.interests.columns)
    assert_allclose(result.loading, vector, atol=1e-12)
    assert_allclose(result.singular_value, np.linalg.norm(matrix @ vector))


@pytest.mark.parametrize(
    ("shop_dir", "model_bytes"),
    [("given_shop", 1 << 20), ("skewed_shop_as_if_huge", 4000)],
    indirect=["shop_dir"],
)
def test_interest_svd(run, local, configure, model_bytes):
    configure(MODEL_BYTES, model_bytes)
    result = run(models.interest_svd)
    left, right = (
        table(result[result.side == side], "component", "value", "id")
        for side in ("row", "col")
    )
    singular_values = (
        result.groupby("component").singular_value.unique().explode().to_numpy(float)
    )
    assert_array_equal(left.columns, local.interests.index)
    assert_array_equal(right.columns, local.interests.columns)
    assert_orthonormal_rows(left)
    assert_orthonormal_rows(right)
    assert_allclose(
        singular_values,
        np.linalg.svd(local.interests, compute_uv=False)[:10],
        rtol=0.02,
    )
    assert_allclose(np.diag(left @ local.interests @ right.T), singular_values)


@on_both_shops
def test_term_singular_vectors(run, local):
    result = run(models.term_singular_vectors)
    vectors = table(result, "component", "loading")
    values = table(result, "component", "singular_value")[0].to_numpy()
    assert vectors.shape == (5, 20000)
    assert_orthonormal_rows(vectors)
    assert_allclose(values, np.linalg.svd(local.terms, compute_uv=False)[:5], rtol=1e-7)
    gram_products = (
        vectors[local.terms.columns].to_numpy() @ local.terms.T @ local.terms
    )
    gram_products = gram_products.reindex(columns=vectors.columns, fill_value=0)
    assert (
        np.linalg.norm(gram_products - values[:, None] ** 2 * vectors, axis=1)
        <= 1e-4 * values**2
    ).all()


@on_both_shops
def test_term_components(run, local):
    result = run(models.term_components)
    vectors = table(result, "component", "loading")
    variances = table(result, "component", "variance")[0]
    assert vectors.shape == (10, 20000)
    assert_orthonormal_rows(vectors)
    assert variances.is_monotonic_decreasing
    assert_allclose(variances, (local.terms @ vectors[local.terms.columns].T).var())
    expected = np.linalg.svd(local.terms - local.terms.mean(), compute_uv=False)[
        :10
    ] ** 2 / (len(local.terms) - 1)
    assert_allclose(variances, expected, rtol=0.02)


@on_both_shops
def test_user_clusters(run, local):
    x = np.stack(local.features.vec)
    centroids = np.stack(
        local.frame(sql.dense_weights_cte("w", "starts"), "FROM w ORDER BY name").vec
    )
    for _ in range(10):
        labels = np.square(x[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                x[labels == k].mean(axis=0) if k in labels else centroid
                for k, centroid in enumerate(centroids)
            ]
        )
    result = run(models.user_clusters)
    assert_allclose(table(result, "name", "value"), centroids, rtol=1e-12, atol=1e-10)
    assert_array_equal(
        table(result, "name", "n")[0], np.bincount(labels, minlength=len(centroids))
    )


@on_both_shops
def test_response_weights(run, local):
    joined_df = local.frame(
        sql.FEATURES_CTE,
        sql.RESPONSES_CTE,
        "SELECT x.vec AS x, y.vec AS y FROM x JOIN y USING (row_id)",
    )
    x = np.stack(joined_df.x)
    y = np.stack(joined_df.y)
    centered = (x - x[0]) - (x - x[0]).mean(axis=0)
    ridge_design = np.vstack([centered, np.sqrt(0.01 * len(x)) * np.eye(24)])
    weights = np.linalg.lstsq(
        ridge_design, np.vstack([y - y.mean(axis=0), np.zeros((24, 6))])
    )[0]
    expected = np.vstack([y.mean(axis=0) - x.mean(axis=0) @ weights, weights]).T
    assert_allclose(
        table(run(models.response_weights), "response", "weight"),
        expected,
        rtol=1e-8,
        atol=1e-10,
    )


@on_both_shops
def test_response_weights_from_terms(run, local):
    targets = local.frame(
        sql.RESPONSES_CTE, "SELECT row_id, vec[1] AS target FROM y"
    ).set_index("row_id")
    joined_df = local.terms.join(targets, how="inner")
    x = joined_df.drop(columns="target").to_numpy()
    y = joined_df.target.to_numpy()
    optimal_weights = x.T @ np.linalg.solve(
        x @ x.T + 0.001 * len(x) * np.eye(len(x)), y
    )
    weights = run(models.response_weights_from_terms).set_index("col_id").weight

    def objective(w):
        return np.square(y - x @ w).mean() + 0.001 * w @ w

    assert sorted(weights.index) == list(range(20000))
    assert not weights.drop(local.terms.columns[x.any(axis=0)]).any()
    assert objective(weights[local.terms.columns].to_numpy()) <= objective(
        optimal_weights
    ) * (1 + 1e-6)


@on_both_shops
def test_class_weights_from_features_minimize_loss(run, local):
    examples = local.frame(
        sql.FEATURES_CTE,
        "FROM x JOIN row_labels USING (row_id) WHERE label IS NOT NULL",
    )
    model = table(run(models.class_weights_from_features), "name", "weight")
    assert list(model.index) == sorted(set(examples.label))
    x = np.stack(examples.vec)
    one_hot_labels = pd.get_dummies(examples.label).to_numpy(float)
    weights = model.drop(columns=-1).to_numpy()
    logits = x @ weights.T + model[-1].to_numpy()
    errors = (
        np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        - one_hot_labels
    )
    gradient = errors.T @ (x - x.mean(axis=0)) / len(x) + 0.01 * weights
    # L2 regularization makes the objective strongly convex, so a small gradient bounds the optimality gap.
    assert np.square(gradient).sum() / (2 * 0.01) < 1e-3
    assert_allclose(errors.mean(axis=0), 0, atol=1e-3)


@on_both_shops
def test_held_out_interest_predictions(run, local):
    ratings = local.frame(
        "known AS (FROM user_item_cells WHERE row_id IS NOT NULL AND col_id IS NOT NULL)",
        """SELECT row_id, col_id, avg(value) AS rating, (row_id % 5 - col_id % 5) % 5 = 0 AS held
           FROM known WHERE isfinite(value) AND value > 0 GROUP BY ALL ORDER BY ALL""",
    )
    holdout_df = ratings[ratings.held]
    train_df = ratings[~ratings.held]
    result = run(models.held_out_interest_predictions).sort_values(["row_id", "col_id"])
    assert_array_equal(result[["row_id", "col_id"]], holdout_df[["row_id", "col_id"]])
    assert_allclose(result.rating, holdout_df.rating)
    assert np.isfinite(result.prediction).all()
    is_cold_start = ~(
        result.row_id.isin(train_df.row_id) & result.col_id.isin(train_df.col_id)
    )
    assert_allclose(result.prediction[is_cold_start], train_df.rating.mean())
    if len(holdout_df) >= 500:
        baseline_error = np.linalg.norm(train_df.rating.mean() - result.rating)
        assert np.linalg.norm(result.prediction - result.rating) < 0.7 * baseline_error


@on_both_shops
def test_strongly_similar_items(run, local):
    normalized = local.interests / np.linalg.norm(local.interests, axis=0)
    cosines = (
        (normalized.T @ normalized)
        .rename_axis(index="item_id", columns="other_id")
        .stack()
    )
    similar_pairs = [
        (item, other) for item, other in cosines[cosines >= 0.3].index if item < other
    ]
    result = run(similarity.strongly_similar_items)
    estimates = result.set_index(["item_id", "other_id"], verify_integrity=True).cosine
    assert (result.item_id < result.other_id).all() and (estimates >= 0.2).all()
    assert estimates.index.isin(similar_pairs).sum() >= 0.97 * len(similar_pairs) > 0
    assert ((estimates - cosines[estimates.index]).abs() <= 0.1).mean() >= 0.98


@on_both_shops
def test_sketched_terms_are_linear_and_preserve_norms(run, local):
    result = run(scoring.sketched_terms)
    assert sorted(result.row_id) == sorted(local.terms.index)
    unique_id_rows = result.drop_duplicates("row_id", keep=False)
    records = local.terms.loc[unique_id_rows.row_id].to_numpy()
    sketches = np.stack(unique_id_rows.vec)
    assert sketches.shape[1] == 64
    assert_allclose(
        records @ np.linalg.lstsq(records, sketches)[0], sketches, atol=1e-9
    )
    is_nonzero = records.any(axis=1)
    ratios = np.square(sketches[is_nonzero]).sum(axis=1) / np.square(
        records[is_nonzero]
    ).sum(axis=1)
    assert (np.abs(ratios - 1) <= 0.5).mean() >= 0.97


@on_both_shops
def test_feature_quantiles(run, local):
    x = np.stack(local.features.vec)
    result = run(inspection.feature_quantiles)
    assert len(result) == 24 * 5 and (result.n == len(x)).all()
    for row in result.itertuples():
        column = x[:, row.col_id]
        assert row.value in column
        assert (
            100 * (column < row.value).mean() - 0.5
            <= row.percent
            <= 100 * (column <= row.value).mean() + 0.5
        )


@on_both_shops
def test_interest_log_size(run, local):
    exact_counts = local.frame(
        "known AS (FROM user_item_cells WHERE row_id IS NOT NULL AND col_id IS NOT NULL)",
        """SELECT coalesce(load_date::VARCHAR, 'all') AS period, count(*) AS n_records, count(DISTINCT row_id),
               count(DISTINCT col_id), count(DISTINCT (row_id, col_id))
           FROM known GROUP BY ROLLUP (load_date) ORDER BY 1""",
    )
    result = run(inspection.interest_log_size).sort_values("period")
    assert_array_equal(result.iloc[:, :2], exact_counts.iloc[:, :2])
    assert_allclose(result.iloc[:, 2:], exact_counts.iloc[:, 2:], rtol=0.03)


@on_both_shops
def test_compacted_features(spark, shop_dir):
    result = storage.compacted_features(spark, shop_dir).toArrow()
    assert_same_rows(
        result.select(["row_id", "vec"]),
        run_sql(
            sql.build_statement(sql.FEATURES_WITH_NAN_CTE, "SELECT row_id, vec FROM x"),
            shop_dir,
        ),
    )
    sorted_df = result.to_pandas().sort_values("pos")
    assert (sorted_df.groupby("row_id").file_name.nunique() == 1).all()
    for _, file_df in sorted_df.groupby("file_name"):
        assert (
            list(file_df.pos) == list(range(len(file_df)))
            and file_df.row_id.is_monotonic_increasing
        )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.feature_components, 0),
        (models.term_components, 0),
        (models.reduced_features, 0),
        (models.feature_outliers, 0),
        (models.orthonormal_responses, 0),
        (models.dominant_items, 0),
        (models.term_singular_vectors, 0),
        (models.interest_svd, 0),
        (models.user_clusters, 5 * 24),
        (models.response_weights, 0),
        (models.response_weights_from_terms, 20000),
        (models.class_weights_from_features, 0),
        (models.held_out_interest_predictions, 0),
        (similarity.strongly_similar_items, 0),
        (scoring.sketched_terms, 0),
        (inspection.feature_quantiles, 0),
        (inspection.interest_log_size, 1),
        (storage.compacted_features, 0),
    ],
)
def test_query_handles_empty_input(spark, empty_shop, query, rows):
    result = query(spark, empty_shop).toArrow()
    assert result.num_rows == result.drop_null().num_rows == rows
