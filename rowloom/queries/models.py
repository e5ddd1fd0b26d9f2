"""Decomposition, clustering and linear model queries on the shop dataset."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from rowloom.errors import DependentColumnsError
from rowloom.matrix import CELLS_SCHEMA
from rowloom.models.pca import fit_pca, get_top_reconstruction_errors
from rowloom.models.svd import power_iteration
from rowloom.operators.local import create_empty_df
from rowloom.plans import models as jobs
from rowloom.queries import sql
from rowloom.queries.shop import (
    FEATURES,
    INTERESTS,
    RESPONSES,
    TERMS,
    ShopDataset,
    TableSpec,
)
from rowloom.sources.models import COMPONENTS, read_coefficients

FEATURE_COMPONENTS = 5
TERM_COMPONENTS = 10
TERM_SINGULAR_VECTORS = 5
INTEREST_RANK = 10
TASTE_FACTORS = 4
ITERATIONS = 10


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top principal components of the features and their explained variance ratios."""
    components_df = _run_pca_job(
        ShopDataset(spark, data_dir), FEATURES, FEATURE_COMPONENTS, stochastic=False
    )
    variance_ratio = try_divide("variance", "total_variance")
    return components_df.select(
        "component", "col_id", "loading", "variance", variance_ratio.alias("share")
    )


def term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top principal components of the wide, sparse search term matrix with stochastic PCA."""
    components_df = _run_pca_job(
        ShopDataset(spark, data_dir), TERMS, TERM_COMPONENTS, stochastic=True
    )
    return components_df.select("component", "col_id", "loading", "variance")


def reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA end to end: fit the model and project each feature record onto the top principal components."""
    shop = ShopDataset(spark, data_dir)
    model_path = shop.new_output("pca")
    output_path = shop.new_output("reduced")
    jobs.pca_reduce_job(
        spark,
        shop.path(FEATURES),
        model_path,
        output_path,
        FEATURE_COMPONENTS,
        **FEATURES.declaration,
    )
    scores_df = shop.read_elements(output_path, "row_id bigint", "component", "score")
    return scores_df.withColumn("component", col("component").cast("int"))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 feature records with the highest PCA reconstruction error."""
    features = ShopDataset(spark, data_dir).matrix(FEATURES)
    return get_top_reconstruction_errors(
        features, fit_pca(features, FEATURE_COMPONENTS), 100
    )


def orthonormal_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an orthonormal basis of the response columns, or an empty DataFrame if they are linearly dependent."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("qr")
    try:
        jobs.qr_job(spark, shop.path(RESPONSES), output_path, **RESPONSES.declaration)
    except DependentColumnsError:
        return create_empty_df(spark, CELLS_SCHEMA)
    return shop.read_elements(output_path, "row_id bigint")


def dominant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's loading on the dominant singular vector of the user-item matrix."""
    return power_iteration(ShopDataset(spark, data_dir).interest_cells(), ITERATIONS)


def term_singular_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top singular values and right singular vectors of the term matrix, iterating to convergence."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("singular-vectors")
    jobs.truncated_svd_job(
        spark, shop.path(TERMS), output_path, TERM_SINGULAR_VECTORS, **TERMS.declaration
    )
    vectors_df = shop.read_elements(
        output_path, "component int, singular_value double", value="loading"
    )
    return vectors_df.select("component", "col_id", "singular_value", "loading")


def interest_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate low-rank SVD of the user-item matrix, with left and right singular vectors."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("svd")
    jobs.stochastic_svd_job(
        spark, shop.path(INTERESTS), output_path, INTEREST_RANK, layout=INTERESTS.layout
    )
    users_df, items_df = (
        shop.read_elements(
            f"{output_path}/{folder}", "row_id bigint", "component"
        ).withColumn("side", lit(side))
        for side, folder in (("row", jobs.LEFT_VECTORS), ("col", jobs.RIGHT_VECTORS))
    )
    singular_values = shop.read_back(
        f"{output_path}/{jobs.SINGULAR_VALUES}", "vec array<double>"
    ).scalar()
    component = col("component").cast("int")
    return users_df.union(items_df).select(
        "side",
        col("row_id").alias("id"),
        component,
        "value",
        singular_values[component].alias("singular_value"),
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with k-means from the stored initial centroids and return the centroids and cluster sizes."""
    shop = ShopDataset(spark, data_dir)
    init_path = shop.weights_path(FEATURES, "starts")
    output_path = shop.new_output("centres")
    jobs.kmeans_job(
        spark,
        shop.path(FEATURES),
        init_path,
        output_path,
        iterations=ITERATIONS,
        **FEATURES.declaration,
    )
    return shop.read_elements(output_path, "name string, n bigint").select(
        "name", "col_id", "n", "value"
    )


def response_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of each response on the features. The intercept has `col_id` -1."""
    shop = ShopDataset(spark, data_dir)
    model_path = shop.new_output("ridge")
    inputs = shop.path(FEATURES), shop.path(RESPONSES)
    jobs.ridge_job(
        spark,
        *inputs,
        model_path,
        penalty=0.01,
        responses_width=RESPONSES.width,
        **FEATURES.declaration,
    )
    return read_coefficients(spark, model_path).select(
        col("name").cast("int").alias("response"), "col_id", "weight"
    )


def response_weights_from_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised least-squares regression of the first response on the search terms."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("least-squares")
    inputs = shop.path(TERMS), shop.path(RESPONSES)
    jobs.least_squares_job(
        spark,
        *inputs,
        output_path,
        penalty=0.001,
        responses_width=RESPONSES.width,
        **TERMS.declaration,
    )
    return shop.read_elements(output_path, "name string", value="weight").drop("name")


def class_weights_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on the features and return its coefficients. The intercept has `col_id` -1."""
    return _run_classifier_job(
        ShopDataset(spark, data_dir), FEATURES, jobs.logistic_regression_job
    )


CLASS_WEIGHTS_FROM_TERMS_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.columns(20000),
    """classes AS (
           SELECT label, count(*) AS n FROM s JOIN row_labels USING (row_id) WHERE label IS NOT NULL GROUP BY ALL)""",
    """totals AS (
           SELECT label, col_id, sum(value) AS total FROM s_cells JOIN row_labels USING (row_id)
           WHERE value > 0 GROUP BY ALL)""",
    """SELECT label AS name, -1::BIGINT AS col_id, ln(n / sum(n) OVER ()) AS weight FROM classes
       UNION ALL
       SELECT label, col_id, ln((coalesce(total, 0) + 1) / sum(coalesce(total, 0) + 1) OVER (PARTITION BY label))
       FROM classes CROSS JOIN all_columns LEFT JOIN totals USING (label, col_id)""",
)


def class_weights_from_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on the search terms and return its coefficients. The log prior has `col_id` -1."""
    return _run_classifier_job(
        ShopDataset(spark, data_dir), TERMS, jobs.naive_bayes_job
    )


def held_out_interest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 20% holdout of user-item pairs with a low-rank matrix factorization trained on the rest."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("factors")
    jobs.factorize_job(
        spark, shop.path(INTERESTS), output_path, rank=TASTE_FACTORS, hold_out_one_in=5
    )
    return shop.read_back(
        f"{output_path}/{jobs.HELD_OUT}",
        "row_id bigint, col_id bigint, rating double, prediction double",
    )


def _run_pca_job(
    shop: ShopDataset, table: TableSpec, count: int, stochastic: bool
) -> DataFrame:
    model_path = shop.new_output("pca")
    jobs.pca_job(
        shop.spark,
        shop.path(table),
        model_path,
        count,
        stochastic=stochastic,
        **table.declaration,
    )
    metadata_schema = "component int, variance double, total_variance double"
    return shop.read_elements(
        f"{model_path}/{COMPONENTS}", metadata_schema, value="loading"
    )


def _run_classifier_job(
    shop: ShopDataset, table: TableSpec, training_job: Callable[..., None]
) -> DataFrame:
    model_path = shop.new_output("classifier")
    training_job(
        shop.spark, shop.path(table), shop.labels_path, model_path, **table.declaration
    )
    return read_coefficients(shop.spark, model_path)
