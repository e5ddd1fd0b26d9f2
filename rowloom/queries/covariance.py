"""Scatter, covariance and correlation queries over the shop dataset's matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowloom.operators.covariance import (
    compute_class_scatter,
    compute_correlation_matrix,
    compute_cross_covariance,
    scatter_matrix,
)
from rowloom.queries import sql
from rowloom.queries.shop import FEATURES, RESPONSES, TAGS, ShopDataset

FEATURE_SCATTER_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_CENTRED_CTE,
    """SELECT a.col_id AS row_id, b.col_id, fsum(a.value * b.value) AS scatter,
           scatter / nullif(count(*) - 1, 0) AS covariance
       FROM x_centred a JOIN x_centred b USING (rec) GROUP BY a.col_id, b.col_id""",
)


def feature_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature scatter and covariance matrices used as input to PCA."""
    return scatter_matrix(ShopDataset(spark, data_dir).matrix(FEATURES))


TAG_SCATTER_SQL = sql.build_statement(
    sql.T,
    sql.TAGS_ZERO_FILLED_CTE,
    "centred AS (SELECT rec, col_id, value - avg(value) OVER (PARTITION BY col_id) AS value FROM t_filled)",
    """SELECT a.col_id AS row_id, b.col_id, fsum(a.value * b.value) AS value
       FROM centred a JOIN centred b USING (rec) GROUP BY ALL""",
)


def tag_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scatter matrix of the sparse tags, treating missing entries as zeros."""
    return scatter_matrix(ShopDataset(spark, data_dir).matrix(TAGS)).selectExpr(
        "row_id", "col_id", "scatter AS value"
    )


FEATURE_CORRELATIONS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_CENTRED_CTE,
    """SELECT a.col_id AS row_id, b.col_id,
           sum(a.value * b.value) / nullif(sqrt(sum(a.value * a.value) * sum(b.value * b.value)), 0) AS value
       FROM x_centred a JOIN x_centred b USING (rec) GROUP BY ALL""",
)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of features."""
    return compute_correlation_matrix(ShopDataset(spark, data_dir).matrix(FEATURES))


FEATURE_RESPONSE_COVARIANCE_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_CENTRED_CTE,
    sql.RESPONSES_CTE,
    """SELECT x.col_id AS row_id, y.col_id, count(*) AS n, covar_samp(x.value, y.value) AS value
       FROM x_centred x JOIN y_cells y ON x.row_id = y.row_id GROUP BY ALL HAVING n > 1""",
)


def feature_response_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-covariance of features and responses over the users present in both matrices."""
    shop = ShopDataset(spark, data_dir)
    return compute_cross_covariance(shop.matrix(FEATURES), shop.matrix(RESPONSES))


FEATURE_SCATTER_BY_CLASS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_CENTRED_CTE,
    """parts AS (
           SELECT rec, col_id, value - avg(value) OVER (PARTITION BY label, col_id) AS inside,
               avg(value) OVER (PARTITION BY label, col_id) - avg(value) OVER (PARTITION BY col_id) AS across
           FROM x_centred JOIN row_labels USING (row_id) WHERE label IS NOT NULL)""",
    """SELECT a.col_id AS row_id, b.col_id, fsum(a.inside * b.inside) AS within_scatter,
           fsum(a.across * b.across) AS between_scatter
       FROM parts a JOIN parts b USING (rec) GROUP BY ALL""",
)


def feature_scatter_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-class and between-class feature scatter, used to find directions that separate user classes."""
    return compute_class_scatter(ShopDataset(spark, data_dir).labelled(FEATURES))
