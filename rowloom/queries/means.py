"""Queries that compute column means and subtract them, or a stored offset vector, from rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowloom.matrix import Layout
from rowloom.operators.centering import center_columns, center_stored_cells
from rowloom.operators.layout import explode_elements
from rowloom.operators.means import merge_column_sums, compute_running_means
from rowloom.operators.validation import screen
from rowloom.plans.maintenance import summarise_loads_job
from rowloom.plans.means import (
    center_columns_job,
    class_centroids_job,
    column_means_job,
    standardize_job,
    subtract_vector_job,
)
from rowloom.queries import sql
from rowloom.queries.shop import FEATURES, TAGS, TERMS, ShopDataset, TableSpec
from rowloom.sources.matrices import read_matrix
from rowloom.sources.tables import read_table

EMBEDDING_WIDTH = 64

FEATURE_MEANS_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    "SELECT 1 AS vec_key, col_id, sum(value) / count(*) AS mean FROM x_cells GROUP BY col_id",
)


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each user feature, as written by the means job for PCA."""
    return _run_means_job(ShopDataset(spark, data_dir), FEATURES)


TERM_MEANS_SQL = sql.build_statement(
    sql.TERMS_WITH_NAN_CTE,
    sql.columns(20000),
    """SELECT 1 AS vec_key, col_id, coalesce(sum(value), 0) / (SELECT count(*) FROM s) AS mean
       FROM all_columns LEFT JOIN s_cells USING (col_id) WHERE EXISTS (FROM s) GROUP BY col_id""",
)


def term_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each search term over all records, including those without the term."""
    return _run_means_job(ShopDataset(spark, data_dir), TERMS)


SHIFTED_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    sql.offset("v", "features", 24),
    "SELECT row_id, col_id, x.value - v.value AS value FROM x_cells x JOIN v_cells v USING (col_id)",
)


def shifted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the stored feature offset from every feature row."""
    return _run_shift_job(ShopDataset(spark, data_dir), FEATURES, "features")


SHIFTED_TAGS_SQL = sql.build_statement(
    sql.TAGS_WITH_NAN_CTE,
    sql.TAGS_ZERO_FILLED_CTE,
    sql.offset("v", "tags", 48),
    "SELECT row_id, col_id, t.value - v.value AS value FROM t_filled t JOIN v_cells v USING (col_id)",
)


def shifted_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the stored tag offset from every sparse tag row, producing a dense result."""
    return _run_shift_job(ShopDataset(spark, data_dir), TAGS, "tags")


CENTRED_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_MINUS_MEANS_CTE,
    "SELECT row_id, col_id, value FROM x_minus_means",
)


def centred_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre the feature matrix for PCA, using the restartable job that computes and subtracts column means."""
    shop = ShopDataset(spark, data_dir)
    means_path = shop.new_output("means")
    centred_path = shop.new_output("centred")
    center_columns_job(
        spark, shop.path(FEATURES), means_path, centred_path, **FEATURES.declaration
    )
    return shop.read_elements(centred_path, "row_id bigint")


CENTRED_EMBEDDINGS_SQL = sql.build_statement(
    sql.dense_cte(
        "x",
        "(SELECT vec_id AS row_id, embedding::DOUBLE[] AS vec FROM embeddings)",
        EMBEDDING_WIDTH,
    ),
    sql.FEATURES_MINUS_MEANS_CTE,
    "SELECT row_id, col_id, value FROM x_minus_means",
)


def centred_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read externally produced single-precision embeddings as a matrix of doubles and centre its columns."""
    records = read_matrix(
        spark, ShopDataset(spark, data_dir).path("embeddings"), "vec_id", "embedding"
    )
    return explode_elements(
        center_columns(screen(records, EMBEDDING_WIDTH, finite=True).matrix)
    )


STANDARDIZED_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_MINUS_MEANS_CTE,
    """SELECT row_id, col_id, coalesce(value / nullif(stddev_samp(value) OVER (PARTITION BY col_id), 0), 0) AS value
       FROM x_minus_means""",
)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to z-scores so that they are comparable regardless of units."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("standardized")
    standardize_job(spark, shop.path(FEATURES), output_path, **FEATURES.declaration)
    return shop.read_elements(output_path, "row_id bigint")


CENTRED_INTERESTS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    "by_item AS (SELECT *, avg(value) OVER (PARTITION BY col_id) AS col_mean FROM r)",
    "by_user AS (SELECT *, avg(value - col_mean) OVER (PARTITION BY row_id) AS row_effect FROM by_item)",
    "SELECT row_id, col_id, col_mean, row_effect, value - col_mean - row_effect AS value FROM by_user",
)


def centred_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the item mean and user bias from each observed user-item cell."""
    return center_stored_cells(ShopDataset(spark, data_dir).interest_cells())


TERM_CENTROIDS_SQL = sql.build_statement(
    sql.TERMS_CTE,
    "classes AS (SELECT label, count(*) AS n FROM s JOIN row_labels USING (row_id) GROUP BY label)",
    """SELECT label AS name, col_id, n, sum(value) / n AS mean
       FROM s_cells JOIN row_labels USING (row_id) JOIN classes USING (label)
       GROUP BY label, col_id, n HAVING sum(value) <> 0""",
)


def term_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search term centroid of each user class, stored as weights for the scoring job."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("centroids")
    class_centroids_job(
        spark, shop.path(TERMS), shop.labels_path, output_path, **TERMS.declaration
    )
    centroids = shop.read_back(
        output_path, f"name string, n bigint, {Layout.SPARSE.ddl}"
    )
    return explode_elements(centroids, value="mean").select(
        "name", "col_id", "n", "mean"
    )


FEATURE_SUMS_BY_LOAD_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    "SELECT load_date, col_id, count(*) AS n, sum(value) AS total FROM x_cells GROUP BY ALL",
)


def feature_sums_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and column sums from the stored summary of each daily feature load."""
    summaries = _run_summaries_job(
        ShopDataset(spark, data_dir), FEATURES
    ).withColumnRenamed("sums", "vec")
    return explode_elements(summaries, value="total").select(
        "load_date", "col_id", "n", "total"
    )


FEATURE_MEANS_FROM_SUMMARIES_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    "SELECT col_id, count(*) AS n, sum(value) / count(*) AS mean FROM x_cells GROUP BY col_id",
)


def feature_means_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall feature means by merging the stored load summaries, without rescanning the rows."""
    merged = merge_column_sums(
        _run_summaries_job(ShopDataset(spark, data_dir), FEATURES), FEATURES.width
    )
    return explode_elements(merged.select("n", "vec"), value="mean").select(
        "col_id", "n", "mean"
    )


RUNNING_TAG_MEANS_SQL = sql.build_statement(
    sql.TAGS_WITH_NAN_CTE,
    sql.TAGS_ZERO_FILLED_CTE,
    """SELECT loads.load_date, col_id, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS mean
       FROM (SELECT DISTINCT load_date FROM t) loads JOIN t_filled t ON t.load_date <= loads.load_date GROUP BY ALL""",
)


def running_tag_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative tag means as of each daily load, using only the stored summaries."""
    return compute_running_means(
        _run_summaries_job(ShopDataset(spark, data_dir), TAGS), "load_date", TAGS.width
    )


def _run_means_job(shop: ShopDataset, table: TableSpec) -> DataFrame:
    output_path = shop.new_output("means")
    column_means_job(shop.spark, shop.path(table), output_path, **table.declaration)
    return shop.read_elements(output_path, "vec_key int", value="mean")


def _run_shift_job(shop: ShopDataset, table: TableSpec, folder: str) -> DataFrame:
    output_path = shop.new_output("shifted")
    subtract_vector_job(
        shop.spark,
        shop.path(table),
        shop.offset_path(folder),
        output_path,
        **table.declaration,
    )
    return shop.read_elements(output_path, "row_id bigint")


def _run_summaries_job(shop: ShopDataset, table: TableSpec) -> DataFrame:
    output_path = shop.new_output("summaries")
    summarise_loads_job(shop.spark, shop.path(table), output_path, **table.declaration)
    return read_table(shop.spark, output_path)
