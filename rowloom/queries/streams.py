"""Streaming queries that run until all available data in the shop dataset has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowloom.operators.layout import explode_elements
from rowloom.queries import sql
from rowloom.queries.shop import FEATURES, INTERESTS, RESPONSES, TERMS, ShopDataset
from rowloom.streaming.keyed import (
    stream_cell_upsert,
    stream_current_means,
    stream_transpose_times,
)
from rowloom.streaming.scoring import stream_dot_products, stream_project_rows
from rowloom.streaming.summaries import (
    stream_column_means,
    stream_covariance,
    stream_daily_means,
)

STREAMED_TERM_MEANS_SQL = sql.build_statement(
    sql.TERMS_WITH_NAN_CTE,
    sql.columns(20000),
    """SELECT col_id, n, coalesce(sum(value), 0) / n AS mean
       FROM all_columns LEFT JOIN s_cells USING (col_id), (SELECT count(*) AS n FROM s)
       WHERE n > 0 GROUP BY col_id, n""",
)


def streamed_term_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean of each search term."""
    shop = ShopDataset(spark, data_dir)
    job = stream_column_means(
        spark, shop.path(TERMS), shop.new_output("means"), **TERMS.declaration
    )
    return explode_elements(job.wait().result(), value="mean").select(
        "col_id", "n", "mean"
    )


STREAMED_FEATURE_SCORES_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    sql.dense_weights_cte("w", "classes", finite=False),
    sql.FEATURE_SCORES_CTE,
    "SELECT row_id, load_date, name, score FROM scores",
)


def streamed_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class scores for each incoming feature record and append them to a table."""
    shop = ShopDataset(spark, data_dir)
    paths = (
        shop.path(FEATURES),
        shop.weights_path(FEATURES, "classes"),
        shop.new_output("scores"),
    )
    return stream_dot_products(spark, *paths, **FEATURES.declaration).wait().result()


STREAMED_PROJECTIONS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.dense_weights_cte("w", "basis"),
    sql.offset("v", "features", 24),
    """SELECT row_id, name, sum((x.value - v.value) * w.value) AS score
       FROM x_cells x JOIN v_cells v USING (col_id) JOIN w_cells w USING (col_id) GROUP BY x.rec, row_id, name""",
)


def streamed_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract a stored offset from each incoming feature record and project it onto a stored basis."""
    shop = ShopDataset(spark, data_dir)
    model_paths = shop.offset_path("features"), shop.weights_path(FEATURES, "basis")
    output = shop.new_output("projections")
    return (
        stream_project_rows(
            spark, shop.path(FEATURES), *model_paths, output, **FEATURES.declaration
        )
        .wait()
        .result()
    )


STREAMED_DAILY_MEANS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    """SELECT written_at::DATE AS day, col_id, count(*) AS n, count(*) FILTER (load_date > written_at::DATE) AS n_late,
           avg(value) AS mean
       FROM x_cells WHERE written_at IS NOT NULL GROUP BY ALL""",
)


def streamed_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means by event date (`written_at`), updating them as late records arrive."""
    shop = ShopDataset(spark, data_dir)
    job = stream_daily_means(
        spark,
        shop.path(FEATURES),
        shop.new_output("daily-means"),
        **FEATURES.declaration,
    )
    return job.wait().result()


STREAMED_INTERESTS_SQL = sql.build_statement(sql.INTERESTS_CTE, "SELECT * FROM r")


def streamed_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stored user-item matrix by upserting a stream of additions and retractions."""
    shop = ShopDataset(spark, data_dir)
    return (
        stream_cell_upsert(spark, shop.path(INTERESTS), shop.new_output("interests"))
        .wait()
        .result()
    )


STREAMED_COVARIANCE_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_CENTRED_CTE,
    """SELECT a.col_id AS row_id, b.col_id, count(*) AS n, sum(a.value * b.value) / nullif(count(*) - 1, 0) AS value
       FROM x_centred a JOIN x_centred b USING (rec) WHERE a.col_id <= b.col_id GROUP BY ALL""",
)


def streamed_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of the feature covariance matrix, updated incrementally so PCA needs no rescan."""
    shop = ShopDataset(spark, data_dir)
    job = stream_covariance(
        spark,
        shop.path(FEATURES),
        shop.new_output("covariance"),
        **FEATURES.declaration,
    )
    cells = explode_elements(
        job.wait().result().select("row_id", "n", col("covariance").alias("vec"))
    )
    return cells.where(col("row_id") <= col("col_id")).select(
        "row_id", "col_id", "n", "value"
    )


STREAMED_FEATURES_BY_RESPONSES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.RESPONSES_CTE,
    """SELECT x.col_id AS row_id, y.col_id, count(*) AS n, sum(x.value * y.value) AS value
       FROM x_cells x JOIN y_cells y ON x.row_id = y.row_id GROUP BY ALL""",
)


def streamed_features_by_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transposed feature matrix by the response matrix, reading each from a separate stream."""
    shop = ShopDataset(spark, data_dir)
    paths = shop.path(FEATURES), shop.path(RESPONSES), shop.new_output("product")
    return (
        stream_transpose_times(spark, *paths, FEATURES.width, RESPONSES.width)
        .wait()
        .result()
    )


STREAMED_CURRENT_MEANS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    "newest AS (SELECT first(rec ORDER BY written_at DESC NULLS LAST, vec DESC) AS rec FROM x GROUP BY row_id)",
    "SELECT col_id, count(*) AS n, avg(value) AS mean FROM x_cells JOIN newest USING (rec) GROUP BY col_id",
)


def streamed_current_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means over the latest record per user, handling updates and late records."""
    shop = ShopDataset(spark, data_dir)
    job = stream_current_means(
        spark,
        shop.path(FEATURES),
        shop.new_output("current-means"),
        **FEATURES.declaration,
    )
    return explode_elements(job.wait().result(), value="mean").select(
        "col_id", "n", "mean"
    )
