"""Data quality queries for matrices: invalid records, shape checks, column profiles and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowloom.cluster.threads import run_concurrently
from rowloom.operators.profiling import profile_columns, compute_load_drift
from rowloom.operators.shape import check_shape, estimate_shape, find_misaligned_rows
from rowloom.plans.means import quantiles_job
from rowloom.plans.storage import validate_job
from rowloom.queries import sql
from rowloom.queries.shop import (
    FEATURES,
    INTERESTS,
    RESPONSES,
    TAGS,
    TERMS,
    ShopDataset,
    TableSpec,
)
from rowloom.sources.output import QUARANTINE
from rowloom.sources.shapes import read_declared_sizes
from rowloom.sources.side_files import PART_PREFIX, get_latest_vectors

# The shape fields that declare the row and column counts of each matrix.
SHAPE_FIELDS = {
    FEATURES: ("numUsers", "numFeatures"),
    RESPONSES: ("numUsers", "numResponses"),
    TERMS: ("numUsers", "numTerms"),
    TAGS: ("numItems", "numTags"),
}

SHAPE_REPORT_SQL = sql.build_statement(
    sql.SIZES_CTE,
    """records(matrix, row_id, width, numbers) AS (
           SELECT 'dense_rows', row_id, len(vec), vec FROM dense_rows
           UNION ALL SELECT 'response_rows', row_id, len(vec), vec FROM response_rows
           UNION ALL SELECT 'sparse_rows', row_id, size, [e.value FOR e IN entries] FROM sparse_rows
           UNION ALL SELECT 'item_tag_rows', row_id, size, [e.value FOR e IN entries] FROM item_tag_rows)""",
    f"""shapes(matrix, declared_rows, declared_cols) AS (
           SELECT 'dense_rows', {sql.declared_size_sql("numUsers")}, {sql.declared_size_sql("numFeatures")}
           UNION ALL SELECT 'response_rows', {sql.declared_size_sql("numUsers")}, {sql.declared_size_sql("numResponses")}
           UNION ALL SELECT 'sparse_rows', {sql.declared_size_sql("numUsers")}, {sql.declared_size_sql("numTerms")}
           UNION ALL SELECT 'item_tag_rows', {sql.declared_size_sql("numItems")}, {sql.declared_size_sql("numTags")})""",
    """SELECT matrix, declared_rows, declared_cols, count(row_id) AS n_records, count(DISTINCT row_id) AS n_ids,
           min(row_id) AS min_id, max(row_id) AS max_id, min(width) AS min_width, max(width) AS max_width,
           coalesce(sum(len(list_filter(numbers, lambda e: e <> 0))), 0)::BIGINT AS non_zeros,
           declared_rows IS NOT NULL AND declared_cols IS NOT NULL AND n_ids = n_records AND count(width) = n_records
               AND coalesce(min_id >= 0 AND max_id < declared_rows AND min_width = declared_cols
                   AND max_width = declared_cols, true) AS ok
       FROM shapes LEFT JOIN records USING (matrix) GROUP BY matrix, declared_rows, declared_cols""",
)


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw row matrix against the shape declared in the JSON files."""
    shop = ShopDataset(spark, data_dir)
    sizes = read_declared_sizes(spark, shop.shape_paths)
    reports = (
        check_shape(shop.records(table), *map(sizes.find, fields)).select(
            lit(table.name).alias("matrix"), "*"
        )
        for table, fields in SHAPE_FIELDS.items()
    )
    return reduce(DataFrame.union, reports)


FAULTY_RECORDS_SQL = sql.build_statement(
    """screened AS (
           SELECT 'dense_rows' AS matrix, row_id, CASE
               WHEN vec IS NULL THEN 'null_vector'
               WHEN len(vec) <> 24 THEN 'wrong_width'
               WHEN list_count(vec) < 24 THEN 'null_element'
               WHEN list_bool_or([NOT isfinite(e) FOR e IN vec]) THEN 'not_finite' END AS reason
           FROM dense_rows
           UNION ALL
           SELECT 'sparse_rows', row_id, CASE
               WHEN entries IS NULL THEN 'null_vector'
               WHEN size IS DISTINCT FROM 20000 THEN 'wrong_width'
               WHEN list_bool_or([e.col_id IS NULL OR e.value IS NULL FOR e IN entries]) THEN 'null_element'
               WHEN list_bool_or([e.col_id < 0 OR e.col_id >= size FOR e IN entries]) THEN 'bad_index'
               WHEN list_bool_or([NOT isfinite(e.value) FOR e IN entries]) THEN 'not_finite' END
           FROM sparse_rows)""",
    "SELECT * FROM screened WHERE reason IS NOT NULL",
)


def faulty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feature and term matrices and return the quarantined records with their rejection reasons."""
    shop = ShopDataset(spark, data_dir)

    def find_rejected_records(table: TableSpec) -> DataFrame:
        output_path = shop.new_output("validated")
        validate_job(spark, shop.path(table), output_path, **table.declaration)
        rejected_df = shop.read_back(
            f"{output_path}/{QUARANTINE}", "row_id bigint, reason string"
        )
        return rejected_df.select(lit(table.name).alias("matrix"), "*")

    rejected_features, rejected_terms = run_concurrently(
        spark,
        lambda: find_rejected_records(FEATURES),
        lambda: find_rejected_records(TERMS),
    )
    return rejected_features.union(rejected_terms)


MISALIGNED_USERS_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    sql.RESPONSES_WITH_NAN_CTE,
    """counts AS (
           SELECT row_id, coalesce(a.n, 0) AS n_left, coalesce(b.n, 0) AS n_right
           FROM (SELECT row_id, count(*) AS n FROM x GROUP BY ALL) a
           FULL JOIN (SELECT row_id, count(*) AS n FROM y GROUP BY ALL) b USING (row_id))""",
    """SELECT *, CASE WHEN n_right = 0 THEN 'only_left' WHEN n_left = 0 THEN 'only_right' ELSE 'repeated' END AS problem
       FROM counts WHERE (n_left, n_right) <> (1, 1)""",
)


def misaligned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users missing or duplicated in the features or responses, which would silently distort their product."""
    shop = ShopDataset(spark, data_dir)
    return find_misaligned_rows(
        shop.matrix(FEATURES, finite=False).rows,
        shop.matrix(RESPONSES, finite=False).rows,
    )


RESOLVED_WEIGHTS_SQL = f"""
SELECT folder, name, file_name, pos, vec, count(*) OVER (PARTITION BY folder, name) - 1 AS n_overridden
FROM weight_vectors WHERE starts_with(file_name, 'part-') AND name IS NOT NULL AND {sql.dense_predicate(24, finite=False)}
QUALIFY row_number() OVER (PARTITION BY folder, name ORDER BY file_name DESC, pos DESC) = 1"""


def resolved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weight vector for each folder and name, with the number of records it overrides."""
    records = spark.read.parquet(ShopDataset(spark, data_dir).path("weight_vectors"))
    part_file_records = records.where(col("file_name").startswith(PART_PREFIX))
    latest_vectors = get_latest_vectors(
        part_file_records, FEATURES.width, by=("folder", "name")
    )
    return latest_vectors.rows.select(
        "folder", "name", "file_name", "pos", "vec", "n_overridden"
    )


TERM_PROFILE_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.columns(20000),
    """stored AS (
           SELECT col_id, value, n, coalesce(sum(value) OVER (PARTITION BY col_id), 0) / n AS mean
           FROM all_columns LEFT JOIN s_cells USING (col_id), (SELECT count(*) AS n FROM s) WHERE n > 0)""",
    """SELECT col_id, count(value) AS non_zeros, mean,
           (coalesce(sum((value - mean) ** 2), 0) + (n - non_zeros) * mean ** 2) / nullif(n - 1, 0) AS variance,
           least(min(value), CASE WHEN non_zeros < n THEN 0 END) AS min_value,
           greatest(max(value), CASE WHEN non_zeros < n THEN 0 END) AS max_value,
           sqrt(coalesce(sum(value * value), 0)) AS norm
       FROM stored GROUP BY col_id, n, mean""",
)


def term_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each search term to identify empty, constant and dominant columns."""
    return profile_columns(ShopDataset(spark, data_dir).matrix(TERMS))


FEATURE_DRIFT_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    "shifted AS (SELECT *, value - min(value) OVER (PARTITION BY col_id) AS above FROM x_cells)",
    """loads AS (
           SELECT load_date, col_id, count(*) AS n, avg(value) AS mean, avg(above) AS level
           FROM shifted GROUP BY ALL)""",
    """SELECT loads.load_date, loads.col_id, n, mean, avg(value) AS earlier_mean,
           CASE WHEN min(value) < max(value) THEN (level - avg(above)) / stddev_samp(above) END AS shift
       FROM loads LEFT JOIN shifted earlier ON earlier.col_id = loads.col_id AND earlier.load_date < loads.load_date
       GROUP BY loads.load_date, loads.col_id, n, mean, level""",
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each load's feature means relative to earlier loads, to detect stale stored means."""
    return compute_load_drift(ShopDataset(spark, data_dir).matrix(FEATURES))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, quartiles and tail percentiles of each feature."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("quantiles")
    quantiles_job(spark, shop.path(FEATURES), output_path, **FEATURES.declaration)
    return shop.read_back(
        output_path, "col_id bigint, percent int, n bigint, value double"
    )


def interest_log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users, items and cells in the raw interest log, per load and overall."""
    return estimate_shape(ShopDataset(spark, data_dir).records(INTERESTS))
