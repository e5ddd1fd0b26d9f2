"""Matrix transpose and multiplication queries on the shop dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowloom.matrix import CELLS_SCHEMA, Layout
from rowloom.operators.layout import explode_elements, to_dense
from rowloom.operators.products import (
    multiply_chain,
    gram,
    gram_times,
    transpose_cell_records,
    compute_weighted_means,
)
from rowloom.plans.chains import product_then_scores_job, transpose_then_means_job
from rowloom.plans.products import matmul_job, transpose_job, transpose_times_job
from rowloom.queries import sql
from rowloom.queries.shop import (
    FEATURES,
    INTERESTS,
    ITEM_TERMS,
    RESPONSES,
    TAGS,
    TERMS,
    ShopDataset,
    TableSpec,
)
from rowloom.sources.scores import SCORES_SCHEMA
from rowloom.sources.shapes import DimensionSpec

_USERS = DimensionSpec("numUsers")
_WIDTHS = {
    FEATURES: DimensionSpec("numFeatures"),
    RESPONSES: DimensionSpec("numResponses"),
    TERMS: DimensionSpec("numTerms"),
    INTERESTS: DimensionSpec("numItems"),
}

_TRANSPOSED = f"""
SELECT a.col_id AS row_id, a.row_id AS col_id, sum(value) AS value FROM a_cells a
WHERE a.row_id >= 0 AND a.row_id < {sql.declared_size_sql("numUsers")} GROUP BY ALL HAVING sum(value) <> 0"""

_TRANSPOSE_TIMES = """
SELECT a.col_id AS row_id, b.col_id AS col_id, sum(a.value * b.value) AS value
FROM (SELECT row_id, col_id, sum(value) AS value FROM a_cells GROUP BY ALL) a
JOIN (SELECT row_id, col_id, sum(value) AS value FROM b_cells GROUP BY ALL) b ON a.row_id = b.row_id
GROUP BY ALL HAVING sum(a.value * b.value) <> 0"""

TRANSPOSED_TERMS_SQL = sql.build_statement(
    sql.SIZES_CTE,
    sql.sparse_cte("a", "sparse_rows", sql.declared_size_sql("numTerms"), finite=False),
    _TRANSPOSED,
)


def transposed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term-user matrix, restricted to the dimensions declared in the JSON shape files."""
    return _run_transpose_job(ShopDataset(spark, data_dir), TERMS)


TRANSPOSED_FEATURES_SQL = sql.build_statement(
    sql.SIZES_CTE,
    sql.dense_cte(
        "a", "dense_rows", sql.declared_size_sql("numFeatures"), finite=False
    ),
    _TRANSPOSED,
)


def transposed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature-user matrix, which has few rows and one column per user."""
    return _run_transpose_job(ShopDataset(spark, data_dir), FEATURES)


ITEM_MEANS_OVER_TERMS_SQL = sql.build_statement(
    sql.SIZES_CTE,
    sql.sparse_cte("k", "item_term_rows", sql.declared_size_sql("numTerms")),
    f"""stored AS (
            SELECT col_id AS term, row_id AS item, sum(value) AS value FROM k_cells
            WHERE row_id >= 0 AND row_id < {sql.declared_size_sql("numItems")} GROUP BY ALL HAVING sum(value) <> 0)""",
    f"""SELECT item AS col_id, {sql.declared_size_sql("numItems")} AS size, n, sum(value) / n AS mean
        FROM stored, (SELECT count(DISTINCT term) AS n FROM stored) GROUP BY item, n HAVING sum(value) <> 0""",
)


def item_means_over_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean over the search terms in use, from stored term vectors millions of items wide."""
    shop = ShopDataset(spark, data_dir)
    vectors_path = shop.new_output("term-vectors")
    means_path = shop.new_output("means")
    shape = {
        "shape_paths": shop.shape_paths,
        "rows": _WIDTHS[INTERESTS],
        "cols": _WIDTHS[TERMS],
    }
    transpose_then_means_job(
        spark,
        shop.path(ITEM_TERMS),
        vectors_path,
        means_path,
        layout=ITEM_TERMS.layout,
        **shape,
    )
    means_df = shop.read_back(means_path, f"n bigint, {Layout.SPARSE.ddl}").selectExpr(
        "size", "n", "inline(entries)"
    )
    return means_df.selectExpr("col_id", "size", "n", "value AS mean")


FEATURES_BY_RESPONSES_SQL = sql.build_statement(
    sql.SIZES_CTE,
    sql.dense_cte(
        "a", "dense_rows", sql.declared_size_sql("numFeatures"), finite=False
    ),
    sql.dense_cte(
        "b", "response_rows", sql.declared_size_sql("numResponses"), finite=False
    ),
    _TRANSPOSE_TIMES,
)


def features_by_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transposed feature matrix by the response matrix. Both are dense and cover the same users."""
    return _run_product_job(
        ShopDataset(spark, data_dir), FEATURES, RESPONSES, finite=False
    )


TERMS_BY_ITEMS_SQL = sql.build_statement(
    sql.SIZES_CTE,
    sql.sparse_cte("a", "sparse_rows", sql.declared_size_sql("numTerms")),
    sql.INTERESTS_CTE,
    f"b_cells AS (FROM r WHERE col_id >= 0 AND col_id < {sql.declared_size_sql('numItems')})",
    _TRANSPOSE_TIMES,
)


def terms_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term-item affinity as the product of the large, sparse term-user and user-item matrices."""
    return _run_product_job(ShopDataset(spark, data_dir), TERMS, INTERESTS, finite=True)


ITEM_CLASS_SCORES_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    sql.TERMS_CTE,
    sql.sparse_weights("w", "classes"),
    """product AS (
           SELECT r.col_id AS item, s.col_id, sum(r.value * s.value) AS value FROM r JOIN s_cells s USING (row_id)
           GROUP BY ALL HAVING sum(r.value * s.value) <> 0)""",
    """shared AS (
           SELECT item, name, sum(p.value * w.value) AS score FROM product p JOIN w_cells w USING (col_id)
           GROUP BY ALL)""",
    """SELECT item || '_' || name AS key, coalesce(score, 0) AS score
       FROM (SELECT DISTINCT item FROM product) CROSS JOIN w LEFT JOIN shared USING (item, name)""",
)


def item_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store item vectors from their users' search terms, then score them against the class weights."""
    shop = ShopDataset(spark, data_dir)
    inputs = shop.path(INTERESTS), shop.path(TERMS), shop.weights_path(TERMS, "classes")
    product_path = shop.new_output("item-vectors")
    scores_path = shop.new_output("scores")
    options = {
        "layout_a": INTERESTS.layout,
        "layout_b": TERMS.layout,
        "width_b": TERMS.width,
    }
    product_then_scores_job(spark, *inputs, product_path, scores_path, **options)
    return shop.read_back(scores_path, SCORES_SCHEMA)


USER_TAG_PROFILES_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    sql.T,
    """SELECT r.row_id, t.col_id, sum(r.value * t.value) AS value FROM r JOIN t_cells t ON r.col_id = t.row_id
       GROUP BY ALL HAVING sum(r.value * t.value) <> 0""",
)


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-tag affinity as the product of the user-item and item-tag matrices."""
    return _run_profiles_job(ShopDataset(spark, data_dir), TAGS)


USER_TERM_PROFILES_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    sql.ITEM_TERMS_CTE,
    """SELECT r.row_id, k.col_id, sum(r.value * k.value) AS value FROM r JOIN k_cells k ON r.col_id = k.row_id
       GROUP BY ALL HAVING sum(r.value * k.value) <> 0""",
)


def user_term_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-term affinity as the product of the wide, sparse user-item and item-term matrices."""
    return _run_profiles_job(ShopDataset(spark, data_dir), ITEM_TERMS)


RESPONSES_BY_TAGS_SQL = sql.build_statement(
    sql.RESPONSES_CTE,
    sql.INTERESTS_CTE,
    sql.T,
    """SELECT y.col_id AS row_id, t.col_id, sum(y.value * r.value * t.value) AS value
       FROM y_cells y JOIN r ON y.row_id = r.row_id JOIN t_cells t ON r.col_id = t.row_id
       GROUP BY ALL HAVING sum(y.value * r.value * t.value) <> 0""",
)


def responses_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response-tag matrix as the product of the response-user, user-item and item-tag matrices."""
    shop = ShopDataset(spark, data_dir)
    return multiply_chain(
        shop.matrix(RESPONSES), shop.matrix(INTERESTS), to_dense(shop.matrix(TAGS))
    )


FEATURE_GRAM_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    """SELECT a.col_id AS row_id, b.col_id, sum(a.value * b.value) AS value FROM x_cells a JOIN x_cells b USING (rec)
       GROUP BY ALL HAVING sum(a.value * b.value) <> 0""",
)


def feature_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix (X^T X) of the features."""
    return gram(ShopDataset(spark, data_dir).matrix(FEATURES))


TERM_COOCCURRENCE_SQL = sql.build_statement(
    sql.TERMS_CTE,
    """SELECT a.col_id AS row_id, b.col_id, sum(a.value * b.value) AS value FROM s_cells a JOIN s_cells b USING (rec)
       WHERE a.col_id <= b.col_id GROUP BY ALL HAVING sum(a.value * b.value) <> 0""",
)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted co-occurrence of search terms as the upper triangle of their Gram matrix."""
    return gram(ShopDataset(spark, data_dir).matrix(TERMS), upper_only=True)


TERM_GRAM_TIMES_BASIS_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.sparse_weights("w", "basis"),
    sql.TERM_SCORES_CTE,
    """SELECT name, col_id, sum(value * score) AS value FROM s_cells JOIN scores USING (rec)
       GROUP BY ALL HAVING sum(value * score) <> 0""",
)


def term_gram_times_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the term Gram matrix by each basis vector, as in one iteration of an SVD solver."""
    shop = ShopDataset(spark, data_dir)
    return gram_times(shop.matrix(TERMS), shop.weights(TERMS, "basis"))


ITEM_FEATURE_PROFILES_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    sql.FEATURES_CTE,
    """SELECT r.col_id AS item_id, x.col_id, sum(r.value) AS weight, sum(r.value * x.value) / nullif(weight, 0) AS value
       FROM r JOIN x_cells x USING (row_id) GROUP BY r.col_id, x.col_id""",
)


def item_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interest-weighted mean of user features for each item."""
    shop = ShopDataset(spark, data_dir)
    profiles_df = compute_weighted_means(
        transpose_cell_records(shop.matrix(INTERESTS)), shop.matrix(FEATURES)
    )
    return profiles_df.withColumnRenamed("row_id", "item_id")


def _run_transpose_job(shop: ShopDataset, table: TableSpec) -> DataFrame:
    output_path = shop.new_output("transposed")
    shape = {"shape_paths": shop.shape_paths, "rows": _USERS, "cols": _WIDTHS[table]}
    transpose_job(
        shop.spark, shop.path(table), output_path, layout=table.layout, **shape
    )
    return shop.read_back(output_path, CELLS_SCHEMA)


def _run_product_job(
    shop: ShopDataset, a: TableSpec, b: TableSpec, finite: bool
) -> DataFrame:
    output_path = shop.new_output("product")
    transpose_times_job(
        shop.spark,
        shop.path(a),
        shop.path(b),
        output_path,
        shape_paths=shop.shape_paths,
        rows_a=_USERS,
        cols_a=_WIDTHS[a],
        rows_b=_USERS,
        cols_b=_WIDTHS[b],
        finite=finite,
        layout_a=a.layout,
        layout_b=b.layout,
    )
    return shop.read_back(output_path, CELLS_SCHEMA)


def _run_profiles_job(shop: ShopDataset, item_table: TableSpec) -> DataFrame:
    output_path = shop.new_output("profiles")
    options = {
        "layout_a": INTERESTS.layout,
        "layout_b": item_table.layout,
        "width_b": item_table.width,
    }
    matmul_job(
        shop.spark, shop.path(INTERESTS), shop.path(item_table), output_path, **options
    )
    return explode_elements(
        shop.read_back(output_path, f"row_id bigint, {Layout.SPARSE.ddl}")
    )
