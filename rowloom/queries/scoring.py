"""Queries that score users against named weight vectors, rank the results and evaluate the weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowloom.operators.evaluation import compute_class_auc, compute_confusion_matrix
from rowloom.operators.projection import project_rows, random_projection
from rowloom.operators.scoring import (
    classify,
    split_keys,
    rank_top_names,
    rank_top_rows,
)
from rowloom.plans.maintenance import read_score_table, rescore_job
from rowloom.plans.scoring import dot_products_job, pair_scores_job
from rowloom.queries import sql
from rowloom.queries.shop import (
    FEATURES,
    INTERESTS,
    ITEM_TERMS,
    TERMS,
    ShopDataset,
    TableSpec,
)
from rowloom.sources.scores import ScoreFormat, read_score_files

SEGMENTS_PER_USER = 3
USERS_PER_CLASS = 100
SKETCH_WIDTH = 64

_KEYED = "SELECT row_id || '_' || name AS key, score FROM scores"
_CLASS_SCORES = (
    sql.FEATURES_CTE,
    sql.dense_weights_cte("w", "classes"),
    sql.FEATURE_SCORES_CTE,
)
_LABELLED = "labelled AS (SELECT * FROM scores JOIN row_labels USING (row_id) WHERE label IS NOT NULL)"

FEATURE_SCORES_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    sql.dense_weights_cte("w", "classes", finite=False),
    sql.FEATURE_SCORES_CTE,
    _KEYED,
)


def feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature record against every class and return the scoring job's output."""
    return _run_scoring_job(ShopDataset(spark, data_dir), FEATURES)


TERM_SCORES_SQL = sql.build_statement(
    sql.TERMS_WITH_NAN_CTE,
    sql.sparse_weights("w", "classes", finite=False),
    sql.TERM_SCORES_CTE,
    _KEYED,
)


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sparse search record against every class and return the scoring job's output."""
    return _run_scoring_job(ShopDataset(spark, data_dir), TERMS)


INTEREST_PAIR_SCORES_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.ITEM_TERMS_CTE,
    """pairs AS (
           SELECT DISTINCT row_id, col_id AS item_id FROM user_item_cells
           WHERE row_id IS NOT NULL AND col_id IS NOT NULL)""",
    """wanted AS MATERIALIZED (
           SELECT p.row_id, item_id, col_id, value FROM pairs p JOIN k_cells k ON item_id = k.row_id)""",
    """shared AS (
           SELECT row_id, item_id, sum(s.value * k.value) AS score FROM wanted k JOIN s_cells s USING (row_id, col_id)
           GROUP BY ALL)""",
    "SELECT row_id, item_id, coalesce(score, 0) AS score FROM pairs LEFT JOIN shared USING (row_id, item_id)",
)


def interest_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-item pair in the interest log by the dot product of their search term vectors."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("pair-scores")
    pair_scores_job(
        spark,
        *map(shop.path, (INTERESTS, TERMS, ITEM_TERMS)),
        output_path,
        **TERMS.declaration,
    )
    return shop.read_back(output_path, "row_id bigint, item_id bigint, score double")


EXPORTED_SCORES_SQL = sql.build_statement(
    *_CLASS_SCORES,
    """SELECT row_number() OVER (ORDER BY key, score) - 1 AS position, key, row_id, name, score
       FROM (SELECT *, row_id || '_' || name AS key FROM scores)""",
)


def exported_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export class scores to SequenceFiles sorted by key, then read them back with their positions."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("exported-scores")
    options = {
        "file_format": ScoreFormat.SEQUENCE,
        "sort": True,
        "finite": True,
        **FEATURES.declaration,
    }
    dot_products_job(
        spark,
        shop.path(FEATURES),
        shop.weights_path(FEATURES, "classes"),
        output_path,
        **options,
    )
    scores_df = read_score_files(spark, output_path, numbered=True)
    return split_keys(scores_df).select("position", "key", "row_id", "name", "score")


RESCORED_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.dense_weights_cte("earlier", "classes"),
    sql.dense_weights_cte("w", "classes_next"),
    sql.FEATURE_SCORES_CTE,
    """SELECT row_id, name, score,
           CASE WHEN earlier.vec IS NULL THEN 'inserted'
               WHEN earlier.vec = w.vec THEN 'kept' ELSE 'updated' END AS action
       FROM scores JOIN w USING (name) LEFT JOIN earlier USING (name)""",
)


def rescored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score table, update it with the next version of the class weights and return the result."""
    shop = ShopDataset(spark, data_dir)
    table_path = shop.new_output("score-table")
    for version in ("classes", "classes_next"):
        rescore_job(
            spark,
            shop.path(FEATURES),
            shop.weights_path(FEATURES, version),
            table_path,
            **FEATURES.declaration,
        )
    return read_score_table(spark, table_path)


PROJECTED_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.FEATURES_MINUS_MEANS_CTE,
    sql.dense_weights_cte("w", "basis"),
    """SELECT row_id, name, sum(x.value * w.value) AS score
       FROM x_minus_means x JOIN w_cells w USING (col_id) GROUP BY x.rec, row_id, name""",
)


def projected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the mean-centred features onto each stored basis vector."""
    shop = ShopDataset(spark, data_dir)
    return project_rows(
        shop.matrix(FEATURES).keep("row_id"), shop.weights(FEATURES, "basis")
    )


PROJECTED_TERMS_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.sparse_weights("w", "basis"),
    sql.TERM_SCORES_CTE,
    "SELECT row_id, name, score - avg(score) OVER (PARTITION BY name) AS score FROM scores",
)


def projected_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the mean-centred search terms onto each stored basis vector without materializing the centred matrix."""
    shop = ShopDataset(spark, data_dir)
    return project_rows(shop.matrix(TERMS).keep("row_id"), shop.weights(TERMS, "basis"))


def sketched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each search record to a short dense vector by random projection, approximately preserving its norm."""
    return random_projection(
        ShopDataset(spark, data_dir).matrix(TERMS).keep("row_id"), SKETCH_WIDTH
    ).rows


CLASSES_FROM_TERMS_SQL = sql.build_statement(
    sql.TERMS_CTE,
    sql.sparse_weights("w", "classes"),
    sql.TERM_SCORES_CTE,
    """SELECT row_id, name, score, score - lead(score) OVER best_first AS margin FROM scores
       WINDOW best_first AS (PARTITION BY rec ORDER BY score DESC, name) QUALIFY row_number() OVER best_first = 1""",
)


def classes_from_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search record's predicted class and its margin over the second-highest score."""
    shop = ShopDataset(spark, data_dir)
    return classify(shop.matrix(TERMS).keep("row_id"), shop.weights(TERMS, "classes"))


BEST_SEGMENTS_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    sql.dense_weights_cte("w", "segments"),
    "scores AS (SELECT x.rec, row_id, name, list_dot_product(x.vec, w.vec) AS score FROM x CROSS JOIN w)",
    f"""SELECT row_id, (row_number() OVER (PARTITION BY rec ORDER BY score DESC, name))::INT AS rank, name, score
        FROM scores QUALIFY rank <= {SEGMENTS_PER_USER}""",
)


def best_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring segments for each feature record, out of hundreds of candidates."""
    shop = ShopDataset(spark, data_dir)
    return rank_top_names(
        shop.matrix(FEATURES).keep("row_id"),
        shop.weights(FEATURES, "segments"),
        SEGMENTS_PER_USER,
    )


BEST_USERS_PER_CLASS_SQL = sql.build_statement(
    *_CLASS_SCORES,
    f"""SELECT name, (row_number() OVER (PARTITION BY name ORDER BY score DESC, row_id))::INT AS rank, row_id, score
        FROM (SELECT name, row_id, max(score) AS score FROM scores GROUP BY ALL) QUALIFY rank <= {USERS_PER_CLASS}""",
)


def best_users_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring users for each class."""
    shop = ShopDataset(spark, data_dir)
    return rank_top_rows(
        shop.matrix(FEATURES), shop.weights(FEATURES, "classes"), USERS_PER_CLASS
    )


CLASS_CONFUSION_SQL = sql.build_statement(
    *_CLASS_SCORES,
    _LABELLED,
    """SELECT label, predicted, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
       FROM (SELECT label, first(name ORDER BY score DESC, name) AS predicted FROM labelled GROUP BY rec, label)
       GROUP BY label, predicted""",
)


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the class weights on the labelled feature records."""
    shop = ShopDataset(spark, data_dir)
    return compute_confusion_matrix(
        shop.labelled(FEATURES), shop.weights(FEATURES, "classes")
    )


CLASS_RANKING_QUALITY_SQL = sql.build_statement(
    *_CLASS_SCORES,
    _LABELLED,
    """ranked AS (
           SELECT name, label, rank() OVER (PARTITION BY name ORDER BY score)
               + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS middle_rank FROM labelled)""",
    """SELECT name, count(*) FILTER (label = name) AS n_positive, count(*) FILTER (label <> name) AS n_negative,
           (sum(middle_rank) FILTER (label = name) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
       FROM w LEFT JOIN ranked USING (name) GROUP BY name""",
)


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each class's weight vector."""
    shop = ShopDataset(spark, data_dir)
    return compute_class_auc(shop.labelled(FEATURES), shop.weights(FEATURES, "classes"))


def _run_scoring_job(shop: ShopDataset, table: TableSpec) -> DataFrame:
    output_path = shop.new_output("scores")
    dot_products_job(
        shop.spark,
        shop.path(table),
        shop.weights_path(table, "classes"),
        output_path,
        **table.declaration,
    )
    return shop.read_back(output_path, "key string, score double")
