"""Item similarity and recommendation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowloom.operators.similarity import (
    COSINE_DECIMALS,
    recommend,
    find_similar_columns,
    find_similar_columns_approx,
)
from rowloom.queries import sql
from rowloom.queries.shop import ShopDataset

SIMILAR_PER_ITEM = 10
NEIGHBOURS_PER_ITEM = 20
ITEMS_PER_USER = 10
# Set well below the strong-similarity threshold of 0.3 so that sampling noise rarely causes false negatives.
REPORTED_COSINE = 0.2

SIMILAR_ITEMS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    "scaled AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY col_id)) AS norm FROM r)",
    """pairs AS (
           SELECT a.col_id AS item_id, b.col_id AS other_id, sum(a.value * b.value) / max(a.norm * b.norm) AS cosine
           FROM scaled a JOIN scaled b ON a.row_id = b.row_id AND a.col_id <> b.col_id GROUP BY ALL)""",
    f"""SELECT item_id, (row_number() OVER best_first)::INT AS rank, other_id, cosine FROM pairs WHERE cosine > 0
        WINDOW best_first AS (PARTITION BY item_id ORDER BY round(cosine, {COSINE_DECIMALS}) DESC, other_id)
        QUALIFY rank <= {SIMILAR_PER_ITEM}""",
)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's nearest neighbours by cosine similarity over all users, regardless of activity level."""
    neighbours_df = find_similar_columns(
        ShopDataset(spark, data_dir).interest_cells(), SIMILAR_PER_ITEM
    )
    return neighbours_df.withColumnRenamed("col_id", "item_id")


def strongly_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly similar item pairs in a sample of their users, then verify the candidates on the full data."""
    pairs_df = find_similar_columns_approx(
        ShopDataset(spark, data_dir).interest_cells(), REPORTED_COSINE
    )
    return pairs_df.withColumnRenamed("col_id", "item_id")


RECOMMENDED_ITEMS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    "owned AS (FROM r WHERE value > 0)",
    """together AS (
           SELECT a.col_id, b.col_id AS item_id, count(*) AS n
           FROM owned a JOIN owned b ON a.row_id = b.row_id AND a.col_id <> b.col_id GROUP BY ALL)""",
    f"""neighbours AS (
            FROM together
            QUALIFY row_number() OVER (PARTITION BY col_id ORDER BY n DESC, item_id) <= {NEIGHBOURS_PER_ITEM})""",
    """scores AS (
           SELECT row_id, item_id, sum(value * n) AS score FROM owned JOIN neighbours USING (col_id) GROUP BY ALL)""",
    "candidates AS (FROM scores ANTI JOIN owned ON owned.row_id = scores.row_id AND col_id = item_id)",
    f"""SELECT row_id, (row_number() OVER best_first)::INT AS rank, item_id, score FROM candidates
        WINDOW best_first AS (PARTITION BY row_id ORDER BY score DESC, item_id) QUALIFY rank <= {ITEMS_PER_USER}""",
)


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new items to each user based on co-occurrence with the user's existing items."""
    recommendations_df = recommend(
        ShopDataset(spark, data_dir).interest_cells(),
        NEIGHBOURS_PER_ITEM,
        ITEMS_PER_USER,
    )
    return recommendations_df.withColumnRenamed("col_id", "item_id")
