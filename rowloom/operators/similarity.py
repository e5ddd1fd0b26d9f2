"""Column similarity and item-based recommendations, built on sparse matrix multiplication.

All operators expect distinct cells and scan them several times, so pass a stored or materialized table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
    signum,
    sqrt,
    when,
)

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.scratch import materialize, materialize_with_count
from rowloom.functions.hashing import uniform
from rowloom.functions.outer_products import Cells, ColumnNorms, top_k_per_row
from rowloom.limits import BROADCAST_BYTES, DOUBLE_BYTES
from rowloom.operators.ordering import get_top_n_per_group
from rowloom.operators.products import transpose_cell_records
from rowloom.operators.sparse_product import (
    FinalizeFn,
    keep_all,
    multiply_sparse_matrices,
)

# Cosines are rounded to this many decimals for ranking, so that summation order cannot affect tie-breaking.
COSINE_DECIMALS = 9


def find_similar_columns(cells: DataFrame, k: int) -> DataFrame:
    """Return the exact top `k` other columns by positive `cosine` similarity for each `col_id`, with their `rank`.

    Dot products are divided by the column norms only after summation, so terms that cancel give exactly zero and very
    small cosines are preserved. The norms are broadcast, or joined to the cells if they exceed the broadcast limit.
    """
    spark = cells.sparkSession
    cells = cells.where(col("col_id").isNotNull())
    norms_df, num_cols = materialize_with_count(
        _compute_column_stats(cells).drop("cells"), "column-norms"
    )
    if 2 * num_cols * DOUBLE_BYTES > BROADCAST_BYTES.of(spark):
        with_norms_df = lookup_join(cells, norms_df, "col_id")
        ranked_df = _get_top_product_cells(
            with_norms_df, with_norms_df, k, _zero_diagonal, COSINE_DECIMALS
        )
    else:
        broadcast_norms = spark.sparkContext.broadcast(
            ColumnNorms(*(column.to_numpy() for column in norms_df.toArrow().columns))
        )

        def compute_cosines(found: Cells) -> Cells:
            norm_products = (
                broadcast_norms.value[found.row_id]
                * broadcast_norms.value[found.col_id]
            )
            return _zero_diagonal(found._replace(value=found.value / norm_products))

        ranked_df = _get_top_product_cells(
            cells, cells, k, compute_cosines, COSINE_DECIMALS
        )
    return ranked_df.selectExpr(
        "row_id AS col_id", "rank", "col_id AS other_id", "value AS cosine"
    )


def find_similar_columns_approx(
    cells: DataFrame, threshold: float, min_magnitude: float = 0.125, seed: int = 0
) -> DataFrame:
    """Return pairs `col_id < other_id` with `cosine` at least `threshold`. Cosines are exact, but pairs may be missed.

    Candidates come from multiplying the output of `sample_cells`, and are then verified. A pair's estimate has a standard
    deviation of at most about `min_magnitude * sqrt(cosine)`, so only pairs that close to the threshold risk being missed.
    """

    def filter_candidate_pairs(found: Cells) -> Cells:
        return found.take((found.row_id < found.col_id) & (found.value >= threshold))

    column_stats_df = materialize(
        _compute_column_stats(cells).where(col("norm") > 0), "column-sizes"
    )
    normalized_df = lookup_join(cells, column_stats_df, "col_id").selectExpr(
        "row_id", "col_id", "value / norm AS value"
    )
    sampled_df = sample_cells(normalized_df, min_magnitude, seed)
    candidates_df = materialize(
        multiply_sparse_matrices(
            sampled_df, sampled_df, filter_candidate_pairs, upper_only=True
        ),
        "candidates",
    )
    return _compute_exact_cosines(normalized_df, candidates_df, column_stats_df).where(
        col("cosine") >= threshold
    )


def sample_cells(
    normalized_df: DataFrame, min_magnitude: float, seed: int = 0
) -> DataFrame:
    """Apply importance sampling to unit-norm columns, following Zadeh and Carlsson (2013).

    A cell below `min_magnitude` is scaled up to it or dropped, with a probability that preserves its expected value.
    A column of n cells retains at most about `sqrt(n) / min_magnitude` of them.
    """
    magnitude = F.abs("value")
    sampled_df = normalized_df.where(
        uniform(seed, "row_id", "col_id") * min_magnitude < magnitude
    )
    return sampled_df.withColumn(
        "value", signum("value") * greatest(magnitude, lit(min_magnitude))
    )


def recommend(cells: DataFrame, num_neighbours: int, k: int) -> DataFrame:
    """Return the top `k` columns that each `row_id` has not interacted with, with `rank` and `score`.

    A positive cell counts as an interaction. Each one contributes its value, weighted by co-occurrence
    count, to the `num_neighbours` columns that co-occur most often with its column.
    """
    interactions_df = cells.where(col("value") > 0)
    binarized_df = interactions_df.withColumn("value", lit(1.0))
    neighbours_df = _get_top_product_cells(
        binarized_df, binarized_df, num_neighbours + 1, _set_diagonal_to_inf
    )
    # A diagonal weight of negative infinity excludes a row's existing interactions without an anti-join.
    weight = (
        when(col("row_id") == col("col_id"), -np.inf)
        .otherwise(col("value"))
        .alias("value")
    )
    ranked_df = _get_top_product_cells(
        transpose_cell_records(interactions_df),
        materialize(neighbours_df.select("row_id", "col_id", weight), "neighbours"),
        k,
    )
    return ranked_df.select("row_id", "rank", "col_id", col("value").alias("score"))


def _compute_column_stats(cells: DataFrame) -> DataFrame:
    norm = sqrt(F.sum(col("value") * col("value")))
    return cells.groupBy("col_id").agg(norm.alias("norm"), count("*").alias("cells"))


def _compute_exact_cosines(
    normalized_df: DataFrame, pairs_df: DataFrame, column_stats_df: DataFrame
) -> DataFrame:
    """Compute each pair's exact cosine by joining the cells of its sparser column to those of its denser column."""
    with_counts_df = pairs_df
    for join_key in ("row_id", "col_id"):
        with_counts_df = lookup_join(
            with_counts_df,
            column_stats_df.selectExpr(
                f"col_id AS {join_key}", f"cells AS {join_key}_cells"
            ),
            join_key,
            like=pairs_df,
        )
    ids_by_size = expr(
        "if(row_id_cells <= col_id_cells, array(row_id, col_id), array(col_id, row_id))"
    )
    probe_df = lookup_join(
        normalized_df,
        with_counts_df.select(
            ids_by_size[0].alias("col_id"), ids_by_size[1].alias("other_id")
        ),
        "col_id",
    )
    terms_df = probe_df.join(
        normalized_df.toDF("row_id", "other_id", "other_value").hint("merge"),
        ["row_id", "other_id"],
    )
    pair_keys = least("col_id", "other_id").alias("col_id"), greatest(
        "col_id", "other_id"
    ).alias("other_id")
    return terms_df.groupBy(*pair_keys).agg(
        least(F.sum(col("value") * col("other_value")), lit(1.0)).alias("cosine")
    )


def _zero_diagonal(found: Cells) -> Cells:
    return found._replace(
        value=np.where(found.row_id == found.col_id, 0.0, found.value)
    )


def _set_diagonal_to_inf(found: Cells) -> Cells:
    return found._replace(
        value=np.where(found.row_id == found.col_id, np.inf, found.value)
    )


def _get_top_product_cells(
    left_df: DataFrame,
    right_df: DataFrame,
    k: int,
    transform: FinalizeFn = keep_all,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top `k` positive cells in each row of a product, ranked. Each task prunes its cells before the shuffle."""

    def select_local_top_k(found: Cells) -> Cells:
        found = transform(found)
        scores = (
            found.value if decimals is None else np.rint(found.value * 10.0**decimals)
        )
        top_cells = top_k_per_row(found, np.where(found.value > 0, scores, -np.inf), k)
        return top_cells.take(top_cells.value > 0)

    score = col("value") if decimals is None else rint(col("value") * 10.0**decimals)
    return get_top_n_per_group(
        multiply_sparse_matrices(left_df, right_df, select_local_top_k),
        ["row_id"],
        [score.desc(), asc("col_id")],
        k,
    )
