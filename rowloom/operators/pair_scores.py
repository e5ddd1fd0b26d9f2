"""Dot products for specified row pairs, for when both matrices have too many rows to score all pairs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_entries,
    size,
    transform,
    when,
)

from rowloom.cluster.joins import lookup_join
from rowloom.cluster.scratch import materialize
from rowloom.cluster.threads import run_concurrently
from rowloom.errors import ShapeError
from rowloom.functions.vectors import sparse_dot
from rowloom.matrix import RowMatrix
from rowloom.operators.adding import sum_rows
from rowloom.operators.layout import to_sparse


def compute_pair_scores(
    pairs: DataFrame,
    rows: RowMatrix,
    weights: RowMatrix,
    max_shuffle_entries: int = 1024,
) -> DataFrame:
    """Compute the dot product `score` of `rows` and `weights` for each distinct (`row_id`, `item_id`) pair.

    Records that share an id are summed, and a missing id is treated as the zero vector. Each pair is joined to its
    weights and then to its row. Weights with more than `max_shuffle_entries` entries, typical of popular items,
    would inflate that shuffle, so they are deferred to a separate join after the row vectors are attached.
    """
    if rows.width != weights.width:
        raise ShapeError(
            f"the weights are {weights.width} wide, but the matrix is {rows.width} wide"
        )
    row_vectors, item_vectors = run_concurrently(
        pairs.sparkSession,
        partial(_sum_rows_by_id, rows, "row_id", "_row"),
        partial(_sum_rows_by_id, weights, "item_id", "_item"),
    )
    is_large = size("_item") > max_shuffle_entries
    item_lookup = item_vectors.select(
        "item_id",
        is_large.alias("_waits"),
        when(~is_large, col("_item")).alias("_item"),
    )
    joined = lookup_join(
        pairs.select("row_id", "item_id").distinct(),
        item_lookup,
        "item_id",
        "left",
        like=pairs,
    )
    scored = lookup_join(joined, row_vectors, "row_id", "left", like=pairs).withColumn(
        "score", _dot_product_expr()
    )
    if not item_vectors.where(is_large).isEmpty():
        partially_scored = scored.withColumn(
            "_row", when(col("_waits"), col("_row"))
        ).drop("_item")
        scored = lookup_join(
            partially_scored,
            item_vectors.where(is_large),
            "item_id",
            "left",
            like=pairs,
        )
        scored = scored.withColumn("score", col("score") + _dot_product_expr())
    return scored.select("row_id", "item_id", "score")


def _sum_rows_by_id(matrix: RowMatrix, key: str, vector: str) -> DataFrame:
    sums = sum_rows(matrix, ["row_id"])
    sums = sums if sums.is_sparse else to_sparse(sums)
    return materialize(
        sums.rows.select(col("row_id").alias(key), col("entries").alias(vector)),
        "summed-rows",
    )


def _dot_product_expr() -> Column:
    """Return the dot product, or 0 if either vector is null. The array builds the map once per pair, not per entry."""
    product = transform(
        array(map_from_entries("_item")),
        lambda weights: sparse_dot(col("_row"), weights),
    )
    return coalesce(product[0], lit(0.0))
