"""Evaluate named class weight vectors against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    try_divide,
)

from rowloom.cluster.joins import lookup_join
from rowloom.matrix import RowMatrix
from rowloom.operators.scoring import get_top_name_arrays, dot_products


def join_labels(matrix: RowMatrix, labels: DataFrame) -> RowMatrix:
    """Join each record to its `label` from a table with one row per `row_id`. Unlabelled records are dropped."""
    non_null_labels = labels.select("row_id", "label").where(col("label").isNotNull())
    return matrix.with_rows(lookup_join(matrix.rows, non_null_labels, "row_id"))


def compute_confusion_matrix(labelled: RowMatrix, weights: RowMatrix) -> DataFrame:
    """Return the record count `n` per true `label` and `predicted` class, and its `share` of that label."""
    predictions = get_top_name_arrays(labelled.keep("label"), weights, 1)
    counts = predictions.groupBy(
        "label", col("best")[0]["name"].alias("predicted")
    ).agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("label"))
    )


def compute_class_auc(labelled: RowMatrix, weights: RowMatrix) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC of each class, where a record is positive if `label` equals `name`.

    `wins` counts concordant pairs (a positive scored above a negative), with ties counting as half. Counts are
    aggregated by class and score, then range-partitioned. Pairs within a range are counted in parallel, and
    pairs across ranges are derived from the range totals, so no task has to process an entire class.
    """
    is_positive = col("label") == col("name")
    score_counts = (
        dot_products(labelled.keep("label"), weights)
        .groupBy("name", "score")
        .agg(
            count_if(is_positive).alias("n_positive"),
            count_if(~is_positive).alias("n_negative"),
        )
        .withColumn("wins", col("n_positive") * 0.5 * col("n_negative"))
    )
    partitioned = score_counts.repartitionByRange("name", "score").withColumn(
        "range", spark_partition_id()
    )
    range_counts = _merge_auc_counts(partitioned, ["name", "range"], "score")
    # Include every class in the output, even if there are no records.
    range_counts = range_counts.unionByName(
        weights.rows.select("name"), allowMissingColumns=True
    ).fillna(0)
    num_pairs = col("n_positive").cast("double") * col("n_negative")
    return _merge_auc_counts(range_counts, ["name"], "range").select(
        "name", "n_positive", "n_negative", try_divide("wins", num_pairs).alias("auc")
    )


def _merge_auc_counts(counts: DataFrame, by: list[str], order_by: str) -> DataFrame:
    """Sum the counts per group, adding concordant pairs between each row's positives and all preceding negatives."""
    updated = counts.withColumn(
        "wins",
        col("wins") + _concordant_pairs_expr(Window.partitionBy(*by).orderBy(order_by)),
    )
    return updated.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
    )


def _concordant_pairs_expr(ascending_window: WindowSpec) -> Column:
    preceding_negatives = F.sum("n_negative").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return col("n_positive").cast("double") * coalesce(preceding_negatives, lit(0))
