"""Score every row of a large matrix against named weight vectors, and rank the results.

Names must be unique and non-null. Ties are broken by name, in ascending UTF-8 byte order. A score
is the dot product, plus the `intercept` label if the weights have one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    concat,
    desc,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    substring_index,
)

from rowloom.cluster.scratch import materialize
from rowloom.functions.weights import top_k_ids_per_column, top_k_indices_per_row
from rowloom.matrix import RowMatrix
from rowloom.operators.ordering import get_top_n_per_group
from rowloom.operators.scorer import SCORE_FIELDS, Scorer


def dot_products(matrix: RowMatrix, weights: RowMatrix) -> DataFrame:
    """Return each record's labels with one `name` and `score` per weight vector, including zero scores.

    Dense rows follow IEEE arithmetic throughout. Sparse rows multiply only the columns in which both
    vectors are non-zero, so a NaN in a sparse row does not propagate when its weight is zero.
    """
    return Scorer(weights, matrix).all_scores(matrix)


def get_top_name_arrays(matrix: RowMatrix, weights: RowMatrix, k: int) -> DataFrame:
    """Return each record's labels with `best`, an array of its top `k` `(name, score)` pairs by descending score.

    With broadcast weights, the remaining scores are discarded within the task. Empty weights produce no rows.
    """
    scorer = Scorer(weights, matrix)
    labels = matrix.labels

    def select_top_names(
        batch: pa.RecordBatch, scores: np.ndarray, names: pa.Array
    ) -> pa.RecordBatch:
        top_indices = top_k_indices_per_row(scores, k)
        fields = [
            names.take(top_indices.ravel()),
            pa.array(np.take_along_axis(scores, top_indices, axis=1).ravel()),
        ]
        offsets = np.arange(len(top_indices) + 1, dtype=np.int32) * top_indices.shape[1]
        pairs = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["name", "score"])
        )
        return pa.record_batch(
            {**{label: batch[label] for label in labels}, "best": pairs}
        )

    if scorer.is_broadcast:
        return scorer.in_tasks(
            matrix, select_top_names, f"best array<struct<{SCORE_FIELDS}>>"
        )
    indexed_df = materialize(
        matrix.rows.withColumn("_record", monotonically_increasing_id()),
        "numbered-rows",
    )
    scores_df = scorer.all_scores(matrix.with_rows(indexed_df))
    ranked_df = get_top_n_per_group(
        scores_df, ["_record"], [desc("score"), asc("name")], k
    )
    sorted_pairs = sort_array(
        collect_list(struct("rank", struct("name", "score").alias("pair")))
    )
    return (
        ranked_df.groupBy("_record", *labels)
        .agg(sorted_pairs["pair"].alias("best"))
        .drop("_record")
    )


def rank_top_names(matrix: RowMatrix, weights: RowMatrix, k: int) -> DataFrame:
    """Explode the result of `get_top_name_arrays` into one row per record and 1-based `rank`."""
    ranked_df = get_top_name_arrays(matrix, weights, k).select(
        *matrix.labels, posexplode("best").alias("_index", "_pair")
    )
    return ranked_df.select(
        *matrix.labels, (col("_index") + 1).alias("rank"), "_pair.*"
    )


def classify(matrix: RowMatrix, weights: RowMatrix) -> DataFrame:
    """Return each record's top `name`, its `score`, and its `margin` over the second best (null if there is none)."""
    best = get("best", 0)
    second_best = get("best", 1)
    return get_top_name_arrays(matrix, weights, 2).select(
        *matrix.labels,
        best["name"].alias("name"),
        best["score"].alias("score"),
        (best["score"] - second_best["score"]).alias("margin"),
    )


def rank_top_rows(matrix: RowMatrix, weights: RowMatrix, k: int) -> DataFrame:
    """Return the top `k` row ids for each `name`, with their `rank`. Duplicate ids are ranked by their maximum score.

    An id in the global top `k` is also in the top `k` of the batch containing its highest-scoring record,
    so only each batch's top `k` are shuffled.
    """
    matrix = matrix.keep("row_id")
    scorer = Scorer(weights, matrix)

    def select_top_rows(
        batch: pa.RecordBatch, scores: np.ndarray, names: pa.Array
    ) -> pa.RecordBatch:
        top_ids, top_scores = top_k_ids_per_column(
            batch["row_id"].to_numpy(), scores, k
        )
        weight_names = names.take(np.indices(top_ids.shape)[1].ravel())
        return pa.record_batch(
            {
                "row_id": top_ids.ravel(),
                "name": weight_names,
                "score": top_scores.ravel(),
            }
        )

    if scorer.is_broadcast:
        candidates_df = scorer.in_tasks(matrix, select_top_rows, SCORE_FIELDS)
    else:
        candidates_df = scorer.all_scores(matrix)
    max_scores_df = candidates_df.groupBy("name", "row_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = get_top_n_per_group(
        max_scores_df, ["name"], [desc("score"), asc("row_id")], k
    )
    return ranked_df.select("name", "rank", "row_id", "score")


def keyed_scores(scores_df: DataFrame, *labels: str) -> DataFrame:
    """Return scores with a composite string `key` of the form "<row_id>_<name>", plus any additional `labels`."""
    return scores_df.select(
        concat(col("row_id").cast("string"), lit("_"), "name").alias("key"),
        "score",
        *labels,
    )


def split_keys(scores_df: DataFrame) -> DataFrame:
    """Add `row_id` and `name` columns parsed from the composite key. Names may contain underscores."""
    row_id = substring_index("key", "_", 1)
    return scores_df.withColumns(
        {"row_id": row_id.cast("bigint"), "name": substr("key", length(row_id) + 2)}
    )
