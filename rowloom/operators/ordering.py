"""Rank and number rows without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from rowloom.cluster.scratch import materialize
from rowloom.functions.vectors import typed_literal

# `monotonically_increasing_id` stores the record number in the lower 33 bits and the partition id in the upper bits.
_RECORD_BITS = 33


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their one-based `rank`.

    Spark also applies the limit within each partition before the shuffle, which shrinks skewed groups.
    That optimization only applies up to a threshold, so larger limits perform the same step explicitly.
    """

    def rank_and_limit(rows: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn("rank", rank).where(col("rank") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), *by, "_task"
        ).drop("_task", "rank")
    return rank_and_limit(df, *by)


def with_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a contiguous zero-based row index, ordered by partition and then by position within the partition.

    Each task numbers its own rows, and the result is materialized so that a retry cannot change the
    numbering. Partition offsets are then computed from per-partition row counts.
    """
    numbered = materialize(
        df.withColumn(index_col, monotonically_increasing_id()), "positions"
    )
    partition_id = shiftright(index_col, _RECORD_BITS)
    partition_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets, cumulative_count = [], 0
    for index in range(max(partition_counts, default=0) + 1):
        offsets.append(cumulative_count - (index << _RECORD_BITS))
        cumulative_count += partition_counts.get(index, 0)
    offset = typed_literal(offsets, "array<bigint>")[partition_id.cast("int")]
    return numbered.withColumn(index_col, col(index_col) + offset)
