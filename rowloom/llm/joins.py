"""Skew-aware join of rows to group-level data, using precomputed group sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# A hot group has over 1 / MAX_HOT_GROUPS of all rows, so at most this many exist. This bounds the broadcast size.
MAX_HOT_GROUPS = 10_000


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    total_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, which has one row per `join_key` with that key's row count in `size_col`.

    Hot groups use a broadcast join, so only the remaining rows are shuffled. Both inputs are scanned twice.
    """
    hot_groups = broadcast(groups.where(col(size_col) > total_rows // MAX_HOT_GROUPS))
    merge_joined = df.join(hot_groups, join_key, "anti").join(
        groups.hint("merge"), join_key, how
    )
    return df.join(hot_groups, join_key).unionByName(merge_joined)
