"""Deduplicate records by key, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def get_latest_records(
    records: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record in each group, with the group's record count in `n_records`.

    Nulls sort first in `order_by`, and the remaining columns break ties. Existing `n_records` values are
    summed, so applying this to a union of its own results is equivalent to applying it once to all records.
    """
    sort_columns = [
        *order_by,
        *(
            name
            for name in records.columns
            if name not in (*by, *order_by, "n_records")
        ),
    ]
    record_count = F.sum("n_records") if "n_records" in records.columns else count("*")
    latest = records.groupBy(*by).agg(
        F.max(struct(*sort_columns)).alias("_winner"), record_count.alias("n_records")
    )
    return latest.select(*by, "_winner.*", "n_records")


def newest_rows(records: DataFrame, by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the latest version of each row by `written_at`. Nulls count as oldest; ties keep the greater vector."""
    return get_latest_records(records, by, ["written_at"])
