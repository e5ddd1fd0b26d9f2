"""Running totals over a global sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from rowloom.cluster.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum column for each entry in `amounts`. Tied rows get the same total.

    Rows are range-partitioned and materialized with their partition id. Each partition is summed independently and
    offset by the total of the preceding partitions, from a table with one row per partition. `df` is read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(coalesce(F.sum(name).over(preceding), lit(0)).alias(name) for name in amounts)
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.join(
            broadcast(totals.select("_range", offsets.alias("_carried"))), "_range"
        )
        .withColumns(
            {
                name: col("_carried")[name] + F.sum(amount).over(window)
                for name, amount in amounts.items()
            }
        )
        .drop("_range", "_carried")
    )
