"""Profile matrix columns: summary statistics, quantiles and drift between loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rowloom.cluster.scratch import materialize
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import explode_elements, merge_duplicate_entries, to_dense


def profile_columns(matrix: RowMatrix) -> DataFrame:
    """Compute each column's `non_zeros`, `mean`, sample `variance`, `min_value`, `max_value` and Euclidean `norm`.

    Statistics cover one value per record, including implicit zeros. A sparse matrix is never densified:
    its stored values are aggregated first, and the zeros are then merged in as a second group.
    """
    if matrix.is_sparse:
        stats_df = _summarize_sparse_columns(matrix)
    else:
        stats_df = (
            explode_elements(matrix.keep())
            .groupBy("col_id")
            .agg(*_value_summary_exprs())
            .withColumn("records", col("n"))
        )
    n = col("n")
    record_count = col("records")
    stored_mean = col("mean")
    implicit_zero = when(n < record_count, 0.0)
    sum_sq_dev = col("scatter") + stored_mean * stored_mean * (n / record_count) * (
        record_count - n
    )
    return stats_df.select(
        "col_id",
        "non_zeros",
        (col("total") / record_count).alias("mean"),
        try_divide(sum_sq_dev, record_count - 1).alias("variance"),
        least("low", implicit_zero).alias("min_value"),
        greatest("high", implicit_zero).alias("max_value"),
        sqrt("squares").alias("norm"),
    )


def compute_column_quantiles(
    matrix: RowMatrix, probabilities: Sequence[float], relative_error: float = 0.001
) -> DataFrame:
    """Compute each column's record count `n` and approximate `quantiles`, one observed value per probability.

    Each task maintains one mergeable sketch per column, which avoids a sort. The rank error of a quantile
    is at most `relative_error` times `n`.
    """
    quantiles = percentile_approx(
        "value", list(probabilities), int(1 / relative_error)
    ).alias("quantiles")
    return (
        explode_elements(to_dense(matrix.keep()))
        .groupBy("col_id")
        .agg(count("*").alias("n"), quantiles)
    )


def compute_load_drift(matrix: RowMatrix, load_col: str = "load_date") -> DataFrame:
    """Compare each load's column means with the `earlier_mean` of all prior loads.

    `shift` is the difference measured in sample standard deviations of the prior records, or null if their
    variance is zero. The rows are scanned once; window functions run on one summary per load and column.
    """
    load_stats_df = (
        explode_elements(to_dense(matrix.keep(load_col)))
        .groupBy(load_col, "col_id")
        .agg(*_value_summary_exprs())
    )
    load_window = Window.partitionBy("col_id").orderBy(load_col)
    prior_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    # Center on the first load's mean to avoid losing precision when the mean is large and the variance is small.
    load_stats_df = load_stats_df.withColumn(
        "step", col("mean") - first("mean").over(load_window)
    )
    n, offset = col("n"), col("step")
    prior_count = F.sum(n).over(prior_window)
    offset_sum = F.sum(n * offset).over(prior_window)
    sum_sq_dev = (
        F.sum(col("scatter") + n * offset * offset).over(prior_window)
        - offset_sum * offset_sum / prior_count
    )
    has_variance = F.min("low").over(prior_window) < F.max("high").over(prior_window)
    return load_stats_df.select(
        load_col,
        "col_id",
        "n",
        "mean",
        (F.sum("total").over(prior_window) / prior_count).alias("earlier_mean"),
        when(
            has_variance,
            try_divide(
                offset - offset_sum / prior_count, sqrt(sum_sq_dev / (prior_count - 1))
            ),
        ).alias("shift"),
    )


def _value_summary_exprs() -> list[Column]:
    value = col("value")
    return [
        count(value).alias("n"),
        count_if(value != 0).alias("non_zeros"),
        F.sum(value).alias("total"),
        avg(value).alias("mean"),
        (var_pop(value) * count(value)).alias("scatter"),
        F.sum(value * value).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def _summarize_sparse_columns(matrix: RowMatrix) -> DataFrame:
    """Return statistics for every column, including empty ones, with the matrix's total count of `records`."""
    entries_df = (
        merge_duplicate_entries(matrix.keep())
        .rows.select(posexplode_outer("entries"))
        .select("pos", "col.*")
    )
    is_first_entry = coalesce("pos", lit(0)) == 0
    stats_df = entries_df.groupBy("col_id").agg(
        *_value_summary_exprs(), count_if(is_first_entry).alias("opened")
    )
    stats_df = materialize(stats_df, "column-summaries")
    all_columns_df = (
        matrix.spark.range(matrix.width)
        .toDF("col_id")
        .join(stats_df, "col_id", "left")
        .fillna(0)
    )
    return all_columns_df.withColumn(
        "records", stats_df.agg(F.sum("opened")).scalar()
    ).where(col("records") > 0)
