"""Column sums and means. Means divide by the total record count, so absent entries and empty rows count as zeros."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from rowloom.functions.vectors import divide_vector
from rowloom.limits import require_fits_in_task_memory
from rowloom.matrix import RowMatrix
from rowloom.operators.adding import sum_rows
from rowloom.operators.layout import explode_elements, densify_aggregated_rows
from rowloom.operators.validation import as_matrix


def compute_group_means(matrix: RowMatrix, by: Sequence[str] = ()) -> RowMatrix:
    """Compute the mean vector and record count `n` of each group, in the layout of `matrix`."""
    return divide_by_count(sum_rows(matrix, by))


def divide_by_count(sums: RowMatrix) -> RowMatrix:
    """Convert sums to means by dividing each row by its record count `n`."""
    if not sums.is_sparse:
        return sums.with_rows(
            sums.rows.withColumn("vec", divide_vector(col("vec"), col("n")))
        )
    entries = transform(
        "entries", lambda entry: entry.withField("value", entry["value"] / col("n"))
    )
    return sums.with_rows(sums.rows.withColumn("entries", entries))


def column_means(matrix: RowMatrix) -> RowMatrix:
    """Return one dense row of column means with the record count `n`. An empty matrix returns no rows."""
    return densify_aggregated_rows(compute_group_means(matrix))


def compute_mean_vector(matrix: RowMatrix) -> np.ndarray:
    """Eagerly compute the column means as an array. An empty matrix returns zeros."""
    require_fits_in_task_memory(matrix.spark, matrix.width, "the mean vector")
    means = column_means(matrix).rows.collect()
    return np.array(means[0]["vec"]) if means else np.zeros(matrix.width)


def column_sums(matrix: RowMatrix, by: Sequence[str] = ()) -> DataFrame:
    """Return an `(n, sums)` summary per group. Summaries can be merged without rescanning the source rows."""
    return densify_aggregated_rows(sum_rows(matrix, by)).rows.withColumnRenamed(
        "vec", "sums"
    )


def merge_column_sums(summaries: DataFrame, width: int | None = None) -> DataFrame:
    """Merge summaries into one row `(n, sums, vec)`, where `vec` is the mean of all source rows."""
    merged = sum_rows(_summaries_to_matrix(summaries, width), count=col("n")).rows
    return merged.select(
        "n", col("vec").alias("sums"), divide_vector(col("vec"), col("n")).alias("vec")
    )


def compute_running_means(
    summaries: DataFrame, order_by: str, width: int | None = None
) -> DataFrame:
    """Compute each column's cumulative `n`, `total` and `mean` over the summaries, ordered by `order_by`.

    Each window partition holds one value per summary, regardless of the number of source rows.
    """
    window = Window.partitionBy("col_id").orderBy(order_by)
    totals = explode_elements(_summaries_to_matrix(summaries, width)).select(
        order_by,
        "col_id",
        F.sum("n").over(window).alias("n"),
        F.sum("value").over(window).alias("total"),
    )
    return totals.withColumn("mean", col("total") / col("n"))


def _summaries_to_matrix(summaries: DataFrame, width: int | None) -> RowMatrix:
    return as_matrix(summaries.drop("vec").withColumnRenamed("sums", "vec"), width)
