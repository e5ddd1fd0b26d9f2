"""Multinomial naive Bayes, fitted from a single sum of rows per class."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_repeat, col, lit, log, zip_with

from rowloom.cluster.scratch import materialize
from rowloom.matrix import RowMatrix
from rowloom.operators.adding import sum_rows
from rowloom.operators.layout import (
    densify_aggregated_rows,
    merge_duplicate_entries,
    to_sparse,
)


def fit_naive_bayes(training_data: RowMatrix, smoothing: float = 1.0) -> RowMatrix:
    """Return one vector of feature log-probabilities per `label`, with the label as its `name`.

    The class log prior is stored in the `intercept` column, since it is added to a score like an intercept.
    Within a record, duplicate entries are summed first and negative values are then treated as 0.
    """
    records = (
        merge_duplicate_entries(training_data)
        if training_data.is_sparse
        else to_sparse(training_data)
    ).keep("label")
    counts = records.with_rows(
        records.rows.withColumn(
            "entries", F.filter("entries", lambda entry: entry["value"] > 0)
        )
    )
    class_totals = materialize(sum_rows(counts, ["label"]).rows, "class-totals")
    mass = aggregate(
        "entries.value",
        lit(float(smoothing * training_data.width)),
        lambda acc, value: acc + value,
    )
    # Pass the mass as a second array so it is computed once per class instead of once per column.
    masses = array_repeat("mass", training_data.width)
    log_probs = zip_with(
        "vec", masses, lambda count, class_mass: log((count + smoothing) / class_mass)
    )
    log_prior = log(col("n") / class_totals.agg(F.sum("n")).scalar())
    dense_totals = densify_aggregated_rows(
        training_data.with_rows(class_totals.withColumn("mass", mass))
    ).rows
    model = dense_totals.select(
        col("label").alias("name"), log_prior.alias("intercept"), log_probs.alias("vec")
    )
    return training_data.with_rows(model)
