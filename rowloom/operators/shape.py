"""Shape validation, row id alignment checks and cheap cardinality estimates for raw matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rowloom.matrix import Layout
from rowloom.operators.validation import record_width

# A sketch keeps the 2^14 smallest hashes: exact up to that many values, about 0.8% standard error beyond.
_SKETCH_BITS = 14


def check_shape(
    df: DataFrame, num_rows: int | None = None, num_cols: int | None = None
) -> DataFrame:
    """Return a single-row report comparing unvalidated dense or sparse records with their declared shape.

    `num_rows` is an exclusive upper bound on the row ids. `ok` is true if both dimensions are declared,
    all ids are unique and in range, and every record has width `num_cols`.
    """
    layout = Layout.of(df)
    width = record_width(layout)
    values = col("entries.value" if layout is Layout.SPARSE else "vec")
    declared_rows = lit(num_rows).cast("bigint")
    declared_cols = lit(num_cols).cast("bigint")
    matches_shape = (
        (col("row_id") >= 0)
        & (col("row_id") < declared_rows)
        & (width == declared_cols)
    )
    stats_df = df.select(
        "row_id",
        width.alias("width"),
        array_size(F.filter(values, lambda value: value != 0)).alias("non_zeros"),
        matches_shape.alias("fits"),
    ).agg(
        count("*").alias("n_records"),
        count_distinct("row_id").alias("n_ids"),
        F.min("row_id").alias("min_id"),
        F.max("row_id").alias("max_id"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        coalesce(F.sum("non_zeros"), lit(0)).alias("non_zeros"),
        count_if("fits").alias("fitting"),
    )
    has_declared_shape = declared_rows.isNotNull() & declared_cols.isNotNull()
    is_valid = (
        has_declared_shape
        & (col("n_ids") == col("n_records"))
        & (col("fitting") == col("n_records"))
    )
    report_df = stats_df.select(
        declared_rows.alias("declared_rows"), declared_cols.alias("declared_cols"), "*"
    )
    return report_df.withColumn("ok", is_valid).drop("fitting")


def find_misaligned_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the row ids that do not occur exactly once on each side, with both counts and the `problem` type."""
    combined_df = left_df.select("row_id", lit(True).alias("on_left")).union(
        right_df.select("row_id", lit(False))
    )
    counts_df = combined_df.groupBy("row_id").agg(
        count_if("on_left").alias("n_left"), count_if(~col("on_left")).alias("n_right")
    )
    n_left = col("n_left")
    n_right = col("n_right")
    mismatch_type = (
        when(n_right == 0, "only_left")
        .when(n_left == 0, "only_right")
        .otherwise("repeated")
    )
    return counts_df.where((n_left != 1) | (n_right != 1)).withColumn(
        "problem", mismatch_type
    )


def estimate_shape(cells: DataFrame, load_col: str = "load_date") -> DataFrame:
    """Estimate the distinct row, column and cell counts of a cell log, per load and overall (`period` "all").

    The log is scanned once and only sketches are shuffled. Theta sketches depend only on the set of
    values, so duplicates and record order do not affect the estimates.
    """
    sketch_inputs = {
        "est_rows": col("row_id"),
        "est_cols": col("col_id"),
        "est_cells": xxhash64("row_id", "col_id"),
    }
    load_sketches_df = (
        cells.dropna(subset=["row_id", "col_id"])
        .groupBy(load_col)
        .agg(
            count("*").alias("n_records"),
            *(
                theta_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    periods_df = load_sketches_df.withColumn(
        "period", explode(array(col(load_col).cast("string"), lit("all")))
    )
    default_total_df = cells.sparkSession.sql("SELECT 'all' AS period, 0L AS n_records")
    return (
        periods_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_records").alias("n_records"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
