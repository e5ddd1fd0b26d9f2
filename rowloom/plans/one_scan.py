"""Compute a job's results and quarantine records in a single scan, for jobs dominated by the cost of reading the matrix.

Instead of being filtered out, each invalid record is serialized into a label column and its vector is replaced with
zeros. It passes through operators that preserve labels, and is split from the results at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    from_json,
    inline_outer,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.scratch import materialize
from rowloom.functions.rules import ValidationRule, all_rules_pass
from rowloom.matrix import Layout, RowMatrix
from rowloom.operators.means import compute_group_means
from rowloom.operators.validation import ValidationResult, common_width, likely_width
from rowloom.plans.inputs import require_rows, validate_input
from rowloom.sources.output import StagedOutput
from rowloom.sources.shapes import read_stored_width

# Label column that holds an invalid record as JSON. Null for valid records.
REJECTED = "_rejected"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class ScannedMeans(NamedTuple):
    """Result of `scan_means`. `means` has one row in the input layout with the record count `n`, or none if empty."""

    means: RowMatrix
    screening: ValidationResult
    rejected: DataFrame


def with_rejected_placeholders(
    validation: ValidationResult, path: str, *labels: str
) -> RowMatrix:
    """Return all records as rows with `labels` and `REJECTED`, using zero vectors for invalid records."""
    matrix = require_rows(validation.matrix, path)
    rejected_json = when(
        ~all_rules_pass(validation.rules).eqNullSafe(True),
        to_json(struct("*"), _JSON_OPTIONS),
    )
    if matrix.is_sparse:
        zeros = {"size": lit(matrix.width), "entries": array()}
    else:
        zeros = {"vec": array_repeat(lit(0.0), matrix.width)}
    vector_cols = {
        name: when(col(REJECTED).isNull(), col(name)).otherwise(zero)
        for name, zero in zeros.items()
    }
    return matrix.with_rows(
        validation.records.withColumn(REJECTED, rejected_json).withColumns(vector_cols)
    ).keep(*labels, REJECTED)


def write_and_quarantine(
    output: StagedOutput,
    rows: DataFrame,
    validation: ValidationResult,
    path: str,
    carrier: str = REJECTED,
) -> None:
    """Write the valid `rows` as Parquet to `path`, a location within `output`, and quarantine the invalid records.

    Both are written together, so they share a schema. If the results have a string column, pass it as `carrier` to
    hold the serialized invalid records. Otherwise the result files retain an all-null `REJECTED` column.
    """
    spark = output.spark
    partitioned_dir = output.work_folder("screened")
    flagged_df = rows.withColumns(
        {"faulty": col(REJECTED).isNotNull(), carrier: coalesce(REJECTED, carrier)}
    )
    flagged_df = flagged_df if carrier == REJECTED else flagged_df.drop(REJECTED)
    with _use_concurrent_writers(spark):
        flagged_df.write.partitionBy("faulty").parquet(partitioned_dir.uri)

    valid_dir = partitioned_dir / "faulty=false"
    rejected_dir = partitioned_dir / "faulty=true"
    empty_df = flagged_df.drop("faulty").limit(0)
    serialized_df = (
        spark.read.schema(empty_df.schema).parquet(rejected_dir.uri)
        if rejected_dir.exists()
        else empty_df
    )
    output.quarantine(_unpack_rejected_records(serialized_df, carrier, validation))
    if valid_dir.exists():
        (valid_dir / "_SUCCESS").write_bytes(b"")
        valid_dir.move_to(HadoopPath(spark, path))
    else:
        empty_df.write.parquet(path)


def scan_means(
    spark: SparkSession,
    path: str,
    layout: Layout | None,
    width: int | None,
    *,
    finite: bool,
    also: Sequence[ValidationRule],
) -> ScannedMeans:
    """Return the column means and the invalid records, keeping each invalid record in its own aggregation group.

    An undeclared width is estimated. Rows of any other width are then rejected, so the same scan can verify
    that the estimate is the most common width. A second scan is needed only if the estimate was wrong.
    """
    validation = validate_input(
        spark, path, layout, width, finite=finite, also=also, find_width=likely_width
    )
    rejected_id = when(col(REJECTED).isNotNull(), monotonically_increasing_id()).alias(
        "_number"
    )
    group_means = compute_group_means(
        with_rejected_placeholders(validation, path).keep(REJECTED, rejected_id),
        [REJECTED, "_number"],
    )
    materialized_df = materialize(group_means.rows, "means")
    is_mean = col(REJECTED).isNull()
    means = group_means.with_rows(materialized_df.where(is_mean)).keep("n")
    rejected_df = _unpack_rejected_records(
        materialized_df.where(~is_mean), REJECTED, validation
    )
    if width is None and read_stored_width(spark, path) is None:
        weighted_df = means.rows.unionByName(
            rejected_df.withColumn("n", lit(1)), allowMissingColumns=True
        )
        if (most_common_width := common_width(weighted_df, "n")) != validation.width:
            return scan_means(
                spark, path, layout, most_common_width, finite=finite, also=also
            )
    return ScannedMeans(means, validation, rejected_df)


def _unpack_rejected_records(
    serialized_df: DataFrame, json_col: str, validation: ValidationResult
) -> DataFrame:
    # Explode a single-element array so that each record is parsed once instead of once per rule.
    records = serialized_df.select(
        inline_outer(
            array(from_json(json_col, validation.records.schema, _JSON_OPTIONS))
        )
    )
    return replace(validation, records=records).rejected


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that tasks need not sort their output by the partition column."""
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, max(int(previous_max_writers), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)
