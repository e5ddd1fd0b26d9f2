"""Streaming jobs whose state is a set of per-column statistics, with a size independent of the row count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, transform, try_divide

from rowloom.functions.blocks import to_dense_block, to_vector_column
from rowloom.functions.moments import Moments, merge_moments
from rowloom.functions.rules import not_null_rule
from rowloom.matrix import Layout
from rowloom.operators.adding import column_totals, totals_to_sparse_rows
from rowloom.operators.covariance import compute_moments
from rowloom.operators.layout import explode_elements, densify_aggregated_rows, to_dense
from rowloom.operators.means import divide_by_count
from rowloom.sources.tables import KeyedTable, SnapshotTable
from rowloom.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun, is_new_batch

MEAN_SCHEMA = "n bigint, vec array<double>"
_COVARIANCE_SCHEMA = "row_id bigint, n bigint, mean double, covariance array<double>, pivot double, offset double, scatter array<double>"


def stream_column_means(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Maintain the running record count `n` and mean `vec` of all rows. The sums are held in Spark's state store."""
    run = StreamRun(spark, output_path, pace)
    totals_df = column_totals(run.read(input_path, layout, width, finite=False))
    table = SnapshotTable(spark, run.path(), MEAN_SCHEMA)

    def overwrite_means(all_totals_df: DataFrame, _: int) -> None:
        table.replace(
            densify_aggregated_rows(
                divide_by_count(totals_to_sparse_rows(all_totals_df, width))
            ).rows
        )

    return run.start_updating(table, totals_df, overwrite_means, "complete")


def stream_daily_means(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Maintain column means per `written_at` date. Late rows update their event date and are counted in `n_late`."""
    run = StreamRun(spark, output_path, pace)
    matrix = run.read(
        input_path, layout, width, finite=True, also=[not_null_rule("written_at")]
    )
    event_date = col("written_at").cast("date")
    values_df = explode_elements(
        to_dense(
            matrix.keep(
                event_date.alias("day"),
                (col("load_date") > event_date).alias("is_late"),
            )
        )
    )
    means_df = values_df.groupBy("day", "col_id").agg(
        count("*").alias("n"),
        count_if("is_late").alias("n_late"),
        avg("value").alias("mean"),
    )
    table = KeyedTable(spark, run.path(), means_df.schema, ["day", "col_id"])
    return run.start_updating(
        table, means_df, lambda batch_df, _: table.upsert(batch_df), "update"
    )


def stream_covariance(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Maintain the running count, means and covariance, with one output row per matrix column.

    Each batch's central moments are merged into the stored moments. Running sums of products would be
    simpler, but suffer catastrophic cancellation when a column's mean is much larger than its standard deviation.
    """
    run = StreamRun(spark, output_path, pace)
    matrix = run.read(input_path, layout, width, finite=True).keep()
    table = SnapshotTable(spark, run.path(), _COVARIANCE_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_moments = (
            compute_moments(matrix.with_rows(batch_df))
            if is_new_batch(table, batch_id)
            else None
        )
        if batch_moments is not None:
            merged = (
                merge_moments(_read_moments(table, width), batch_moments)
                if table.parts
                else batch_moments
            )
            table.replace(_moments_to_df(spark, merged), batch=batch_id)

    return run.start_updating(table, matrix.rows, merge_batch)


def _moments_to_df(spark: SparkSession, moments: Moments) -> DataFrame:
    state = {
        "pivot": moments.pivot,
        "offset": moments.offset,
        "scatter": to_vector_column(moments.scatter),
    }
    state_df = spark.createDataFrame(
        pa.table({"row_id": np.arange(len(moments.pivot)), **state})
    ).coalesce(1)
    n = lit(moments.n).cast("bigint")
    covariance = transform("scatter", lambda scatter: try_divide(scatter, n - 1))
    mean = col("pivot") + col("offset")
    return state_df.select(
        "row_id",
        n.alias("n"),
        mean.alias("mean"),
        covariance.alias("covariance"),
        *state,
    )


def _read_moments(table: SnapshotTable, width: int) -> Moments:
    state = table.read().toArrow().sort_by("row_id")
    scatter = to_dense_block(state["scatter"].combine_chunks(), width)
    return Moments(
        state["n"][0].as_py(),
        state["pivot"].to_numpy(),
        state["offset"].to_numpy(),
        scatter,
    )
