"""Streaming jobs with keyed state that grows with the data: one record per cell or per row id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    concat,
    expr,
    lit,
    transform,
)

from rowloom.cluster.joins import LookupJoiner
from rowloom.cluster.passes import tree_aggregate
from rowloom.cluster.scratch import materialize_with_count, delete_scratch_tables
from rowloom.functions.blocks import to_dense_block
from rowloom.functions.rules import ROW_KEY_RULES
from rowloom.functions.vectors import element_terms
from rowloom.matrix import CELLS_SCHEMA, Layout, RowMatrix
from rowloom.operators.adding import sum_rows
from rowloom.operators.exact_sums import UNITS_PER_ONE, compute_exact_column_sums
from rowloom.operators.layout import to_dense
from rowloom.operators.local import arrays_to_df, create_labelled_vectors
from rowloom.operators.versions import newest_rows
from rowloom.sources.tables import KeyedTable, MergeRule, SnapshotTable
from rowloom.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun, is_new_batch
from rowloom.streaming.summaries import MEAN_SCHEMA

CURRENT_ROWS = "rows"
_CURRENT_ROWS_SCHEMA = (
    "row_id bigint, written_at timestamp_ntz, vec array<double>, n_records bigint"
)
_ID_ROW_BYTES = 16


def stream_cell_upsert(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Add a stream of cell deltas to a stored matrix. Cells that sum to zero are deleted."""
    run = StreamRun(spark, output_path, pace)
    deltas_df = run.read(input_path, Layout.CELLS, None, finite=True).select(
        "row_id", "col_id", "value"
    )
    table = KeyedTable(spark, run.path(), CELLS_SCHEMA, ["row_id", "col_id"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.merge(batch_df, MergeRule.ADD, batch=batch_id)

    return run.start_updating(table, deltas_df, merge_batch)


def stream_current_means(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width: int,
    *,
    layout: Layout = Layout.DENSE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Maintain the distinct row id count `n` and the mean `vec` over the latest version of each row.

    The latest versions are stored in the `rows` output table. Each batch adds its new versions to a running total
    and subtracts the ones they supersede. The total is exact, so superseded rows leave no rounding error.
    """
    run = StreamRun(spark, output_path, pace)
    versions = to_dense(
        run.read(input_path, layout, width, finite=True, also=ROW_KEY_RULES).keep(
            "row_id", "written_at"
        )
    )
    state_table = KeyedTable(
        spark, run.path(CURRENT_ROWS), _CURRENT_ROWS_SCHEMA, ["row_id"]
    )
    result_table = SnapshotTable(spark, run.path(), MEAN_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(state_table, batch_id):
            _merge_versions(state_table, RowMatrix(batch_df, width), batch_id)
        if (n := state_table.notes["ids"]) and is_new_batch(result_table, batch_id):
            means = np.array(
                [
                    [
                        int(total, 16) / (n * UNITS_PER_ONE)
                        for total in state_table.notes["sums"]
                    ]
                ]
            )
            result_table.replace(
                create_labelled_vectors(spark, means, n=pa.array([n])).rows,
                batch=batch_id,
            )

    return run.start_updating(result_table, versions.rows, process_batch)


def stream_transpose_times(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    output_path: str,
    width_a: int,
    width_b: int,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamRun:
    """Maintain transpose(A) times B and the record pair count `n` from two dense matrix streams.

    For each id, the sum over all record pairs equals the outer product of the two per-side sums. A stream-stream
    join would buffer every record and emit every pair, so a streaming aggregation stores one count and one sum per
    id and side instead. The cost of a batch depends only on the ids it updates, regardless of key skew.
    """
    run = StreamRun(spark, output_path, pace)
    a = run.read(
        path_a, Layout.DENSE, width_a, finite=True, also=ROW_KEY_RULES, side="a"
    )
    b = run.read(
        path_b, Layout.DENSE, width_b, finite=True, also=ROW_KEY_RULES, side="b"
    )
    # Prepend a 1 to count the records on each side, so the first cell of the product is the pair count.
    augmented = (
        RowMatrix(
            side.rows.withColumn("vec", array_prepend("vec", 1.0)), side.width + 1
        )
        for side in (a, b)
    )
    incoming = _pad_and_union(*augmented)
    sums = array(*(F.sum(expr(term)) for term in element_terms("vec", incoming.width)))
    totals = incoming.with_rows(incoming.rows.groupBy("row_id").agg(sums.alias("vec")))
    changes = _pad_and_union(totals, incoming)
    table = SnapshotTable(
        spark, run.path(), "row_id bigint, col_id bigint, n bigint, value double"
    )
    height, width = 1 + width_a, 1 + width_b

    def compute_product_delta(batch: pa.RecordBatch) -> np.ndarray:
        block = to_dense_block(batch["vec"], 2 * (height + width))
        total_a, total_b, new_a, new_b = np.split(
            block, np.cumsum([height, width, height]), axis=1
        )
        return new_a.T @ total_b + (total_a - new_a).T @ new_b

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated, otherwise Spark does not commit its aggregation state.
        delta = tree_aggregate(
            sum_rows(changes.with_rows(batch_df), ["row_id"]).keep().rows,
            compute_product_delta,
            np.add,
            height * width,
        )
        if delta is not None and is_new_batch(table, batch_id):
            total = delta + table.notes.get("total", 0.0)
            product_df = arrays_to_df(
                spark,
                n=np.full((width_a, width_b), int(total[0, 0])),
                value=total[1:, 1:],
            )
            table.replace(
                product_df.where("n > 0").coalesce(1),
                batch=batch_id,
                total=total.tolist(),
            )

    return run.start_updating(table, changes.rows, process_batch, mode="update")


def _pad_and_union(left: RowMatrix, right: RowMatrix) -> RowMatrix:
    """Union both matrices, zero-padding each for the other's columns, so that summing by id acts as a join."""
    padded_dfs = [
        left.rows.select(
            "row_id", concat("vec", array_repeat(lit(0.0), right.width)).alias("vec")
        ),
        right.rows.select(
            "row_id", concat(array_repeat(lit(0.0), left.width), "vec").alias("vec")
        ),
    ]
    return RowMatrix(DataFrame.union(*padded_dfs), left.width + right.width)


def _merge_versions(
    state_table: KeyedTable, versions: RowMatrix, batch_id: int
) -> None:
    """Merge a batch into the state table, recording the new id count and exact sums in the same commit."""
    incoming_df, incoming_count = materialize_with_count(
        newest_rows(versions.rows), "arrived"
    )
    joiner = LookupJoiner(
        state_table.read(state_table.parts), "row_id", incoming_count * _ID_ROW_BYTES
    )
    matched_df, matched_count = materialize_with_count(
        newest_rows(joiner.join(incoming_df.select("row_id"), "semi")), "replaced"
    )
    retractions_df = matched_df.withColumn(
        "vec", transform("vec", lambda value: -value)
    )
    deltas = compute_exact_column_sums(
        versions.with_rows(
            newest_rows(matched_df.union(incoming_df)).union(retractions_df)
        )
    )
    previous_sums = (
        int(total, 16)
        for total in state_table.notes.get("sums", ["0"] * versions.width)
    )
    sums = [hex(total + delta) for total, delta in zip(previous_sums, deltas)]
    id_count = state_table.notes.get("ids", 0) + incoming_count - matched_count
    state_table.merge(
        incoming_df, MergeRule.NEWEST, batch=batch_id, ids=id_count, sums=sums
    )
    delete_scratch_tables(incoming_df, matched_df)
