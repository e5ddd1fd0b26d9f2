"""Build the customer-by-part matrix from relational order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rowloom.cluster.joins import LookupJoiner
from rowloom.cluster.threads import run_concurrently
from rowloom.functions.rules import finite_rule
from rowloom.operators.adding import add_cells
from rowloom.operators.layout import assemble_rows
from rowloom.sources.output import staged_output
from rowloom.sources.shapes import stage_shape

_KEY_ROW_BYTES = 24


def purchase_matrix_job(
    spark: SparkSession,
    customer_path: str,
    orders_path: str,
    lineitem_path: str,
    part_path: str,
    output_path: str,
) -> None:
    """Write each customer's total quantity per part as a sparse row, along with `_shape` metadata.

    The dimensions come from the customer and part tables, so they include customers and parts with no purchases.
    Line items with an unknown order, customer or part, or without a finite quantity, are dropped.
    """
    customers = (
        spark.read.schema("c_custkey bigint").parquet(customer_path).toDF("row_id")
    )
    orders = (
        spark.read.schema("o_orderkey bigint, o_custkey bigint")
        .parquet(orders_path)
        .toDF("order_id", "row_id")
    )
    parts = (
        spark.read.schema("p_partkey bigint")
        .parquet(part_path)
        .toDF("col_id")
        .where(col("col_id") >= 0)
    )
    line_items = spark.read.schema(
        "l_orderkey bigint, l_partkey bigint, l_quantity double"
    ).parquet(lineitem_path)
    line_items = line_items.toDF("order_id", "col_id", "value").where(
        finite_rule("value").condition
    )
    with staged_output(spark, output_path) as output:
        stats_tasks = (
            partial(_get_size_and_key_bound, table)
            for table in (orders, customers, parts)
        )
        (order_bytes, _), (_, num_rows), (part_bytes, num_cols) = run_concurrently(
            spark, *stats_tasks
        )
        totals = add_cells(
            LookupJoiner(line_items, "order_id", order_bytes).join(orders)
        )
        cells = LookupJoiner(totals, "col_id", part_bytes, like=line_items).join(parts)
        stage_shape(output, num_rows, num_cols)
        # Drop unknown customers last, when there is one row per customer and the join key cannot be skewed.
        output.write(
            assemble_rows(cells, num_cols, customers).rows.join(
                customers, "row_id", "left_semi"
            )
        )


def _get_size_and_key_bound(table: DataFrame) -> tuple[int, int]:
    """Return a key table's estimated size in bytes and the exclusive upper bound (at least 0) of its first column."""
    [(row_count, max_key)] = table.agg(count("*"), F.max(table.columns[0])).collect()
    return row_count * _KEY_ROW_BYTES, 0 if max_key is None else max(0, max_key + 1)
