"""Exact multiplication of two large sparse matrices, without creating one Spark row per pair of entries.

`transpose(A) * B` is the sum of the outer products of the rows that A and B share. Output rows are hash
partitioned into *tiles* with a bounded workload. Each shared row is packed and shuffled to the tiles it
contributes to, where the terms are summed (Gustavson, 1978). A tile holds fully aggregated output rows, so it
can filter cells immediately and needs no further shuffle. Both input and output skew are handled:

* a very long shared row is split into segments, and the segment pairs are distributed across tasks;
* an output row with many terms is pre-aggregated map-side, so only its partial sums are shuffled.
  If it is too large for one tile, its columns are split across several tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
)

from rowloom.cluster.joins import find_skewed_keys, salt_bucket_count
from rowloom.cluster.scratch import materialize
from rowloom.cluster.sizes import collect_up_to
from rowloom.cluster.tasks import map_groups, map_arrow_partitions
from rowloom.cluster.threads import run_concurrently
from rowloom.functions.blocks import rebatch_by_size
from rowloom.functions.outer_products import (
    TILE_PAYLOAD_SCHEMA,
    Cells,
    Segments,
    TilePartitioner,
    hash_to_band,
    reduce_tile,
    build_tile_payloads,
)
from rowloom.functions.vectors import sum_duplicate_entries
from rowloom.limits import SEGMENT_ENTRIES, TILE_TERMS
from rowloom.matrix import CELLS_SCHEMA, RowMatrix
from rowloom.operators.adding import add_cells

# Filters or rescales final sums inside the reduce task. It may receive an output row in several chunks.
FinalizeFn = Callable[[Cells], Cells]

_SIDES = ("left", "right")
_MAX_HEAVY_ROWS = 2_000_000
_MAX_TASKS = 100_000
# Bytes of segments to combine map-side at a time. A larger buffer means fewer partial sums to shuffle.
_COMBINE_BUFFER_BYTES = 24 << 20
# Cap each map task at roughly this many tiles' worth of terms, so its shuffle output fits in memory without spilling.
_TILES_PER_MAP_TASK = 8


def keep_all(cells: Cells) -> Cells:
    return cells


def multiply_sparse_matrices(
    left: DataFrame,
    right: DataFrame,
    finalize: FinalizeFn = keep_all,
    upper_only: bool = False,
) -> DataFrame:
    """Return the non-zero cells of `transpose(left) * right`. Both inputs must have unique cells and are read twice.

    If the cells include their column's `norm`, each final sum is divided by the two corresponding norms.
    """
    return sum_outer_products(
        _pair_segments(left, right, _find_long_rows(left, right)), finalize, upper_only
    )


def multiply_cell_logs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like `multiply_sparse_matrices`, but allow duplicate cells in the inputs.

    If every row has few records, grouping by row already co-locates the duplicates, which saves one shuffle
    per input. Otherwise, duplicates are summed first.
    """
    if _find_long_rows(left, right) is None:
        return sum_outer_products(_pair_segments(left, right, None))
    aggregation_jobs = (
        partial(materialize, add_cells(cell_log), "factor")
        for cell_log in (left, right)
    )
    return multiply_sparse_matrices(
        *run_concurrently(left.sparkSession, *aggregation_jobs)
    )


def build_self_pairs(sparse_matrix: RowMatrix) -> DataFrame:
    """Pair each record with itself for `sum_outer_products`, splitting any very long records into segments."""
    records = sparse_matrix.rows.selectExpr("entries AS left")
    max_entries = 2 * SEGMENT_ENTRIES.of(sparse_matrix.spark)
    is_long = size("left") > max_entries
    if sparse_matrix.width <= max_entries or records.where(is_long).isEmpty():
        return records
    long_records = records.where(is_long).withColumn(
        "row_id", monotonically_increasing_id()
    )
    cells = materialize(
        long_records.select("row_id", inline(sum_duplicate_entries(col("left")))),
        "long-records",
    )
    pair_dfs = records.where(~is_long), _pair_segments(
        cells, cells, _find_long_rows(cells, cells)
    )
    short_pairs, segment_pairs = (
        df.select("left", col(df.columns[-1]).alias("right")) for df in pair_dfs
    )
    return short_pairs.union(segment_pairs)


def sum_outer_products(
    pairs: DataFrame,
    finalize: FinalizeFn = keep_all,
    upper_only: bool = False,
    multiply_zeros: bool = False,
) -> DataFrame:
    """Sum the outer products of the entry lists `left` and `right`. If `right` is missing, use `left` for both.

    Duplicate columns within a list are summed first. With `upper_only`, terms below the diagonal are never
    computed. Zero times NaN or infinity produces NaN only if `multiply_zeros` is set.
    """
    partitioner = plan_tiles(pairs)
    has_norms = "norm" in pairs.schema["left"].dataType.elementType.names

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            finalize(cells).to_batch()
            for cells in reduce_tile(
                pa.Table.from_batches(batches), has_norms, upper_only
            )
        )

    num_partitions = min(partitioner.light_tiles + partitioner.heavy_tiles, _MAX_TASKS)
    payloads = build_shuffle_payloads(
        _repartition_by_workload(pairs, partitioner),
        partitioner,
        upper_only,
        multiply_zeros,
    ).repartitionById(num_partitions, "tile")
    return map_groups(payloads, "tile", aggregate_tile, CELLS_SCHEMA)


def plan_tiles(pairs: DataFrame) -> TilePartitioner:
    """Build a partitioner from each output row's term count, listing the heavy rows that exceed one tile's budget.

    If there are too many heavy rows to broadcast, the threshold is raised until they fit.
    """
    spark = pairs.sparkSession
    threshold = terms_per_tile = TILE_TERMS.of(spark)
    pair_sizes = pairs.select("left.col_id", size(pairs.columns[-1]).alias("terms"))
    total_terms = F.sum("terms").alias("terms")
    terms_per_row = (
        pair_sizes.select(explode("col_id").alias("row_id"), "terms")
        .groupBy("row_id")
        .agg(total_terms)
    )
    term_counts = None
    while term_counts is None:
        heavy_id = when(col("terms") > threshold, col("row_id")).alias("row_id")
        term_counts, threshold = (
            collect_up_to(
                terms_per_row.groupBy(heavy_id).agg(total_terms), _MAX_HEAVY_ROWS
            ),
            4 * threshold,
        )
    heavy_ids, heavy_terms = (
        column.to_numpy()
        for column in term_counts.drop_null().sort_by("row_id").columns
    )
    light_terms = term_counts["terms"].to_numpy().sum() - heavy_terms.sum()
    light_tiles = max(
        spark.sparkContext.defaultParallelism, math.ceil(light_terms / terms_per_tile)
    )
    return TilePartitioner(
        light_tiles,
        math.ceil(heavy_terms.sum() / terms_per_tile),
        heavy_ids,
        heavy_terms,
        light_terms,
    )


def build_shuffle_payloads(
    pairs: DataFrame,
    partitioner: TilePartitioner,
    upper_only: bool = False,
    multiply_zeros: bool = False,
) -> DataFrame:
    """Build the per-tile payloads that `sum_outer_products` shuffles."""
    broadcast_partitioner = pairs.sparkSession.sparkContext.broadcast(partitioner)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_size(batches, _COMBINE_BUFFER_BYTES):
            sides = [
                Segments.from_lists(column.combine_chunks(), multiply_zeros)
                for column in table.columns
            ]
            yield from build_tile_payloads(
                sides[0], sides[-1], broadcast_partitioner.value, upper_only
            )

    return map_arrow_partitions(pairs, pack_partition, TILE_PAYLOAD_SCHEMA)


def _repartition_by_workload(
    pairs: DataFrame, partitioner: TilePartitioner
) -> DataFrame:
    """Repartition by term count if needed. Spark splits input by bytes, but shuffle output grows with the terms."""
    total_terms = partitioner.light_terms + partitioner.heavy_terms.sum()
    num_map_tasks = min(
        math.ceil(
            total_terms / (_TILES_PER_MAP_TASK * TILE_TERMS.of(pairs.sparkSession))
        ),
        _MAX_TASKS,
    )
    if num_map_tasks <= 2 or num_map_tasks <= 2 * pairs.rdd.getNumPartitions():
        return pairs
    return pairs.repartition(num_map_tasks)


def _union_entries_by_side(left: DataFrame, right: DataFrame | None) -> DataFrame:
    """Return one record per cell, with its entry in the `left` or `right` column depending on its source."""
    entry = struct("col_id", "value", *(["norm"] if "norm" in left.columns else []))
    left_entries = left.select("row_id", entry.alias("left"))
    if right is None:
        return left_entries
    return left_entries.unionByName(
        right.select("row_id", entry.alias("right")), allowMissingColumns=True
    )


def _find_long_rows(left: DataFrame, right: DataFrame) -> DataFrame | None:
    cells = _union_entries_by_side(left, None if left is right else right)
    is_left = col("left").isNotNull()
    is_right = col(cells.columns[-1]).isNotNull()
    return find_skewed_keys(
        cells,
        "row_id",
        SEGMENT_ENTRIES.of(left.sparkSession),
        n_left=is_left,
        n_right=is_right,
    )


def _pair_segments(
    left: DataFrame, right: DataFrame, long_rows: DataFrame | None
) -> DataFrame:
    """Materialize one record per shared row, or one per pair of left and right segments for a long row."""
    group_keys = ["row_id"]
    max_entries = SEGMENT_ENTRIES.of(left.sparkSession)
    if long_rows is None:
        cells = _union_entries_by_side(left, None if left is right else right)
    else:
        cells = _union_entries_by_side(left, right).join(long_rows, "row_id", "left")
        for side in _SIDES:
            cells = cells.withColumn(
                f"{side}_segment", explode(_segment_ids_expr(side, max_entries))
            )
            group_keys.append(f"{side}_segment")
    sides = [side for side in _SIDES if side in cells.columns]
    pairs = (
        cells.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(*(collect_list(side).alias(side) for side in sides))
    )
    return materialize(
        pairs.select(*sides).where((size(sides[0]) > 0) & (size(sides[-1]) > 0)),
        "segments",
    )


def _segment_ids_expr(side: str, max_entries: int) -> Column:
    """Hash each cell from `side` to one segment, and replicate cells from the other side to all segments."""
    num_segments = salt_bucket_count(col(f"n_{side}"), max_entries)
    assigned_segment = array(hash_to_band(col(f"{side}.col_id"), num_segments))
    return when(col(side).isNotNull(), assigned_segment).otherwise(
        sequence(lit(0), num_segments - 1)
    )
