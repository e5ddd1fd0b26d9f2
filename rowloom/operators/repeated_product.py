"""Multiply one large sparse matrix by many dense matrices without shuffling a vector per cell.

Rows are hash-partitioned into a few *bands*, and columns into small *groups*. In each pass, a band receives the
vector of every column it references once, one group at a time. A solver's per-row results stay local to the band's
task, which emits one partial sum per column. Spark MLlib's alternating least squares uses similar blocking.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count

from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.cluster.tasks import map_groups, map_arrow_partitions
from rowloom.functions.bands import RowBand, add_products, pack_blocks
from rowloom.functions.blocks import (
    to_dense_block,
    factorize,
    run_starts,
    rebatch_by_size,
    to_vector_column,
)
from rowloom.functions.outer_products import Cells, hash_to_band
from rowloom.functions.packing import pack, unpack
from rowloom.limits import BAND_BYTES, DOUBLE_BYTES, SEGMENT_ENTRIES
from rowloom.matrix import RowMatrix

# (group id, vectors) pairs, where the vectors cover the columns that a band references in that group.
VectorGroups = Iterable[tuple[int, np.ndarray]]

_BANDS_SCHEMA = "band int, group int, ids binary, blocks array<binary>"
_VECTORS_SCHEMA = "row_id bigint, vec array<double>"
# Sentinel group id for band-level records.
_WHOLE_BAND = -1
_PACKED_CELL_BYTES = 6
_COLUMNS_PER_GROUP = 1 << 14
_BAND_CELLS_PER_GROUP = 1 << 18
# Per-task batch sizes for partitioning raw cells and for unpacking packed cells.
_DISTRIBUTE_BATCH_BYTES = 12 << 20
_UNPACKED_BYTES = 2 << 20
# Each band adds a copy of the column vectors to the shuffle, which costs more than the band's computation.
_CORES_PER_BAND = 3


class RepeatedProduct:
    """A sparse matrix of distinct cells, partitioned for repeated multiplication in an iterative solver.

    Each dense operand has at most `width` columns and one row per column id in `cells`.
    """

    def __init__(self, cells: DataFrame, width: int):
        spark = cells.sparkSession
        cells = cells.selectExpr(
            "bigint(row_id) AS row_id",
            "bigint(col_id) AS col_id",
            "double(value) AS value",
        )
        cells = cells.where(
            "row_id IS NOT NULL AND col_id IS NOT NULL AND value IS NOT NULL"
        )
        num_cells, num_rows, num_cols = cells.agg(
            count("*"), *map(approx_count_distinct, ("row_id", "col_id"))
        ).first()
        estimated_bytes = (
            num_rows * (width + 1) * DOUBLE_BYTES + num_cells * _PACKED_CELL_BYTES
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism / _CORES_PER_BAND,
            num_cells / SEGMENT_ENTRIES.of(spark),
        )
        bands = math.ceil(
            max(1, parallelism, min(num_rows, estimated_bytes / BAND_BYTES.of(spark)))
        )
        groups = math.ceil(
            max(
                1,
                parallelism,
                num_cols / _COLUMNS_PER_GROUP,
                num_cells / bands / _BAND_CELLS_PER_GROUP,
            )
        )
        partitioned_df = map_arrow_partitions(
            cells, partial(_distribute_to_bands, bands), "band int, cells binary"
        ).repartitionById(bands, "band")
        self._table = materialize(
            map_groups(
                partitioned_df,
                "band",
                partial(_index_band_cells, groups),
                _BANDS_SCHEMA,
            ),
            "bands",
        )
        self._bands, self._groups = bands, groups

    def times(self, dense: RowMatrix) -> RowMatrix:
        return self.to_rows(
            dense, partial(RowBand.times, width=dense.width), dense.width
        )

    def gram_times(self, dense: RowMatrix) -> RowMatrix:
        """Compute `transpose(cells) * cells * dense` without shuffling the intermediate product `cells * dense`.

        A few extra rows with a null `row_id` have the same singular values and right singular vectors as `cells * dense`.
        """
        width = dense.width

        def compute_gram_product(band: RowBand, groups: VectorGroups) -> VectorGroups:
            intermediate = band.times(groups, width)
            r_factors = [
                np.linalg.qr(intermediate[:, row_slice].T, mode="r")
                for row_slice in band.stretches
            ]
            yield _WHOLE_BAND, np.linalg.qr(np.vstack(r_factors), mode="r").T
            yield from band.column_totals(intermediate, add_products, width)

        return self.to_columns(dense, compute_gram_product, width)

    def to_rows(
        self,
        dense: RowMatrix,
        kernel: Callable[[RowBand, VectorGroups], np.ndarray],
        width: int,
    ) -> RowMatrix:
        """Run one pass in which `kernel` returns `width` values for each row of a band."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for band, groups in _read_band_partition(batches):
                vectors = kernel(band, groups)
                yield from (
                    _vectors_to_batch(band.row_ids[row_slice], vectors[:, row_slice])
                    for row_slice in band.stretches
                )

        return RowMatrix(
            map_arrow_partitions(
                self._delivered(dense), process_partition, _VECTORS_SCHEMA
            ),
            width,
        )

    def to_columns(
        self,
        dense: RowMatrix,
        kernel: Callable[[RowBand, VectorGroups], VectorGroups],
        width: int,
    ) -> RowMatrix:
        """Run one pass in which `kernel` returns `width` values for each column of a band, then sum across bands."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for band, groups in _read_band_partition(batches):
                for group, totals in kernel(band, groups):
                    ids = b"" if group == _WHOLE_BAND else pack(band.col_ids[group])
                    yield _record_to_batch(
                        group=np.int32(group), ids=ids, vectors=totals.tobytes()
                    )

        partial_sums_df = map_arrow_partitions(
            self._delivered(dense),
            process_partition,
            "group int, ids binary, vectors binary",
        )
        return RowMatrix(
            map_groups(
                partial_sums_df,
                "group",
                partial(_merge_partial_sums, width),
                _VECTORS_SCHEMA,
            ),
            width,
        )

    def close(self) -> None:
        delete_scratch_tables(self._table)

    def _delivered(self, dense: RowMatrix) -> DataFrame:
        """Build one partition per band, containing its row ids, cells and column vectors in that order."""
        group = hash_to_band(col("row_id").cast("bigint"), self._groups).alias("group")
        vectors_df = dense.rows.select(group, "row_id", "vec")
        routing_df = self._table.drop("blocks")
        combined_df = vectors_df.unionByName(
            routing_df, allowMissingColumns=True
        ).where(col("group") != _WHOLE_BAND)
        routed_df = map_groups(
            combined_df,
            "group",
            partial(_route_vectors_to_bands, dense.width),
            "band int, group int, vectors binary",
        )
        partitioned_df = self._table.unionByName(
            routed_df, allowMissingColumns=True
        ).repartitionById(self._bands, "band")
        return partitioned_df.sortWithinPartitions(
            "band", col("vectors").isNotNull(), "group"
        )


def _distribute_to_bands(
    bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_size(batches, _DISTRIBUTE_BATCH_BYTES):
        cells = Cells(*(column.to_numpy() for column in table.columns))
        yield from (
            _record_to_batch(band=np.int32(band), cells=payload)
            for band, payload in _hash_partition_cells(cells, cells.row_id, bands)
        )


def _hash_partition_cells(
    cells: Cells, keys: np.ndarray, num_partitions: int
) -> Iterator[tuple[int, bytes]]:
    """Hash-partition cells by `keys`, yielding each non-empty partition's id and packed cells, sorted by row."""
    partition_ids = hash_to_band(keys, num_partitions)
    order = np.lexsort((cells.row_id, partition_ids))
    for indices in np.split(order, run_starts(partition_ids[order])[1:]):
        yield int(partition_ids[indices[0]]), pack(*cells.take(indices))


def _index_band_cells(
    groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ids in one band's cells with local indices to avoid lookups on every pass."""
    payloads_by_group = defaultdict(list)
    row_ids = np.empty(0, np.int64)
    for table in rebatch_by_size(batches, _UNPACKED_BYTES):
        band = np.int32(table["band"][0].as_py())
        cells = Cells(
            *map(np.concatenate, zip(*map(unpack, table["cells"].to_pylist())))
        )
        row_ids = np.sort(np.concatenate([row_ids, cells.row_id]), kind="stable")
        row_ids = row_ids[run_starts(row_ids)]
        for group, payload in _hash_partition_cells(cells, cells.col_id, groups):
            payloads_by_group[group].append(payload)
    yield _record_to_batch(
        band=band,
        group=np.int32(_WHOLE_BAND),
        ids=pack(row_ids, np.array(sorted(payloads_by_group))),
        blocks=[b""],
    )
    for group, payloads in payloads_by_group.items():
        rows, cols, values = map(np.concatenate, zip(*map(unpack, payloads)))
        order, (col_ids, col_indices) = np.argsort(rows, kind="stable"), factorize(cols)
        blocks = pack_blocks(
            row_ids.searchsorted(rows[order]),
            col_indices[order],
            values[order],
            len(row_ids),
        )
        yield _record_to_batch(
            band=band, group=np.int32(group), ids=pack(col_ids), blocks=blocks
        )


def _route_vectors_to_bands(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the vectors that each band references in one group. Missing vectors are filled with zeros."""
    table = pa.Table.from_batches(batches)
    vector_table = table.select(["row_id", "vec"]).drop_null()
    routing_table = table.select(["band", "group", "ids"]).drop_null()
    id_index = pd.Index(vector_table["row_id"].to_numpy())
    vectors = np.vstack(
        [to_dense_block(vector_table["vec"].combine_chunks(), width), np.zeros(width)]
    )
    for record in _iter_records(routing_table.to_batches()):
        band_vectors = vectors[id_index.get_indexer(unpack(record["ids"])[0])]
        yield _record_to_batch(
            band=np.int32(record["band"]),
            group=np.int32(record["group"]),
            vectors=band_vectors.T.tobytes(),
        )


def _read_band_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[RowBand, VectorGroups]]:
    """Yield the band in a partition built by `_delivered`, if any, with a lazy iterator over its vectors."""
    records = _iter_records(batches)

    def iter_vector_groups(band: RowBand) -> VectorGroups:
        for record in islice(records, len(band.col_ids)):
            yield record["group"], np.frombuffer(record["vectors"]).reshape(
                -1, len(band.col_ids[record["group"]])
            )

    for header in records:
        row_ids, groups = unpack(header["ids"])
        band = RowBand(row_ids, {}, {})
        for record in islice(records, len(groups)):
            band.col_ids[record["group"]], band.blocks[record["group"]] = (
                unpack(record["ids"])[0],
                record["blocks"],
            )
        yield band, iter_vector_groups(band)


def _merge_partial_sums(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the per-band partial sums for one group. Band-level records pass through with null ids."""
    partial_sums = []
    for record in _iter_records(batches):
        vectors = np.frombuffer(record["vectors"])
        if record["group"] != _WHOLE_BAND:
            [ids] = unpack(record["ids"])
            partial_sums.append((ids, vectors.reshape(width, len(ids))))
        elif width:
            yield _vectors_to_batch(
                pa.nulls(len(vectors) // width, pa.int64()), vectors.reshape(width, -1)
            )
    if partial_sums:
        col_ids = factorize(np.concatenate([ids for ids, _ in partial_sums]))[0]
        totals = np.zeros((len(col_ids), width))
        for ids, vectors in partial_sums:
            totals[col_ids.searchsorted(ids)] += vectors.T
        yield _vectors_to_batch(col_ids, totals.T)


def _vectors_to_batch(
    ids: np.ndarray | pa.Array, vectors: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"row_id": ids, "vec": to_vector_column(vectors.T)})


def _record_to_batch(**fields: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(
        batch.slice(offset, 1).to_pylist()
        for batch in batches
        for offset in range(batch.num_rows)
    )
