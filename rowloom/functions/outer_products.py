"""Per-task kernels for sparse matrix products: route row segments to tiles and sum their outer products."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from rowloom.functions.blocks import (
    chunk_by_cost,
    concatenated_ranges,
    factorize,
    run_starts,
    to_sparse_block,
)
from rowloom.functions.packing import pack, unpack

Ids = TypeVar("Ids", Column, np.ndarray)
_Mapping = Callable[[np.ndarray], np.ndarray]

TILE_PAYLOAD_SCHEMA = "tile int, left binary, right binary, lengths binary"

_ENTRY_DTYPE = np.dtype([("col_id", np.int64), ("value", np.float64)])
_NORMED_ENTRY_DTYPE = np.dtype([*_ENTRY_DTYPE.descr, ("norm", np.float64)])
_HASH_PRIME = 2**31 - 1
_HASH_MULTIPLIER = 1_327_217_885
_TERMS_PER_STEP = 1 << 17
_ROUTED_PER_STEP = 1 << 17
# Aggregate in a dense array up to this many slots per term; above that, use sort-based aggregation.
_MAX_SLOTS_PER_TERM = 8


def hash_to_band(ids: Ids, num_bands: Column | int) -> Ids:
    """Hash ids to `0 .. num_bands - 1`, with identical results in Spark and NumPy.

    Bands are contiguous ranges of the same hash, so each band of a coarse partitioning overlaps only a few
    bands of a finer one.
    """
    hashed = (
        (ids % _HASH_PRIME + _HASH_PRIME) % _HASH_PRIME * _HASH_MULTIPLIER % _HASH_PRIME
    )
    return (hashed * (hashed + 1) % _HASH_PRIME / _HASH_PRIME * num_bands).astype("int")


class Cells(NamedTuple):
    row_id: np.ndarray
    col_id: np.ndarray
    value: np.ndarray

    def take(self, selection: np.ndarray) -> Cells:
        return Cells(*(field[selection] for field in self))

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())


class ColumnNorms:
    """Lookup from column id to norm, built from entries that each store their column's norm."""

    def __init__(self, col_ids: np.ndarray, norms: np.ndarray):
        ids, slots = factorize(col_ids)
        self._ids = pd.Index(ids)
        self._norms = np.empty(len(ids))
        self._norms[slots] = norms

    def __getitem__(self, col_ids: np.ndarray) -> np.ndarray:
        return self._norms[self._ids.get_indexer(col_ids)]


class Segments(NamedTuple):
    """Entry lists stored contiguously in one structured array (CSR layout). Each list is sorted by column."""

    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray, keep_zeros: bool = False) -> Segments:
        """Build segments from an Arrow list array, summing duplicate columns within each list."""
        block = to_sparse_block(lists, keep_zeros)
        flat = lists.flatten()
        has_norms = "norm" in lists.type.value_type.names
        norms = (
            ColumnNorms(flat.field("col_id").to_numpy(), flat.field("norm").to_numpy())
            if has_norms
            else None
        )
        entries = _build_entries(block.columns[block.slots], block.values, norms)
        return cls(
            _prefix_sums(np.bincount(block.rows, minlength=block.height)), entries
        )

    @property
    def col_ids(self) -> np.ndarray:
        return self.entries["col_id"]

    @property
    def fields(self) -> list[np.ndarray]:
        return [self.entries[name] for name in self.entries.dtype.names]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The segment index of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> Segments:
        return Segments(_prefix_sums(mask)[self.offsets], self.entries[mask])

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Segments:
        """Return one new segment for each given range of entries."""
        return Segments(
            _prefix_sums(lengths),
            self.entries.take(concatenated_ranges(starts, lengths)),
        )

    def norms(self) -> ColumnNorms | None:
        return (
            ColumnNorms(self.col_ids, self.entries["norm"])
            if self.entries.dtype == _NORMED_ENTRY_DTYPE
            else None
        )


class TilePartitioner(NamedTuple):
    """Assigns each cell of a product to the tile that computes its final sum.

    Each light result row is hashed to one of the first `light_tiles` tiles. Heavy (skewed) rows are listed by
    ascending id with their term counts. Each gets a proportional range of the remaining tiles, and its columns
    are hashed across that range.
    """

    light_tiles: int
    heavy_tiles: int
    heavy_ids: np.ndarray
    heavy_terms: np.ndarray
    light_terms: int = 0

    def is_heavy(self, row_ids: np.ndarray) -> np.ndarray:
        return self.heavy_ids.searchsorted(
            row_ids, "left"
        ) < self.heavy_ids.searchsorted(row_ids, "right")

    def tiles_of(self, cells: Cells, term_offsets: np.ndarray) -> np.ndarray:
        tiles = hash_to_band(cells.row_id, self.light_tiles)
        heavy_mask = self.is_heavy(cells.row_id)
        rows = self.heavy_ids.searchsorted(cells.row_id[heavy_mask])
        col_offsets = (
            hash_to_band(cells.col_id[heavy_mask], _HASH_PRIME)
            / _HASH_PRIME
            * self.heavy_terms[rows]
        )
        tiles[heavy_mask] = (
            self.light_tiles
            + (term_offsets[rows] + col_offsets) / term_offsets[-1] * self.heavy_tiles
        )
        return tiles


def build_tile_payloads(
    left: Segments, right: Segments, partitioner: TilePartitioner, upper_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield these segments' contributions to the product as payloads keyed by tile.

    Result rows that are heavy, or whose local terms mostly share the same cells, are pre-aggregated map-side
    and shuffled as partial sums. For the other rows it is cheaper to shuffle the factors.
    """
    row_ids, slots = factorize(left.col_ids)
    term_counts = np.bincount(slots, right.lengths[left.owners], len(row_ids))
    preagg_mask = (
        partitioner.is_heavy(row_ids)
        | (
            term_counts
            >= _preaggregation_threshold(left, right, partitioner.light_tiles)
        )
    )[slots]
    light = left.where(~preagg_mask)
    yield from _route_to_tiles(
        light, hash_to_band(light.col_ids, partitioner.light_tiles), right, upper_only
    )
    if not preagg_mask.any():
        return
    term_offsets = _prefix_sums(partitioner.heavy_terms)
    row_norms = left.norms()
    col_norms = right.norms()
    for cells in sum_outer_products(left.where(preagg_mask), right, upper_only):
        tiles = partitioner.tiles_of(cells, term_offsets)
        order = np.argsort(tiles, kind="stable")
        cells, tiles = cells.take(order), tiles[order]
        starts = np.union1d(run_starts(tiles), run_starts(cells.row_id))
        # Encode partial sums as outer products with a single 1, so the reducer can treat them like any other factors.
        ones = Segments(
            np.arange(len(starts) + 1),
            _build_entries(cells.row_id[starts], 1.0, row_norms),
        )
        partial_sums = Segments(
            np.append(starts, len(tiles)),
            _build_entries(cells.col_id, cells.value, col_norms),
        )
        yield from _route_to_tiles(ones, tiles[starts], partial_sums, upper_only=False)


def reduce_tile(
    payloads: pa.Table, has_norms: bool, upper_only: bool
) -> Iterator[Cells]:
    """Yield the final sums for one tile. With `has_norms`, divide each sum by its row and column norms."""
    lengths = np.hstack([unpack(value.as_buffer()) for value in payloads["lengths"]])
    left = _unpack_segments(payloads["left"], lengths[0], has_norms)
    right = _unpack_segments(payloads["right"], lengths[1], has_norms)
    row_norms, col_norms = left.norms(), right.norms()
    for row_ids, col_ids, sums in sum_outer_products(left, right, upper_only):
        yield Cells(
            row_ids,
            col_ids,
            sums / (row_norms[row_ids] * col_norms[col_ids]) if has_norms else sums,
        )


def _preaggregation_threshold(left: Segments, right: Segments, num_tiles: int) -> float:
    """Estimate the term count at which pre-aggregating a result row at least halves its shuffle size.

    A right segment is sent once per tile, regardless of how many result rows in that tile use it. The number of
    distinct cells is estimated by treating each term as a random draw from the right columns.
    """
    total_terms = left.lengths @ right.lengths
    if not total_terms:
        return np.inf
    shuffled_per_term = (
        np.minimum(left.lengths, num_tiles) @ right.lengths / total_terms
    )
    frequencies, column_counts = np.unique(
        np.bincount(factorize(right.col_ids)[1]), return_counts=True
    )
    term_counts = 2.0 ** np.arange(1, 64)
    expected_cells = (
        1 - (1 - frequencies / len(right.entries)) ** term_counts[:, None]
    ) @ column_counts
    return term_counts[np.argmax(2 * expected_cells <= shuffled_per_term * term_counts)]


def _route_to_tiles(
    left: Segments, target_tiles: np.ndarray, right: Segments, upper_only: bool
) -> Iterator[pa.RecordBatch]:
    """Route left entries to their target tiles, grouped by segment and paired with the matching right entries.

    Each tile's data is packed into one or a few compressed payloads, because Spark's overhead is mostly per record.
    With `upper_only`, right entries with a smaller column id than every left entry in the group are dropped.
    """
    order = np.argsort(target_tiles, kind="stable")
    segment_ids = left.owners[order]
    for chunk in (
        slice(start, start + _ROUTED_PER_STEP)
        for start in range(0, len(order), _ROUTED_PER_STEP)
    ):
        entries = left.entries.take(order[chunk])
        tiles = target_tiles[order[chunk]]
        yield from _pack_tile_payloads(
            entries, segment_ids[chunk], tiles, right, upper_only
        )


def _pack_tile_payloads(
    entries: np.ndarray,
    segment_ids: np.ndarray,
    tiles: np.ndarray,
    right: Segments,
    upper_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield tile payloads for the given left entries, which must be sorted by tile and then by segment."""
    starts = run_starts(tiles * len(right.offsets) + segment_ids)
    segment_ids = segment_ids[starts]
    tiles = tiles[starts]
    left = Segments(np.append(starts, len(entries)), entries)
    right_starts = (
        _segment_lower_bounds(right, segment_ids, left.col_ids[starts])
        if upper_only
        else right.offsets[segment_ids]
    )
    lengths = np.column_stack(
        [left.lengths, right.offsets[segment_ids + 1] - right_starts]
    )
    for chunk in chunk_by_cost(lengths.sum(axis=1), _ROUTED_PER_STEP):
        bounds = np.append(run_starts(tiles[chunk]), chunk.stop - chunk.start)
        sides = left.slices(starts[chunk], lengths[chunk, 0]), right.slices(
            right_starts[chunk], lengths[chunk, 1]
        )
        payloads = [
            *(_pack_fields(side.fields, side.offsets[bounds]) for side in sides),
            _pack_fields(lengths[chunk].T, bounds),
        ]
        tile_ids = pa.array(tiles[chunk][bounds[:-1]], pa.int32())
        yield pa.record_batch(
            [tile_ids, *payloads], ["tile", "left", "right", "lengths"]
        )


def sum_outer_products(
    left: Segments, right: Segments, upper_only: bool
) -> Iterator[Cells]:
    """Yield the non-zero cells of the sum of `outer(left[i], right[i])`, in order, in chunks of complete rows."""
    order = np.argsort(left.col_ids)
    left_entries = left.entries.take(order)
    segment_ids = left.owners[order]
    right_starts = (
        _segment_lower_bounds(right, left.owners, left.col_ids)[order]
        if upper_only
        else right.offsets[segment_ids]
    )
    lengths = right.offsets[segment_ids + 1] - right_starts
    bounds = np.append(run_starts(left_entries["col_id"]), len(order))
    row_ids = left_entries["col_id"][bounds[:-1]]
    term_counts = np.add.reduceat(lengths, bounds[:-1])
    width, get_slots, get_col_ids = _build_column_index(
        right.col_ids, compactly=term_counts.sum() >= 2 * len(right.entries)
    )
    right_values = right.entries["value"]
    for rows in chunk_by_cost(term_counts + 1, _TERMS_PER_STEP):
        chunk = slice(bounds[rows.start], bounds[rows.stop])
        height = rows.stop - rows.start
        right_indices = concatenated_ranges(right_starts[chunk], lengths[chunk])
        keys = np.repeat(np.arange(height) * width, term_counts[rows]) + get_slots(
            right_indices
        )
        terms = (
            np.repeat(left_entries["value"][chunk], lengths[chunk])
            * right_values[right_indices]
        )
        keys, sums = _nonzero_sums_by_key(keys, terms, height * width)
        row, col = np.divmod(keys, width)
        yield Cells(row_ids[rows][row], get_col_ids(col), sums)


def top_k_per_row(cells: Cells, scores: np.ndarray, k: int) -> Cells:
    """Return the `k` highest-scoring cells of each row, breaking ties by the smaller `col_id`."""
    starts = run_starts(cells.row_id)
    lengths = np.diff(starts, append=len(scores))
    # Split each row into `k` chunks. The smallest chunk maximum is a lower bound on the top k and prunes most cells.
    chunk_starts = starts[:, None] + lengths[:, None] * np.arange(k) // k
    thresholds = (
        np.maximum.reduceat(scores, chunk_starts.ravel()).reshape(-1, k).min(axis=1)
    )
    candidates = np.flatnonzero(scores >= np.repeat(thresholds, lengths))
    ranked = candidates[
        np.lexsort(
            (cells.col_id[candidates], -scores[candidates], cells.row_id[candidates])
        )
    ]
    starts = run_starts(cells.row_id[ranked])
    return cells.take(
        ranked[
            concatenated_ranges(
                starts, np.minimum(np.diff(starts, append=len(ranked)), k)
            )
        ]
    )


def _build_entries(
    col_ids: np.ndarray, values: np.ndarray | float, norms: ColumnNorms | None
) -> np.ndarray:
    entries = np.empty(
        len(col_ids), _ENTRY_DTYPE if norms is None else _NORMED_ENTRY_DTYPE
    )
    entries["col_id"], entries["value"] = col_ids, values
    if norms is not None:
        entries["norm"] = norms[col_ids]
    return entries


def _pack_fields(fields: Sequence[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Pack the fields into one payload per pair of consecutive bounds."""
    return pa.array(
        [
            pack(*(field[start:stop] for field in fields))
            for start, stop in pairwise(bounds)
        ],
        pa.binary(),
    )


def _unpack_segments(
    payloads: pa.ChunkedArray, lengths: np.ndarray, has_norms: bool
) -> Segments:
    segments = Segments(
        _prefix_sums(lengths),
        np.empty(lengths.sum(), _NORMED_ENTRY_DTYPE if has_norms else _ENTRY_DTYPE),
    )
    start = 0
    for payload in payloads:
        arrays = unpack(payload.as_buffer())
        for field, array in zip(segments.fields, arrays):
            field[start : start + len(array)] = array
        start += len(arrays[0])
    return segments


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _segment_lower_bounds(
    segments: Segments, segment_ids: np.ndarray, min_col_ids: np.ndarray
) -> np.ndarray:
    """Binary search each given segment for the offset of its first entry with `col_id >= min_col_ids[i]`."""
    starts = segments.offsets[segment_ids]
    stops = segments.offsets[segment_ids + 1]
    col_ids = segments.col_ids
    # Run all searches in lockstep to avoid allocating an array as long as the entries.
    for power in reversed(range(int(segments.lengths.max(initial=0)).bit_length())):
        probes = np.minimum(starts + (1 << power), stops)
        np.copyto(starts, probes, where=col_ids[probes - 1] < min_col_ids)
    return starts


def _build_column_index(
    ids: np.ndarray, compactly: bool
) -> tuple[int, _Mapping, _Mapping]:
    """Return the slot count, a mapping from positions in `ids` to slots, and a mapping from slots to ids.

    Skipping unused ids requires a hash table. This is worthwhile if each entry is used in several terms, and
    necessary if the id range is so wide that a combined (row, slot) key would overflow.
    """
    min_id = int(ids.min(initial=0))
    span = int(ids.max(initial=0)) - min_id + 1
    if compactly or span * _TERMS_PER_STEP >= 2**63:
        distinct_ids, slots = factorize(ids)
        return len(distinct_ids), slots.take, distinct_ids.take
    return span, lambda positions: ids[positions] - min_id, lambda slots: slots + min_id


def _nonzero_sums_by_key(
    keys: np.ndarray, terms: np.ndarray, key_range: int
) -> tuple[np.ndarray, np.ndarray]:
    if 0 < key_range <= _MAX_SLOTS_PER_TERM * len(keys):
        sums = np.bincount(keys, terms)
        nonzero_keys = np.flatnonzero(sums != 0)
        return nonzero_keys, sums[nonzero_keys]
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sums = np.add.reduceat(terms[order], starts)
    return keys[order[starts[sums != 0]]], sums[sums != 0]
