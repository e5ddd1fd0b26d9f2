"""Vectorized Hadoop Writable serialization for Arrow columns of numbers, strings and vectors."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rowloom.functions.blocks import SparseBlock, concatenated_ranges, factorize

# Writable class names as they appear in a SequenceFile header.
INT_CLASS = "org.apache.hadoop.io.IntWritable"
LONG_CLASS = "org.apache.hadoop.io.LongWritable"
DOUBLE_CLASS = "org.apache.hadoop.io.DoubleWritable"
TEXT_CLASS = "org.apache.hadoop.io.Text"
VECTOR_CLASS = "org.apache.mahout.math.VectorWritable"
# Flag bits in the first byte of a serialized vector.
DENSE = 1
SEQUENTIAL = 2
NAMED = 4
SINGLE_PRECISION = 8


def concat_binary_columns(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary columns and constants row by row."""
    return pc.binary_join_element_wise(*parts, b"")


def concat_binary_segments(values: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")


def to_big_endian(values: np.ndarray) -> pa.Array:
    """Encode each number, or each row of a 2-D array, as big-endian bytes."""
    buffer = pa.py_buffer(values.astype(values.dtype.newbyteorder(">")).tobytes())
    return pa.Array.from_buffers(
        pa.binary(values[:1].nbytes), len(values), [None, buffer]
    ).cast(pa.binary())


def from_big_endian(encoded: pa.Array, dtype: type[np.number]) -> np.ndarray:
    buffer = concat_binary_segments(encoded, [0, len(encoded)])[0].as_buffer()
    return np.frombuffer(buffer, np.dtype(dtype).newbyteorder(">")).astype(dtype)


def encode_texts(texts: pa.Array) -> pa.Array:
    """Encode strings as Hadoop Text: a VInt byte length followed by UTF-8 bytes."""
    return concat_binary_columns(
        _encode_distinct(_count, pc.binary_length(texts).to_numpy()),
        texts.cast(pa.binary()),
    )


def decode_texts(encoded: pa.Array) -> pa.Array:
    prefix_bytes = np.maximum(
        1, -111 - from_big_endian(pc.binary_slice(encoded, 0, 1), np.int8).astype(int)
    )
    candidates = [
        pc.binary_replace_slice(encoded, 0, skip + 1, b"")
        for skip in range(prefix_bytes.max())
    ]
    return pc.choose(prefix_bytes - 1, *candidates).cast(pa.string())


def read_text(stream: BinaryIO) -> str:
    return stream.read(read_vint(stream)).decode()


def read_vint(stream: BinaryIO) -> int:
    first_byte = int.from_bytes(stream.read(1), signed=True)
    return (
        first_byte
        if first_byte >= 0
        else int.from_bytes(stream.read(-112 - first_byte))
    )


def encode_dense_vectors(block: np.ndarray) -> pa.Array:
    return concat_binary_columns(
        bytes([DENSE | SEQUENTIAL]) + _encode_varint(block.shape[1]),
        to_big_endian(block),
    )


def encode_sparse_vectors(block: SparseBlock, width: int) -> pa.Array:
    """Encode each row as a sparse VectorWritable with ascending, delta-encoded column ids."""
    col_ids = block.columns[block.slots]
    deltas = np.where(
        np.diff(block.rows, prepend=-1) > 0, col_ids, np.diff(col_ids, prepend=0)
    )
    offsets = block.rows.searchsorted(np.arange(block.height + 1))
    entries = concat_binary_segments(
        concat_binary_columns(
            _encode_distinct(_encode_varint, deltas), to_big_endian(block.values)
        ),
        offsets,
    )
    return concat_binary_columns(
        bytes([SEQUENTIAL]) + _encode_varint(width),
        _encode_distinct(_encode_varint, np.diff(offsets)),
        entries,
    )


def decode_vectors(encoded: pa.Array) -> dict[str, pa.Array]:
    """Decode each vector into `size` and either `vec` (dense) or `entries` (sparse). A trailing name is ignored."""
    buffer = from_big_endian(encoded, np.uint8)
    starts = _offsets(pc.binary_length(encoded).to_numpy())[:-1]
    flags = buffer[starts]
    is_dense = flags & DENSE != 0
    value_bytes = np.where(flags & SINGLE_PRECISION, 4, 8)
    sizes, body_starts = _read_varints(buffer, starts + 1)

    lengths = np.where(is_dense, sizes, 0)
    strides = np.repeat(value_bytes, lengths)
    byte_offsets = (
        np.repeat(body_starts, lengths)
        + concatenated_ranges(np.zeros_like(lengths), lengths) * strides
    )
    vec = pa.ListArray.from_arrays(
        _offsets(lengths),
        _read_numbers(buffer, byte_offsets, strides),
        mask=pa.array(~is_dense),
    )

    counts = np.zeros_like(sizes)
    counts[~is_dense], body_starts[~is_dense] = _read_varints(
        buffer, body_starts[~is_dense]
    )
    byte_offsets = np.zeros(counts.sum(), np.int64)
    for width in np.unique(value_bytes[counts > 0]):
        mask = value_bytes == width
        byte_offsets[np.repeat(mask, counts)] = _find_entry_offsets(
            buffer, body_starts[mask], counts[mask], width
        )
    raw_ids, byte_offsets = _read_varints(buffer, byte_offsets)
    offsets = _offsets(counts)
    cumulative_deltas = _offsets(raw_ids)
    delta_decoded_ids = cumulative_deltas[1:] - np.repeat(
        cumulative_deltas[offsets[:-1]], counts
    )
    col_ids = np.where(
        np.repeat(flags & SEQUENTIAL, counts), delta_decoded_ids, raw_ids
    )
    values = _read_numbers(buffer, byte_offsets, np.repeat(value_bytes, counts))
    entries = pa.StructArray.from_arrays([col_ids, values], ["col_id", "value"])
    return {
        "vec": vec,
        "size": sizes,
        "entries": pa.ListArray.from_arrays(offsets, entries, mask=pa.array(is_dense)),
    }


def _find_entry_offsets(
    buffer: np.ndarray, starts: np.ndarray, counts: np.ndarray, value_bytes: int
) -> np.ndarray:
    """Find the byte offset of each sparse entry. Column ids are varints, so each offset depends on the previous one.

    Uses pointer jumping: a table maps every byte offset to where the next entry would start. Composing the table
    with itself doubles the jump distance, so the number of steps is logarithmic in the longest vector's entry count.
    """
    last_offset = len(buffer) - 1
    varint_ends = np.minimum.accumulate(
        np.where(buffer < 128, np.arange(len(buffer)), last_offset)[::-1]
    )[::-1]
    jumps = np.minimum(varint_ends + 1 + value_bytes, last_offset)
    offsets = np.repeat(starts, counts)
    entry_indices = concatenated_ranges(np.zeros_like(counts), counts)
    for bit in range(int(counts.max() - 1).bit_length()):
        offsets = np.where(entry_indices >> bit & 1, jumps[offsets], offsets)
        jumps = jumps[jumps]
    return offsets


def _read_numbers(
    buffer: np.ndarray, offsets: np.ndarray, value_bytes: np.ndarray
) -> np.ndarray:
    values = np.empty(len(offsets))
    for width in (4, 8):
        if (mask := value_bytes == width).any():
            values[mask] = sliding_window_view(buffer, width)[offsets[mask]].view(
                f">f{width}"
            )[:, 0]
    return values


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths)))


def _encode_distinct(encode: Callable[[int], bytes], values: np.ndarray) -> pa.Array:
    distinct, indices = factorize(values)
    return pa.array(map(encode, distinct.tolist()), pa.binary()).take(indices)


def _count(number: int) -> bytes:
    """Encode a count as a Hadoop VInt: one byte below 128, otherwise a negative length prefix and the value bytes."""
    encoded = number.to_bytes(4).lstrip(b"\0")
    return (
        bytes([number])
        if number < 128
        else struct.pack("b", -112 - len(encoded)) + encoded
    )


def _encode_varint(number: int) -> bytes:
    """Encode an unsigned varint: seven bits per byte, least significant first, with the high bit for continuation."""
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _read_varints(
    buffer: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at the given byte offsets, returning their values and end offsets."""
    values = buffer[offsets].astype(np.int64)
    ends = offsets + 1
    if (has_more := values >= 128).any():
        high_bits, ends[has_more] = _read_varints(buffer, ends[has_more])
        values[has_more] += (high_bits << 7) - 128
    return values, ends
