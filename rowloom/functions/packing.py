"""Lossless compression of numeric arrays for shuffle payloads.

Spark's shuffle compression is unaware of value boundaries. Bytes at the same position in adjacent values are much
more similar than adjacent bytes, so each byte plane is compressed separately (byte stream split).
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

_WORD_BYTES = 8


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 1-D integer or double arrays. Integers are delta and zigzag encoded, so sorted ones compress best."""
    codec, packed = pa.Codec("zstd", 1), []
    for array in arrays:
        if is_integer := array.dtype.kind == "i":
            deltas = np.diff(array.astype(np.int64, copy=False), prepend=0)
            words = (deltas << 1) ^ (deltas >> 63)
        else:
            words = np.ascontiguousarray(array, np.float64).view(np.int64)
        nonzero_planes = np.flatnonzero(
            np.bitwise_or.reduce(words, keepdims=True).view(np.uint8)
        ).tolist()
        planes = {
            i: codec.compress(words.view(np.uint8)[i::_WORD_BYTES].copy(), asbytes=True)
            for i in nonzero_planes
        }
        packed.append((len(array), is_integer, planes))
    return pickle.dumps(packed, pickle.HIGHEST_PROTOCOL)


def unpack(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    """Decompress a payload produced by `pack` into int64 or float64 arrays."""
    codec, arrays = pa.Codec("zstd"), []
    for length, is_integer, planes in pickle.loads(payload):
        words = np.zeros(length, np.uint64)
        for i, plane in planes.items():
            words.view(np.uint8)[i::_WORD_BYTES] = np.frombuffer(
                codec.decompress(plane, length), np.uint8
            )
        arrays.append(
            np.cumsum(((words >> 1) ^ -(words & 1)).view(np.int64))
            if is_integer
            else words.view(np.float64)
        )
    return arrays
