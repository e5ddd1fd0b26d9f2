"""Deterministic pseudorandom values hashed from ids and a seed, reproducible across reruns and task retries."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, shiftrightunsigned, transform, xxhash64

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash `seed` and `keys` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def random_vector(seed: int, key: str, width: int) -> Column:
    """Generate a dense vector with elements uniformly distributed in [-1, 1)."""
    return transform(
        sequence(lit(1), lit(width)),
        lambda position: 2 * uniform(seed, key, position) - 1,
    )


def random_signs(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate `width` Rademacher values (1 or -1 with equal probability) for each id."""
    stream_seeds = _splitmix64(
        ids.astype(np.uint64) ^ _splitmix64(np.array([seed]).astype(np.uint64))
    )
    words = _splitmix64(
        stream_seeds[:, None]
        + _INCREMENT * np.arange(math.ceil(width / 64), dtype=np.uint64)
    )
    return (
        np.unpackbits(words.astype("<u8").view(np.uint8), axis=1, count=width) * 2.0
        - 1.0
    )


def _splitmix64(state: np.ndarray) -> np.ndarray:
    state = state + _INCREMENT
    state = (state ^ (state >> 30)) * _MULTIPLIERS[0]
    state = (state ^ (state >> 27)) * _MULTIPLIERS[1]
    return state ^ (state >> 31)
