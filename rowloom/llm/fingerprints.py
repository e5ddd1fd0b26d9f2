"""Locality-sensitive fingerprints: similar texts produce similar digests.

A five-byte window slides over the text, and six triplets at each position are hashed into buckets. The
digest stores only the quartile of each bucket's count, the quartile ratios, and the logarithm of the text
length. Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), but the digests are not
compatible with TLSH.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    conv,
    greatest,
    least,
    shiftright,
    substring,
    when,
)

from rowloom.llm.batches import byte_view, map_texts
from rowloom.llm.documents import id_column

BUCKETS = 256
# Unrelated texts of equal length have a distance of about 420, so distances above this cap are uninformative.
MAX_DISTANCE = 600

_LOOKBACK_BYTES = 4
# A triplet is the current byte plus two of the previous four, given here as lookback offsets.
_TRIPLETS = tuple(combinations(range(1, _LOOKBACK_BYTES + 1), 2))
_POSITIONS_PER_STEP = 1 << 16
_LENGTH_BASE = 1.2
_RATIO_LEVELS = 15
_HEADER_DIGITS = 4
_DIGITS_PER_WORD = 8
_LOW_BITS = 0x55555555
_OPPOSITE_QUARTILES_COST = 6
_HEADER_STEP_COST = 12


def fingerprint(text: Column) -> Column:
    """Compute the digest of a full text as 132 hex digits: length, quartile ratios, then two bits per bucket.

    Equal texts have equal digests. There is no minimum length, and the digest of empty or null text is all zeros.
    """
    return map_texts(text, _compute_digests, "string")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint` without a shuffle. Null ids and duplicate rows are preserved."""
    return docs.select(id_column(), fingerprint(col("text")).alias("fingerprint"))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DISTANCE`, or null if either is null."""

    def parse_fields(start: int, digits: int) -> list[Column]:
        return [
            conv(substring(digest, start + 1, digits), 16, 10).cast("bigint")
            for digest in (left, right)
        ]

    header_cost = sum(
        _header_distance(*parse_fields(start, digits))
        for start, digits in ((0, 2), (2, 1), (3, 1))
    )
    starts = range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 2, _DIGITS_PER_WORD)
    total = header_cost + sum(
        _bucket_distance(*parse_fields(start, _DIGITS_PER_WORD)) for start in starts
    )
    return least(total, when(left.isNotNull() & right.isNotNull(), MAX_DISTANCE))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert `fingerprint_distance` to a similarity score from 0 to 1, where 1 means equal digests."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _header_distance(left: Column, right: Column) -> Column:
    """Compare header fields. A one-step difference may be rounding and costs 1; larger ones are heavily penalised."""
    steps = F.abs(left - right)
    return greatest(steps, (steps - 1) * _HEADER_STEP_COST)


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 bit-packed buckets: 1 for adjacent quartiles, 2 if two apart, more for opposite ones."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(_LOW_BITS)
    high = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
    two_apart = high.bitwiseAND(bitwise_not(low))
    opposite = low.bitwiseAND(high).bitwiseAND(
        bitwise_not(left.bitwiseXOR(shiftright(left, 1)))
    )
    return (
        bit_count(low)
        + 2 * bit_count(two_apart)
        + (_OPPOSITE_QUARTILES_COST - 1) * bit_count(opposite)
    )


def _compute_digests(texts: pa.Array) -> list[str]:
    data, offsets = byte_view(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    levels = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    ratios = _RATIO_LEVELS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_lengths = np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE)
    digests = np.column_stack(
        [
            log_lengths,
            ratios @ [16, 1],
            levels.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    )
    return [digest.tobytes().hex() for digest in digests.astype(np.uint8)]


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket. Texts are left-padded with zeros; padding triplets go to a discarded row."""
    num_texts = len(offsets) - 1
    pad_positions = np.repeat(offsets[:-1], _LOOKBACK_BYTES)
    padded = np.insert(data, pad_positions, 0)
    row_ids = np.insert(
        np.repeat(np.arange(num_texts, dtype=np.uint16), np.diff(offsets)),
        pad_positions,
        num_texts,
    )
    counts = np.zeros((num_texts + 1) * BUCKETS, np.int64)
    for start in range(_LOOKBACK_BYTES, len(padded), _POSITIONS_PER_STEP):
        window = padded[start - _LOOKBACK_BYTES : start + _POSITIONS_PER_STEP].astype(
            np.uint32
        )
        row_offsets = (
            row_ids[start : start + _POSITIONS_PER_STEP].astype(np.int64) * BUCKETS
        )
        for salt, (near, far) in enumerate(_TRIPLETS, 1):
            triplets = (
                window[_LOOKBACK_BYTES:]
                | window[_LOOKBACK_BYTES - near : -near] << 8
                | window[_LOOKBACK_BYTES - far : -far] << 16
            )
            np.add.at(counts, row_offsets + _bucket(triplets | salt << 24), 1)
    return counts.reshape(-1, BUCKETS)[:-1]


def _bucket(triplets: np.ndarray) -> np.ndarray:
    mixed = triplets * np.uint32(0x9E3779B1)
    return (mixed ^ mixed >> 15) * np.uint32(0x85EBCA77) >> 24
