"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

For weights x and y, that similarity is the sum, over the shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i).
It is the ordinary Jaccard similarity when no shingle repeats. See Ertl, "ProbMinHash: a class of
locality-sensitive hash algorithms for the (probability) Jaccard similarity" (2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowloom.llm.batches import (
    SLICE_ROWS,
    WHITE_SPACE,
    byte_lookup_table,
    chunk_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    segment_sums,
    split_words,
    hash_words,
)

_SEPARATORS = byte_lookup_table(WHITE_SPACE)
# Reserve the upper bits of each shingle hash for the text index, so that a whole slice needs only one sort.
_TEXT_BITS = SLICE_ROWS.bit_length() + 1
_HASH_BITS = 64 - _TEXT_BITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MOST_ARRIVALS_PER_STEP = 64


class Shingles(NamedTuple):
    """Shingles in CSR layout: text `i` has sorted, distinct `hashes[offsets[i]:offsets[i + 1]]` and their `weights`."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """The weights, normalized to sum to 1 within each text."""
        return self.weights / np.repeat(
            segment_sums(self.weights, self.offsets), np.diff(self.offsets)
        )

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[segment], self.weights[segment]


def compute_weighted_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Hash and weight each text's lowercased word n-grams. A text below `ngram_size` words, even empty, is one shingle.

    A shingle that occurs n times has weight 1 + ln n, so a frequently repeated line counts but cannot dominate.
    """
    word_hashes, word_counts = _split_and_hash_words(texts)
    padding = np.maximum(ngram_size - word_counts, 0)
    padded = np.insert(word_hashes, np.repeat(word_counts.cumsum(), padding), 0)
    rolling_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for position in range(ngram_size):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO
            + padded[position : position + len(rolling_hashes)]
        )

    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(word_counts + padding - ngram_size + 1)
    )
    hashes = splitmix64(
        rolling_hashes[np.arange(len(text_ids)) + text_ids * (ngram_size - 1)]
    )
    keys, counts = np.unique(
        text_ids.astype(np.uint64) << _HASH_BITS | hashes >> _TEXT_BITS,
        return_counts=True,
    )
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
    )
    return Shingles(keys << _TEXT_BITS >> _TEXT_BITS, 1 + np.log(counts), offsets)


def _split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    chunks = chunk_texts(texts)
    hashes = []
    counts = []
    for batch in chunks.slices:
        words = split_words(batch, _SEPARATORS)
        hashes.append(hash_words(words.vocabulary).take(words.codes))
        counts.append(np.diff(words.offsets))
    return np.concatenate(hashes), segment_sums(np.concatenate(counts), chunks.offsets)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute `size` registers per text. Two texts match in each register with probability equal to their similarity.

    Every shingle seeds a Poisson process whose rate is its weight. Each arrival picks a register, which keeps
    the earliest shingle. A process stops once its arrival time reaches the maximum over its text's registers, so
    in a long text nearly every shingle draws only one arrival, regardless of the signature size.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = offsets_to_segment_ids(shingles.offsets)
    last_times, drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        step = min(max(drawn // 2, 1), _MOST_ARRIVALS_PER_STEP)
        random_bits = splitmix64(
            hashes
            + np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)[:, None]
            * _GOLDEN_RATIO
        )
        times = (
            last_times
            - np.log(((random_bits >> 24) + 0.5) / 2**40).cumsum(axis=0) / rates
        )
        registers = text_ids * size + ((random_bits & 0xFFFFFF) * size >> 24).astype(
            np.intp
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        arrival_idx, shingle_idx = np.nonzero(times == min_times[registers])
        signatures[registers[arrival_idx, shingle_idx]] = hashes[shingle_idx]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, size).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        drawn += step
    return signatures.reshape(num_texts, size)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers to a 64-bit LSH key. Different bands never share keys."""
    keys = np.arange(num_bands, dtype=np.uint64) * _GOLDEN_RATIO
    for row in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64(keys + row)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity of two texts, each given as its sorted shingle hashes and their weights.

    With the shared shingles sorted by x / y, the maximum is the y term for shingles up to i and for those unique
    to the right text, and the x term for the rest. Cumulative sums therefore give every denominator.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.searchsorted(right_hashes, left_hashes)
    is_shared = right_hashes.take(positions, mode="clip") == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    denominators = (left_weights.sum() - x.cumsum()) / x + (
        right_weights.sum() - y.sum() + y.cumsum()
    ) / y
    return float((1 / denominators).sum())
