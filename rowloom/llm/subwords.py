"""A bag-of-subwords text classifier, based on Joulin et al., "Bag of tricks for efficient text classification".

Each word and each of its character n-grams is hashed to a row of an embedding table. A text is represented by the
mean of those rows, which a linear softmax layer maps to class probabilities. An out-of-vocabulary misspelling
still shares most n-grams, and therefore most embeddings, with the correct word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowloom.llm.batches import (
    WHITE_SPACE,
    byte_lookup_table,
    chunk_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    segment_sums,
    slice_bounds,
    split_words,
    hash_words,
)

BUCKET_BITS = 22
NGRAM_LENGTHS = (3, 4, 5)

_SEPARATORS = byte_lookup_table(WHITE_SPACE + string.punctuation.encode())
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.99


class SubwordBags:
    """Subword features for a slice of texts, stored as two sparse mappings: text to words and word to hash buckets."""

    def __init__(self, texts: pa.Array):
        vocabulary, self._codes, self._text_offsets = split_words(texts, _SEPARATORS)
        self._buckets, subword_counts = _hash_subwords(vocabulary)
        self._word_offsets = lengths_to_offsets(subword_counts)
        self._sizes = segment_sums(subword_counts.take(self._codes), self._text_offsets)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return two rows: the sum of `bucket_values` over each text's subwords, and each text's subword count."""
        word_sums = segment_sums(
            bucket_values.take(self._buckets).astype(float), self._word_offsets
        )
        return np.stack(
            [segment_sums(word_sums.take(self._codes), self._text_offsets), self._sizes]
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and within-text relative frequency of each distinct (text, bucket) pair."""
        buckets = (
            pa.LargeListArray.from_arrays(self._word_offsets, self._buckets)
            .take(self._codes)
            .flatten()
        )
        keys = (
            offsets_to_segment_ids(lengths_to_offsets(self._sizes)) << BUCKET_BITS
            | buckets.to_numpy()
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        text_indices = unique_keys >> BUCKET_BITS
        return (
            text_indices,
            unique_keys - (text_indices << BUCKET_BITS),
            counts / self._sizes[text_indices],
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier. `embeddings` has one row per entry in `buckets`; other buckets map to the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class 1 probability of each text in a slice. Texts without words are scored by the bias alone."""
        chunks = chunk_texts(texts)
        chunk_totals = np.hstack(
            [
                SubwordBags(batch).totals(self._margin_per_bucket)
                for batch in chunks.slices
            ]
        )
        margin_sums, subword_counts = (
            segment_sums(values, chunks.offsets) for values in chunk_totals
        )
        margins = (
            margin_sums / np.maximum(subword_counts, 1) + self.bias[1] - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -margins))

    @cached_property
    def _margin_per_bucket(self) -> np.ndarray:
        """The logit difference between class 1 and class 0 for each bucket.

        One scalar per bucket suffices because softmax depends only on logit differences and mean pooling commutes
        with the output layer.
        """
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return margins


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training and feature selection.

    Only subwords predictive of class 1 get an embedding, up to `max_subwords`; others would add noise to every mean.
    A subword qualifies if its normalized document frequency is more than `min_enrichment` times as high in class 1
    as in class 0, and its log-likelihood ratio against chance is at least `min_evidence`.
    """

    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.3
    weight_decay: float = 1e-7
    max_subwords: int = 50_000
    min_enrichment: float = 20.0
    min_evidence: float = 4.0
    seed: int = 0


def train_classifier(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> SubwordClassifier:
    """Jointly fit the embeddings and softmax layer with full-batch Adam and balanced class weights.

    If either class is missing, the model predicts only the class priors, with add-one smoothing.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return SubwordClassifier(
            np.zeros(0, np.intp),
            np.zeros((0, 1)),
            np.zeros((1, 2)),
            np.log1p(class_counts),
        )
    buckets = _select_feature_buckets(texts, labels, config)
    rows, columns, frequencies = _design_matrix(texts, buckets)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(buckets), config.dimensions))
    output_weights = rng.normal(size=(config.dimensions, 2))
    bias = np.zeros(2)
    optimizers = [
        _Adam(parameter, config.learning_rate)
        for parameter in (embeddings, output_weights, bias)
    ]
    targets = np.eye(2)[labels]
    sample_weights = 0.5 / class_counts[labels, None]

    for _ in range(config.steps):
        logits = (
            _sparse_product(
                rows, columns, frequencies, embeddings @ output_weights, len(labels)
            )
            + bias
        )
        logit_grads = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        ) * sample_weights
        subword_grads = _sparse_product(
            columns, rows, frequencies, logit_grads, len(buckets)
        )
        gradients = [
            subword_grads @ output_weights.T + config.weight_decay * embeddings,
            embeddings.T @ subword_grads + config.weight_decay * output_weights,
            logit_grads.sum(axis=0),
        ]
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return SubwordClassifier(buckets, embeddings, output_weights, bias)


class _Adam:
    """An Adam optimizer that updates one array in place.

    All entries share a step size, so the weights of rare subwords do not outgrow those of common ones.
    """

    def __init__(self, parameter: np.ndarray, learning_rate: float):
        self._parameter = parameter
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameter)
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _FIRST_DECAY) * (gradient - self._mean)
        self._square += (1 - _SECOND_DECAY) * (
            np.square(gradient).sum() / max(gradient.size, 1) - self._square
        )
        scale = (
            np.sqrt(self._square / (1 - _SECOND_DECAY**self._steps))
            + np.finfo(float).tiny
        )
        self._parameter -= (
            self._learning_rate * self._mean / (1 - _FIRST_DECAY**self._steps) / scale
        )


def _iter_subword_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for bounds in slice_bounds(pc.binary_length(texts).to_numpy()):
        rows, buckets, frequencies = SubwordBags(texts[bounds]).shares()
        yield rows + bounds.start, buckets, frequencies


def _select_feature_buckets(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    doc_counts = np.zeros(2 << BUCKET_BITS, np.int32)
    for rows, buckets, _ in _iter_subword_frequencies(texts):
        np.add.at(doc_counts, 2 * buckets + labels[rows], np.int32(1))
    class_totals = np.maximum([doc_counts[0::2].sum(), doc_counts[1::2].sum()], 1)
    buckets = np.flatnonzero(doc_counts[1::2])
    observed = doc_counts.reshape(-1, 2)[buckets]
    expected = observed.sum(axis=1, keepdims=True) * class_totals / class_totals.sum()
    is_enriched = (
        observed[:, 1] / class_totals[1]
        > config.min_enrichment * observed[:, 0] / class_totals[0]
    )
    llr_scores = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=1
    ) * is_enriched
    top_indices = np.argsort(-llr_scores, kind="stable")[: config.max_subwords]
    return np.sort(buckets[top_indices[llr_scores[top_indices] >= config.min_evidence]])


def _design_matrix(texts: pa.Array, buckets: np.ndarray) -> list[np.ndarray]:
    """Build the sparse COO matrix (rows, columns, values) that averages the embeddings of `buckets` for each text."""
    bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    parts = []
    for rows, batch_buckets, frequencies in _iter_subword_frequencies(texts):
        columns = bucket_to_column[batch_buckets]
        parts.append(
            [
                values[columns >= 0]
                for values in (rows, columns.astype(np.intp), frequencies)
            ]
        )
    return [np.concatenate(values) for values in zip(*parts)]


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(rows, values * vector.take(columns), num_rows)
            for vector in dense.T
        ]
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword buckets and the bucket count per word. Angle brackets mark word boundaries."""
    delimited = b"".join(
        b"<%b>" % word for word in words.to_numpy(zero_copy_only=False)
    ).decode()
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    offsets = np.append(np.flatnonzero(code_points == ord("<")), len(code_points))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )

    table = np.full((len(code_points), len(NGRAM_LENGTHS)), -1, np.int32)
    for column, (length, hashes) in enumerate(
        zip(NGRAM_LENGTHS, _ngram_hashes(code_points))
    ):
        table[:, column] = np.where(remaining_chars >= length, _bucket(hashes), -1)
    # No n-gram starts at a closing bracket, so that slot stores the whole-word bucket.
    table[offsets[1:] - 1, 0] = _bucket(hash_words(words))
    valid = table.ravel() >= 0
    return table.ravel()[valid].astype(np.intp), segment_sums(
        valid.astype(np.int64), offsets * len(NGRAM_LENGTHS)
    )


def _ngram_hashes(code_points: np.ndarray) -> Iterator[np.ndarray]:
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = hashes * np.uint64(0x100000001B3) + np.roll(code_points, 1 - length)
        if length in NGRAM_LENGTHS:
            yield splitmix64(hashes)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32)
