"""Mergeable count, mean and scatter of a set of vectors (Chan, Golub and LeVeque, 1979)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowloom.functions.blocks import SparseBlock


class Moments(NamedTuple):
    """Count, mean and scatter, with the mean stored as `pivot` (one of the vectors) plus a small `offset`.

    This keeps differences of means numerically stable when the mean is much larger than the spread, and gives
    constant columns a scatter of exactly zero. `scatter` is either the full matrix or its diagonal.
    """

    n: int
    pivot: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.pivot + self.offset

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance, or a fully masked array if there is only one vector."""
        return (
            self.scatter / (self.n - 1)
            if self.n > 1
            else np.ma.masked_all(self.scatter.shape)
        )


def block_moments(block: np.ndarray, counts: np.ndarray | None = None) -> Moments:
    """Compute the moments of the rows of a non-empty block, with `counts` as optional frequency weights."""
    pivot = block[0].copy()
    deviations = block - pivot
    offset = np.average(deviations, axis=0, weights=counts)
    deviations -= offset
    if counts is not None:
        deviations *= np.sqrt(counts)[:, None]
    return Moments(
        len(block) if counts is None else int(counts.sum()),
        pivot,
        offset,
        deviations.T @ deviations,
    )


def sparse_column_moments(block: SparseBlock, width: int) -> Moments:
    """Compute per-column moments (scatter diagonal only) of a non-empty sparse block, including implicit zeros."""
    columns = block.columns[block.slots]
    mean = np.bincount(columns, block.values, width) / block.height
    zero_counts = block.height - np.bincount(columns, minlength=width)
    scatter = np.bincount(
        columns, np.square(block.values - mean[columns]), width
    ) + zero_counts * np.square(mean)
    return Moments(block.height, mean, np.zeros(width), scatter)


def merge_moments(a: Moments, b: Moments) -> Moments:
    n = a.n + b.n
    delta = (b.pivot - a.pivot) + (b.offset - a.offset)
    delta_squared = np.outer(delta, delta) if a.scatter.ndim == 2 else delta * delta
    return Moments(
        n,
        a.pivot,
        a.offset + delta * (b.n / n),
        a.scatter + b.scatter + delta_squared * (a.n * b.n / n),
    )
