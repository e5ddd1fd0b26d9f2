"""Task-side utilities for Arrow text batches: size-bounded slicing, raw byte access and word splitting."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from rowloom.cluster.tasks import map_batches, ship_package
from rowloom.llm.documents import sanitize_text

# Limit the input to each kernel call, because NumPy's temporary arrays are many times larger than the source text.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048
WHITE_SPACE = b" \t\n\v\f\r"
_ANY_SPACE = re.compile(b"[%b]" % WHITE_SPACE)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few slices, unless the session already sets a limit.

    A default batch of documents takes tens of megabytes, and both the JVM and Python hold several off-heap copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def slice_bounds(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive row ranges within the slice size limits. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        byte_limit_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + SLICE_BYTES, "right")
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slices(
    batch: pa.RecordBatch, columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split a batch by the byte size of its string or binary `columns`, which must not contain nulls."""
    sizes = sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
    return (batch[row_slice] for row_slice in slice_bounds(sizes))


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    configure_arrow_batch_size(df.sparkSession)
    return map_batches(df, lambda batch: map(function, slices(batch, columns)), schema)


def map_texts(
    text: Column,
    function: Callable[[pa.Array], Sequence | np.ndarray],
    result_type: str,
) -> Column:
    """Apply `function` to each slice in an Arrow UDF, returning one value per text. Null text is treated as empty."""
    spark = SparkSession.active()
    ship_package(spark)
    configure_arrow_batch_size(spark)

    def apply(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [pa.array(function(texts[row_slice])) for row_slice in slice_bounds(sizes)]
        )

    return arrow_udf(apply, result_type)(sanitize_text(text))


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (the inverse of `byte_view`) from elements of any width. Offsets are in elements."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which maps similar inputs to uncorrelated 64-bit outputs."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TextChunks(NamedTuple):
    """Chunked texts. Text `i` consists of chunks `offsets[i]:offsets[i + 1]`, indexed across all `slices`."""

    slices: list[pa.Array]
    offsets: np.ndarray


def chunk_texts(
    texts: pa.Array, delimiter: re.Pattern[bytes] = _ANY_SPACE
) -> TextChunks:
    """Split long texts before `delimiter` matches, so word-level kernels process roughly one slice at a time.

    No bytes are copied or dropped. A span without a delimiter is never split, and at least one slice is returned.
    """
    data, offsets = byte_view(texts)
    split_points, position = [], 0
    while match := delimiter.search(data, position + SLICE_BYTES):
        split_points.append(position := match.start())
    bounds = np.sort(np.concatenate([offsets, np.array(split_points, np.int64)]))
    chunks = to_binary_array(data, bounds).view(pa.string())
    chunk_slices = [chunks[row_slice] for row_slice in slice_bounds(np.diff(bounds))]
    return TextChunks(
        chunk_slices or [chunks],
        np.arange(len(offsets)) + np.searchsorted(split_points, offsets),
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of the `vocabulary` entries at `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray) -> EncodedWords:
    """Lowercase texts and split them into words on `separators`, a `byte_lookup_table` of ASCII characters."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    in_word = ~separators.take(data)
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    is_start = in_word & ~follows_word[:-1]
    chars = data[in_word]
    words = to_binary_array(
        chars, np.append(np.flatnonzero(is_start[in_word]), len(chars))
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(vocabulary),
    )
