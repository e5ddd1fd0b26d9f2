"""Read and write Hadoop SequenceFiles, the container format for binary vectors, as raw key and value bytes.

Spark's built-in reader and writer need the vectors' Java class, which Spark does not ship. A file consists of
a header followed by runs of records, each preceded by the file's 16-byte sync marker. The marker makes files
splittable, so multiple tasks can read a large file in parallel.
"""

from __future__ import annotations

import bz2
import gzip
import io
import math
import secrets
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.tasks import map_batches, map_arrow_partitions
from rowloom.errors import InputError
from rowloom.functions.blocks import chunk_by_cost
from rowloom.functions.writables import (
    to_big_endian,
    encode_texts,
    concat_binary_segments,
    read_vint,
    read_text,
    concat_binary_columns,
)
from rowloom.limits import SPLIT_BYTES

# SequenceFile version 6 format constants and the codecs supported for reading.
MAGIC = b"SEQ\x06"
SYNC_ESCAPE = b"\xff\xff\xff\xff"
SYNC_LENGTH = 16
CODECS = {
    "org.apache.hadoop.io.compress.DefaultCodec": zlib.decompress,
    "org.apache.hadoop.io.compress.DeflateCodec": zlib.decompress,
    "org.apache.hadoop.io.compress.GzipCodec": gzip.decompress,
    "org.apache.hadoop.io.compress.BZip2Codec": bz2.decompress,
}

_RECORD_HEADER_BYTES = 8
_WHOLE_FILE_BYTES = 2**31
_READ_AHEAD_BYTES = 1 << 20
_RUN_BYTES = 100 << 10
_RUNS_PER_BATCH = 16
# A record's position stores its index within the run in this many low bits, and the run's byte offset above them.
_RUN_BITS = 24


class Header(NamedTuple):
    key_class: str
    value_class: str
    codec: str | None
    in_blocks: bool
    sync: bytes


# Encode serializes a batch to binary keys and values; Decode deserializes them into batch columns.
Encode = Callable[[pa.RecordBatch], tuple[pa.Array, pa.Array]]
Decode = Callable[[Header, pa.Array, pa.Array], dict[str, pa.Array]]


def is_sequence_file(file: HadoopPath) -> bool:
    return file.read_bytes(len(MAGIC)) == MAGIC


def read_header(file: HadoopPath) -> Header:
    return _parse_header(file.read_bytes(_READ_AHEAD_BYTES), file.uri)


def read_sequence_files(
    spark: SparkSession, path: str, decode: Decode, schema: str, prefix: str = ""
) -> DataFrame:
    """Read records and `decode` them into `schema`, adding `file_name` and a `pos` that increases within each file.

    Only files whose names start with `prefix` are read. Partitions and their rows are in file name order.
    """
    root = HadoopPath(spark, path)
    files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter=f"{prefix}*")
        .where(col("length") > 0)
    )
    # If Arrow cannot open the files for range reads, fall back to loading whole files through Spark.
    split_bytes, content_cols = (
        (SPLIT_BYTES.of(spark), [])
        if _arrow_can_open(root)
        else (_WHOLE_FILE_BYTES, ["content"])
    )
    splits = files.selectExpr(
        "path",
        f"explode(sequence(0, length - 1, {split_bytes})) AS start",
        *content_cols,
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(root.total_bytes() / SPLIT_BYTES.of(spark)),
    )

    def read_splits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for split in batch.to_pylist():
            uri, start = split["path"], split["start"]
            with (
                pa.BufferReader(split["content"]) if content_cols else _open(uri)
            ) as file:
                header = _parse_header(file.read(_READ_AHEAD_BYTES), uri)
                runs = _read_split_runs(file, header, start, split_bytes)
                while chunk := list(islice(runs, _RUNS_PER_BATCH)):
                    keys, values, positions = map(pa.concat_arrays, zip(*chunk))
                    file_names = pa.repeat(uri.rpartition("/")[2], len(positions))
                    yield pa.record_batch(
                        {
                            **decode(header, keys, values),
                            "file_name": file_names,
                            "pos": positions,
                        }
                    )

    sorted_splits = splits.repartitionByRange(
        num_partitions, "path", "start"
    ).sortWithinPartitions("path", "start")
    return map_batches(
        sorted_splits, read_splits, f"{schema}, file_name string, pos bigint"
    )


def write_sequence_files(
    df: DataFrame, path: str, key_class: str, value_class: str, encode: Encode
) -> None:
    """Write one uncompressed SequenceFile per partition to a new directory at `path`.

    Spark's text writer produces a valid SequenceFile when the sync marker is its line separator. Using it
    reuses Spark's commit protocol and file system support.
    """
    sync_marker = secrets.token_urlsafe(SYNC_LENGTH)[:SYNC_LENGTH]
    uncompressed_without_metadata = struct.pack(">??i", False, False, 0)
    class_names = encode_texts(pa.array([key_class, value_class])).to_pylist()
    header = b"".join([MAGIC, *class_names, uncompressed_without_metadata])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"run": [header]})
        yield from (
            pa.record_batch({"run": _encode_runs(*encode(batch))}) for batch in batches
        )

    runs = map_arrow_partitions(df, encode_partition, "run binary").select(
        col("run").cast("string")
    )
    runs.write.text(path, compression="none", lineSep=sync_marker)


def _encode_runs(keys: pa.Array, values: pa.Array) -> pa.Array:
    key_lengths = pc.binary_length(keys).to_numpy()
    record_lengths = key_lengths + pc.binary_length(values).to_numpy()
    records = concat_binary_columns(
        to_big_endian(record_lengths), to_big_endian(key_lengths), keys, values
    )
    bounds = [0, *(run.stop for run in chunk_by_cost(record_lengths, _RUN_BYTES))]
    return concat_binary_columns(concat_binary_segments(records, bounds), SYNC_ESCAPE)


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
    return fs.open_input_file(path)


def _arrow_can_open(path: HadoopPath) -> bool:
    sample_file = path.first_data_file()
    try:
        if sample_file is not None:
            _open(sample_file.uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _parse_header(content: bytes, uri: str) -> Header:
    stream = io.BytesIO(content)
    if stream.read(len(MAGIC)) != MAGIC:
        raise InputError(f"{uri} is not a sequence file")
    key_class = read_text(stream)
    value_class = read_text(stream)
    is_compressed, is_block_compressed = stream.read(2)
    codec = read_text(stream) if is_compressed else None
    if codec is not None and codec not in CODECS:
        raise InputError(f"{uri} is compressed with {codec}, which is not supported")
    for _ in range(2 * int.from_bytes(stream.read(4))):
        read_text(stream)
    return Header(
        key_class,
        value_class,
        codec,
        bool(is_block_compressed),
        stream.read(SYNC_LENGTH),
    )


def _read_split_runs(
    file: pa.NativeFile, header: Header, start: int, length: int
) -> Iterator[list[pa.Array]]:
    """Yield keys, values and positions for each run whose sync marker starts within the split.

    The last run may extend past the end of the split.
    """
    file.seek(start)
    buffer = bytearray(file.read(length))
    while buffer.find(header.sync, length) < 0 and (
        chunk := file.read(_READ_AHEAD_BYTES)
    ):
        buffer += chunk
    sync_pos = buffer.find(header.sync)
    while 0 <= sync_pos < length:
        next_pos = buffer.find(header.sync, sync_pos + SYNC_LENGTH)
        if run := bytes(
            buffer[
                sync_pos
                + SYNC_LENGTH : next_pos - len(SYNC_ESCAPE) if next_pos >= 0 else None
            ]
        ):
            keys, values = (
                _parse_block_records(run, header)
                if header.in_blocks
                else _parse_uncompressed_records(run, header)
            )
            yield [
                keys,
                values,
                pa.array(np.arange(len(keys)) + ((start + sync_pos) << _RUN_BITS)),
            ]
        sync_pos = next_pos


def _parse_uncompressed_records(
    run: bytes, header: Header
) -> tuple[pa.Array, pa.Array]:
    """Parse a run without block compression. Each record consists of record length, key length, key and value."""
    record_starts = _find_record_offsets(run)
    key_lengths = sliding_window_view(np.frombuffer(run, np.uint8), 4)[
        record_starts + 4
    ].view(">u4")[:, 0]
    key_starts = record_starts + _RECORD_HEADER_BYTES
    bounds = np.append(
        np.column_stack([record_starts, key_starts, key_starts + key_lengths]), len(run)
    )
    if (np.diff(bounds) < 0).any():
        raise InputError("a sequence file is damaged")
    fields = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(run)],
    )
    keys, values = (fields[field_index::3].cast(pa.binary()) for field_index in (1, 2))
    return keys, (
        pa.array(map(CODECS[header.codec], values.to_pylist()), pa.binary())
        if header.codec
        else values
    )


def _find_record_offsets(run: bytes) -> np.ndarray:
    """Return the byte offset of each record in a run.

    Fixed-length records, such as dense vectors, take a vectorized fast path. Others are scanned sequentially.
    """
    stride = _RECORD_HEADER_BYTES + int.from_bytes(run[:4])
    if (
        len(run) % stride == 0
        and (
            np.frombuffer(run, np.uint8).reshape(-1, stride)[:, :4] == list(run[:4])
        ).all()
    ):
        return np.arange(0, len(run), stride)
    offsets, offset = [], 0
    while offset < len(run):
        offsets.append(offset)
        offset += _RECORD_HEADER_BYTES + int.from_bytes(run[offset : offset + 4])
    if offset > len(run):
        raise InputError("a sequence file is truncated or damaged")
    return np.array(offsets)


def _parse_block_records(run: bytes, header: Header) -> tuple[pa.Array, pa.Array]:
    """Parse a block: a record count, then compressed buffers of key lengths, keys, value lengths and values."""
    stream = io.BytesIO(run)
    num_records = read_vint(stream)

    def read_column() -> pa.Array:
        lengths, content = (
            io.BytesIO(CODECS[header.codec](stream.read(read_vint(stream))))
            for _ in range(2)
        )
        return pa.array(
            [content.read(read_vint(lengths)) for _ in range(num_records)], pa.binary()
        )

    return read_column(), read_column()
