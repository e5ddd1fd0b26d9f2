"""Store tokenized documents as length-delimited binary records, with an index for random access.

A dataset directory contains `records/`, with shards in the `framing` format, and the Parquet table `index/`.
Reading the shards in filename order yields documents by ascending id. Tasks open shards through Arrow, so the
directory can be on a mounted file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.cluster.tasks import map_batches, map_arrow_partitions
from rowloom.llm.batches import (
    lengths_to_offsets,
    configure_arrow_batch_size,
    slice_bounds,
    slices,
)
from rowloom.llm.documents import select_id_and_text
from rowloom.llm.framing import frame_record, read_record
from rowloom.llm.token_ids import TOKEN, TokenIds, read_tokenizer, token_ids_field
from rowloom.llm.tokenizing import BatchEncoder
from rowloom.sources.output import staged_output

_INDEX_ENTRY_SCHEMA = "doc_id bigint, task int, shard string, offset bigint, length bigint, start bigint, n_tokens bigint"


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each row, append `end_id` if given, and write one record per row to a new directory.

    An empty or null text yields only the end id. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. A shard is closed soon after it reaches `shard_bytes`. The directory is committed
    atomically, and task retries are idempotent.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    encoder = spark.sparkContext.broadcast(
        BatchEncoder(read_tokenizer(spark, tokenizer_path))
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staged_output(spark, path) as output:
        folder = f"{output.data_path}/records"
        HadoopPath(spark, folder).make_folder()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            writer = _ShardWriter(folder, TaskContext.get().partitionId(), shard_bytes)
            for rows in (rows for batch in batches for rows in slices(batch)):
                yield writer.append(
                    rows["doc_id"],
                    _append_end_token(encoder.value.encode(rows["text"]), end_id),
                )
            writer.finish_shard()

        entries = materialize(
            map_arrow_partitions(sorted_docs, write_partition, _INDEX_ENTRY_SCHEMA),
            "record-entries",
        )
        _with_global_offsets(entries).write.parquet(f"{output.data_path}/index")
        delete_scratch_tables(entries)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index: `doc_id`, `shard`, byte `offset` and `length`, global token offset `start`, `n_tokens`."""
    return spark.read.parquet(f"{path}/index")


def read_shuffled_index(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return the index in a pseudorandom order fixed by `seed`. Reading records by it avoids shuffling token data."""
    return read_index(spark, path).orderBy(
        xxhash64("doc_id", "start", lit(seed)), "start"
    )


def read_token_records(
    spark: SparkSession, path: str, index: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Read the records listed in `index`, in that order, or all records by default.

    Returns `doc_id`, `start`, `n_tokens` and `token_ids`. Every checksum is verified, and a corrupt record fails
    the job.
    """
    folder = HadoopPath(spark, f"{path}/records").uri

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for entries in (
            batch[bounds] for bounds in slice_bounds(batch["length"].to_numpy())
        ):
            doc_ids, sequences = zip(*_fetch_records(folder, entries))
            lengths = [len(ids) for ids in sequences]
            tokens = TokenIds(
                np.concatenate(sequences, dtype=TOKEN), lengths_to_offsets(lengths)
            )
            columns = [
                pa.array(doc_ids, pa.int64()),
                entries["start"],
                pa.array(lengths),
                tokens.column(packed),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )

    index_df = (read_index(spark, path) if index is None else index).select(
        "shard", "offset", "length", "start"
    )
    return map_batches(
        index_df,
        read_batch,
        f"doc_id bigint, start bigint, n_tokens bigint, {token_ids_field(packed)}",
    )


class _ShardWriter:
    """Writes the shards of one task. Each shard goes to a temporary file that is renamed once complete."""

    def __init__(self, folder: str, task: int, shard_bytes: int):
        self._files, self._folder = _resolve_filesystem(folder)
        self._task, self._shard_bytes = task, shard_bytes
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream: pa.NativeFile | None = None
        self._shards = self._tokens = 0

    @property
    def _name(self) -> str:
        return f"part-{self._task:07d}-{self._shards:05d}.records"

    def append(self, doc_ids: pa.Array, tokens: TokenIds) -> pa.RecordBatch:
        """Write one record per document and return their index entries, with `start` relative to this task."""
        sequences = np.split(tokens.ids, tokens.offsets[1:-1])
        frames = [
            frame_record(doc_id, _downcast_ids(ids))
            for doc_id, ids in zip(doc_ids.to_pylist(), sequences)
        ]
        if self._stream is None:
            self._stream = self._files.open_output_stream(self._draft)
        offsets = self._stream.tell() + lengths_to_offsets(
            [len(frame) for frame in frames]
        )
        self._stream.write(b"".join(frames))
        entries = {
            "doc_id": doc_ids,
            "task": np.full(len(frames), self._task, np.int32),
            "shard": pa.repeat(self._name, len(frames)),
            "offset": offsets[:-1],
            "length": np.diff(offsets),
            "start": self._tokens + tokens.offsets[:-1],
            "n_tokens": np.diff(tokens.offsets),
        }
        self._tokens += len(tokens.ids)
        if offsets[-1] >= self._shard_bytes:
            self.finish_shard()
        return pa.record_batch(entries)

    def finish_shard(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._files.move(self._draft, f"{self._folder}/{self._name}")
            self._stream, self._shards = None, self._shards + 1


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use `s3a://` for S3."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _append_end_token(tokens: TokenIds, end_id: int | None) -> TokenIds:
    if end_id is None:
        return tokens
    return TokenIds(
        np.insert(tokens.ids, tokens.offsets[1:], end_id),
        tokens.offsets + np.arange(len(tokens.offsets)),
    )


def _downcast_ids(ids: np.ndarray) -> np.ndarray:
    return ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert `start` from a task-relative to a global token offset, using a broadcast table with one row per task."""
    totals = entries.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    offsets = totals.select(
        "task",
        (F.sum("tokens").over(Window.orderBy("task")) - col("tokens")).alias("earlier"),
    )
    shifted = entries.join(broadcast(offsets), "task").withColumn(
        "start", col("start") + col("earlier")
    )
    return shifted.drop("task", "earlier")


def _fetch_records(
    folder: str, entries: pa.RecordBatch
) -> list[tuple[int | None, np.ndarray]]:
    """Fetch the records for `entries`, preserving order. Contiguous records in a shard are coalesced into one read."""
    fs, root = _resolve_filesystem(folder)
    order = pc.sort_indices(
        entries, [("shard", "ascending"), ("offset", "ascending")]
    ).to_numpy()
    shards, offsets, lengths = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("shard", "offset", "length")
    )
    records = {}
    for shard, group in groupby(order, shards.__getitem__):
        rows = np.fromiter(group, np.intp)
        gaps = np.flatnonzero(np.diff(offsets[rows]) != lengths[rows[:-1]]) + 1
        with fs.open_input_file(f"{root}/{shard}") as file:
            for contiguous_rows in np.split(rows, gaps):
                stream = io.BytesIO(
                    file.read_at(
                        lengths[contiguous_rows].sum(), offsets[contiguous_rows[0]]
                    )
                )
                records.update((row, read_record(stream)) for row in contiguous_rows)
    return [records[row] for row in range(entries.num_rows)]
