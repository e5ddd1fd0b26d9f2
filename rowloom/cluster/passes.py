"""Aggregation passes over a matrix, in which each task reduces its partition to one small summary.

Rows are never shuffled. Summaries are merged by tree aggregation, with the depth chosen from their count and
size to bound the number of bytes that any single process receives.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from rowloom.cluster.tasks import map_batches, map_arrow_partitions
from rowloom.limits import DOUBLE_BYTES, require_fits_in_task_memory

Summary = TypeVar("Summary")

TASKS_PER_CORE = 2
_MAX_FAN_IN = 256
_MAX_MERGED_BYTES = 256 << 20


def tree_aggregate(
    frame: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    numbers: int,
) -> Summary | None:
    """Summarise each batch and merge the results, or return None if there are no rows.

    `numbers` is the approximate size of one summary, in doubles.
    """
    return _reduce_partitions(
        frame,
        lambda batches: _merge_all(merge, map(summarise, batches)),
        merge,
        numbers,
    )


class BlockCache:
    """Rows cached on the executors as precomputed NumPy blocks, for iterative solvers."""

    def __init__(self, blocks: DataFrame):
        self._blocks = self._tasks = blocks

    def accumulate(
        self,
        add_block: Callable[[Any, np.ndarray, np.ndarray], None],
        operand: np.ndarray,
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Call `add_block(block, operand, total)` on every block and return the sum of the partition totals."""
        spark = self._blocks.sparkSession
        require_fits_in_task_memory(spark, operand.size, "the operand of a pass")
        broadcast_operand = spark.sparkContext.broadcast(operand)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch["payload"]:
                    add_block(
                        pickle.loads(block.as_buffer()), broadcast_operand.value, total
                    )
            return total

        try:
            total = _reduce_partitions(
                self._tasks, sum_partition, operator.iadd, math.prod(shape)
            )
        finally:
            broadcast_operand.destroy()
        # Each task returns a full-size array, so coalesce to a few tasks per core once the blocks are cached.
        self._tasks = self._blocks.coalesce(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return np.zeros(shape) if total is None else total


@contextmanager
def cached_blocks(
    frame: DataFrame, to_block: Callable[[pa.RecordBatch], Any]
) -> Iterator[BlockCache]:
    """Convert each batch with `to_block` and cache it. On executor loss, blocks are recomputed from lineage."""
    blocks = map_batches(
        frame, lambda batch: [_serialize_to_batch(to_block(batch))], "payload binary"
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield BlockCache(blocks)
    finally:
        blocks.unpersist()


def _reduce_partitions(
    frame: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Summary | None],
    merge: Callable[[Summary, Summary], Summary],
    numbers: int,
) -> Summary | None:
    require_fits_in_task_memory(frame.sparkSession, numbers, "the summary of a pass")

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarise(batches)
        if summary is not None:
            yield _serialize_to_batch(summary)

    summaries = map_arrow_partitions(frame, summarise_partition, "payload binary")
    fan_in = min(
        _MAX_FAN_IN, max(2, _MAX_MERGED_BYTES // max(1, numbers * DOUBLE_BYTES))
    )
    num_partitions = summaries.rdd.getNumPartitions()
    if num_partitions <= fan_in:
        return _merge_all(
            merge,
            (
                pickle.loads(payload.as_buffer())
                for payload in summaries.toArrow()["payload"]
            ),
        )

    def merge_non_null(*pair: Summary | None) -> Summary | None:
        return _merge_all(merge, (summary for summary in pair if summary is not None))

    # The DataFrame API has no equivalent of treeAggregate.
    return summaries.rdd.map(lambda row: pickle.loads(row.payload)).treeAggregate(
        None,
        merge_non_null,
        merge_non_null,
        depth=math.ceil(math.log(num_partitions, fan_in)),
    )


def _merge_all(
    merge: Callable[[Summary, Summary], Summary], summaries: Iterator[Summary]
) -> Summary | None:
    return reduce(merge, summaries, next(summaries, None))


def _serialize_to_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "payload": pa.array(
                [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary()
            )
        }
    )
