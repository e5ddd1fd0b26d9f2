"""Score rows against named weight vectors, choosing the execution strategy by the size of the weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowloom.cluster.sizes import measure_size_bytes, collect_up_to
from rowloom.cluster.tasks import map_batches
from rowloom.errors import ShapeError
from rowloom.functions.vectors import (
    UNROLLED_DOT_WIDTH,
    dense_dot,
    element_terms,
    typed_literal,
    sparse_dot,
    sum_of_products,
)
from rowloom.functions.weights import WeightSet
from rowloom.limits import BROADCAST_BYTES, DOUBLE_BYTES
from rowloom.matrix import RowMatrix
from rowloom.operators.layout import to_dense, to_sparse

SCORE_FIELDS = "name string, score double"

# Dense weights with at most this many values are inlined as a query plan literal and need no Python worker.
_MAX_INLINED_NUMBERS = 4096
_NAME_ALLOWANCE_BYTES = 4096

# Maps a batch of rows, its rows-by-names score matrix and the names to an output batch.
Kernel = Callable[[pa.RecordBatch, np.ndarray, pa.Array], pa.RecordBatch]


class Scorer:
    """Scores matrices with the layout and width of `like` against a set of weight vectors.

    Weights within the broadcast limit are broadcast, and rows are scored without a shuffle.
    Larger sets are partitioned into bands and equi-joined with the rows. If the weights have an
    `intercept` label, it is added to their scores.
    """

    def __init__(self, weights: RowMatrix, like: RowMatrix):
        if weights.width != like.width:
            raise ShapeError(
                f"the weights are {weights.width} wide, but the matrix is {like.width} wide"
            )
        intercept = col("intercept") if "intercept" in weights.labels else lit(0.0)
        weights = weights.keep("name", intercept.alias("intercept"))
        if weights.layout is not like.layout:
            weights = to_sparse(weights) if like.is_sparse else to_dense(weights)
        self._weights = weights
        self._limit = BROADCAST_BYTES.of(weights.spark)
        # Skip measuring the size when there are few enough vectors to fit even if fully populated.
        max_vector_bytes = (
            DOUBLE_BYTES * (2 if weights.is_sparse else 1) * weights.width
            + _NAME_ALLOWANCE_BYTES
        )
        self._few = collect_up_to(weights.rows, self._limit // max_vector_bytes)
        self._bytes = (
            measure_size_bytes(weights.rows) if self._few is None else self._few.nbytes
        )

    @property
    def is_broadcast(self) -> bool:
        return self._bytes <= self._limit

    def first_name(self) -> str | None:
        """Return the first weight name in sort order, or None if there are no weights."""
        if self.is_broadcast:
            return min(self._table["name"].to_pylist(), default=None)
        return self._weights.rows.agg(F.min("name")).first()[0]

    def all_scores(self, matrix: RowMatrix) -> DataFrame:
        """Return each record's labels with one `name` and `score` per weight vector."""
        if not self.is_broadcast:
            return self._by_join(matrix)
        can_unroll = not matrix.is_sparse and matrix.width <= UNROLLED_DOT_WIDTH
        if can_unroll and len(self._table) * matrix.width <= _MAX_INLINED_NUMBERS:
            return self._inlined(matrix)
        labels = matrix.labels

        def flatten_scores(
            batch: pa.RecordBatch, scores: np.ndarray, names: pa.Array
        ) -> pa.RecordBatch:
            row_indices, name_indices = np.indices(scores.shape).reshape(2, -1)
            label_columns = {label: batch[label].take(row_indices) for label in labels}
            return pa.record_batch(
                {
                    **label_columns,
                    "name": names.take(name_indices),
                    "score": scores.ravel(),
                }
            )

        return self.in_tasks(matrix, flatten_scores, SCORE_FIELDS)

    def in_tasks(self, matrix: RowMatrix, kernel: Kernel, fields: str) -> DataFrame:
        """Apply `kernel` to each scored batch to produce the matrix's labels and `fields`. Requires `is_broadcast`."""
        broadcast_weights = self._shared

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return (
                kernel(rows, scores, broadcast_weights.value.names)
                for rows, scores in broadcast_weights.value.score(batch)
            )

        label_fields = [matrix.rows.schema[label] for label in matrix.labels]
        return map_batches(
            matrix.rows,
            score_batch,
            StructType([*label_fields, *StructType.fromDDL(fields)]),
        )

    @cached_property
    def _table(self) -> pa.Table:
        return self._weights.rows.toArrow() if self._few is None else self._few

    @cached_property
    def _shared(self) -> Broadcast:
        return self._weights.spark.sparkContext.broadcast(
            WeightSet(self._table, self._weights.width)
        )

    def _inlined(self, matrix: RowMatrix) -> DataFrame:
        # Extract elements into columns first, so they are read once per record instead of once per record and name.
        element_cols = [f"_x{position}" for position in range(matrix.width)]
        element_exprs = [
            f"{term} AS {col_name}"
            for term, col_name in zip(element_terms("vec", matrix.width), element_cols)
        ]
        weights_literal = typed_literal(
            self._table.to_pylist(),
            "array<struct<name:string,intercept:double,vec:array<double>>>",
        )
        exploded_weights = inline(weights_literal).alias(
            "name", "_intercept", "_weights"
        )
        pairs_df = matrix.rows.selectExpr("*", *element_exprs).select(
            "*", exploded_weights
        )
        score = sum_of_products(element_cols, element_terms("_weights", matrix.width))
        return pairs_df.select(
            *matrix.labels, "name", (score + col("_intercept")).alias("score")
        )

    def _by_join(self, matrix: RowMatrix) -> DataFrame:
        """Score with an equi-join. Each join key pairs a row block with a weight band that fits the broadcast limit."""
        weights = self._weights
        num_bands = math.ceil(self._bytes / self._limit)
        num_blocks = int(matrix.spark.conf.get("spark.sql.shuffle.partitions"))
        if matrix.is_sparse:
            matrix = to_sparse(matrix)
            weights = to_sparse(weights)
            vector = map_from_entries("entries")
            score = sparse_dot(col("entries"), col("_weights"))
        else:
            vector = col("vec")
            score = dense_dot("vec", "_weights", matrix.width)
        replicated_rows_df = matrix.rows.select(
            "*",
            pmod(
                xxhash64(spark_partition_id(), *matrix.layout.fields), lit(num_blocks)
            ).alias("_block"),
            explode(sequence(lit(0), lit(num_bands - 1))).alias("_band"),
        )
        replicated_weights_df = weights.rows.select(
            "name",
            col("intercept").alias("_intercept"),
            vector.alias("_weights"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias("_block"),
            pmod(xxhash64("name"), lit(num_bands)).alias("_band"),
        )
        pairs_df = replicated_rows_df.join(
            replicated_weights_df.hint("merge"), ["_block", "_band"]
        )
        return pairs_df.select(
            *matrix.labels, "name", (score + col("_intercept")).alias("score")
        )
