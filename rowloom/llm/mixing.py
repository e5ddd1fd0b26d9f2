"""Mix sources to target weights by weighted fair queueing. Only DataFrame functions are used.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish time is the
cumulative word count of its queue, including the document itself, divided by the source's weight. The queues
are merged by finish time and truncated at the budget, so every prefix of the mix also has the target proportions.
When a source is exhausted, its share is redistributed to the others.

Text is never shuffled. Both sorts are range-partitioned and move only a few numbers per document, so a source
that holds most of the corpus does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rowloom.cluster.scratch import materialize
from rowloom.llm.documents import join_decisions, row_key, text_column
from rowloom.llm.joins import skew_join_groups
from rowloom.llm.ordering import with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixResult:
    """The allocation and schedule computed by `mix_sources`."""

    _docs: DataFrame
    _allocation: DataFrame
    _schedule: DataFrame

    @property
    def allocation(self) -> DataFrame:
        """One row per input row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and words `taken`."""
        taken = (col("copies") * col("size")).alias("taken")
        return self._allocation.select(
            "key.doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            "copies",
            taken,
        )

    @property
    def schedule(self) -> DataFrame:
        """One row per sampled copy: `doc_id`, `source`, `epoch`, `size` and the cumulative word count `mixed_size`."""
        return self._schedule.select("doc_id", "source", "epoch", "size", "mixed_size")

    def documents(self) -> DataFrame:
        """Return the sampled input rows with all columns unchanged, repeated once per sampled copy."""
        copies = materialize(
            self._allocation.where("copies > 0").select("key", "copies").distinct(),
            "copies",
        )
        sampled = join_decisions(self._docs, _key(), copies, "inner")
        return sampled.select("doc", explode(sequence(lit(1), "copies"))).select(
            "doc.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample `budget_share` times the total word count of `docs`, split by weight across its `source` values.

    If `weights` is a mapping, unlisted sources are excluded. If it is a sequence, the weights are assigned
    round-robin to the sources in code point order. Null is treated as a separate source and sorts last.

    No document is sampled more than `max_epochs` times. Each source's `target` is capped accordingly, and the
    excess is redistributed. Documents are never split, so a source can miss its target by about one document.
    Documents without words are never sampled. The result depends only on the rows and the seed. Null ids pass
    through, and rows with the same id, source and text are sampled equally often.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    queue = struct(_source().isNull().alias("unnamed"), _source()).alias("queue")
    size = regexp_count(text_column(), lit(_WORD)).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select(_key(), queue, size).withColumn("lot", xxhash64("key", lit(seed))),
        "sizes",
    )
    sources = _compute_source_stats(doc_sizes, weights)
    total_rows, total_words = (
        total or 0 for total in sources.agg(F.sum("rows"), F.sum("source_size")).first()
    )
    budget = budget_share * total_words
    sources = materialize(_allocate_word_budget(sources, budget, max_epochs), "targets")

    queued = with_running_totals(
        doc_sizes, ["queue", "lot", "key"], words_so_far=col("size")
    )
    queued = skew_join_groups(
        materialize(queued, "queues"), sources, "queue", "rows", total_rows
    )
    queued = materialize(
        queued.withColumn("turns", _schedule_keys(max_epochs)), "turns"
    )

    exploded = queued.select(
        "key.doc_id", "queue.source", "size", posexplode("turns").alias("epoch", "turn")
    )
    schedule = with_running_totals(exploded, ["turn"], mixed_size=col("size")).where(
        col("mixed_size") <= budget
    )
    return MixResult(
        docs, queued.withColumn("copies", _count_scheduled_epochs(schedule)), schedule
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _key() -> Column:
    return row_key(xxhash64(text_column(), _source()))


def _compute_source_stats(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Compute each source's row count, word count and weight, and the total word count of preceding sources."""
    totals = doc_sizes.groupBy("queue").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    ordered = with_running_totals(
        totals, ["queue"], number=lit(1), words_through=col("source_size")
    )
    if isinstance(weights, Mapping):
        cases = (
            when(col("queue.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[
            ((col("number") - 1) % len(weights)).cast("int")
        ]
    words_before = col("words_through") - col("source_size")
    columns = [
        "queue",
        "rows",
        "source_size",
        weight.alias("weight"),
        words_before.alias("words_before"),
    ]
    return materialize(ordered.select(*columns), "sources")


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit of weight, capped at each source's capacity.

    Each source gives a candidate level, assuming that the sources that saturate before it are full and the others
    share the remaining budget. No candidate exceeds the true level, and the first unsaturated source's is exact.
    """
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    active_sources = sources.where(weight > 0)
    total_capacity = active_sources.agg(F.sum(capacity)).first()[0] or 0
    order_by = [try_divide(capacity, weight).desc(), "queue"]
    cumulative = with_running_totals(
        active_sources, order_by, open_weight=weight, open_capacity=capacity
    )
    level = cumulative.agg(
        F.max((budget - total_capacity + col("open_capacity")) / col("open_weight"))
    ).first()[0]
    return sources.withColumn(
        "target", least(weight * (level or 0.0), capacity.cast("double"))
    )


def _schedule_keys(max_epochs: int) -> Column:
    """Build a document's sort key for each epoch: its virtual finish time and a seeded hash as tie-breaker."""

    def epoch_key(epoch: Column) -> Column:
        cumulative_words = (
            epoch * col("source_size") + col("words_so_far") - col("words_before")
        )
        return struct((cumulative_words / col("weight")).alias("finish_time"), "lot")

    keys = transform(sequence(lit(0), lit(max_epochs - 1)), epoch_key)
    return when((col("weight") > 0) & (col("size") > 0), keys).otherwise(array())


def _count_scheduled_epochs(schedule: DataFrame) -> Column:
    """Count a document's epochs whose sort key is at or before the last key in the schedule."""
    last_key = schedule.agg(F.max("turn")).first()[0]
    if last_key is None:
        return lit(0)
    cutoff = struct(
        lit(last_key.finish_time).alias("finish_time"),
        lit(last_key.lot).cast("bigint").alias("lot"),
    )
    return F.size(F.filter("turns", lambda key: key <= cutoff))
