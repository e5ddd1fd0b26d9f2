"""Score documents for toxicity with a subword classifier trained on labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from rowloom.cluster.scratch import materialize, delete_scratch_tables
from rowloom.functions.vectors import typed_literal
from rowloom.llm.batches import map_texts
from rowloom.llm.documents import id_column, select_id_and_text
from rowloom.llm.subwords import SubwordClassifier, TrainingConfig, train_classifier

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    bytes_per_class: int = 16 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train on documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`. Text is the only feature.

    The model is fitted on full texts sampled by id hash, capped at `rows_per_class` texts and `bytes_per_class`
    total bytes per class. Null ids and other label values are ignored, rows are deduplicated, and an id with
    conflicting labels is treated as toxic. If either class is missing, the model predicts the smoothed fraction
    of toxic examples for every text, which is 0.5 for an empty training set.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("double").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy(id_column()).agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = doc_labels.withColumn("lot", xxhash64("doc_id", lit(config.seed)))
    clean, toxic = (
        doc_labels.where(col("toxic") == label).orderBy("lot").limit(rows_per_class)
        for label in (0, 1)
    )
    examples = select_id_and_text(docs).join(broadcast(clean.union(toxic)), "doc_id")
    examples = materialize(
        examples.select("lot", "text", "toxic").distinct(), "examples"
    )
    sample = examples.where(
        array_contains(
            _sample_keys_within_budget(examples, bytes_per_class), col("lot")
        )
    ).toArrow()
    delete_scratch_tables(examples)

    sample = sample.sort_by([("lot", "ascending"), ("text", "ascending")])
    return train_classifier(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(np.intp),
        config,
    )


def toxicity(text: Column, model: SubwordClassifier) -> Column:
    """Return the probability that the full text is toxic.

    Empty and null texts get the same score as texts that contain none of the model's subwords.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) per row, keeping null ids and duplicates."""
    scored = docs.select(id_column(), toxicity(col("text"), model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged. Does not trigger a shuffle."""
    return docs.where(toxicity(col("text"), model) < threshold)


def _sample_keys_within_budget(examples: DataFrame, bytes_per_class: int) -> Column:
    """Greedily select the sample keys (one per id), in ascending order, whose texts fit the per-class byte budget."""
    remaining_bytes = [bytes_per_class, bytes_per_class]
    selected_keys = []
    for key, label, size in sorted(
        examples.groupBy("lot", "toxic").agg(F.sum(octet_length("text"))).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(key)
    return typed_literal(selected_keys, "array<bigint>")
