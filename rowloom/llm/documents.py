"""Shared document column expressions, and helpers that join operator decisions back to full documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
)

from rowloom.cluster.scratch import materialize_with_count
from rowloom.cluster.sizes import measure_size_bytes
from rowloom.limits import BROADCAST_BYTES


def id_column() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_column() -> Column:
    return sanitize_text(col("text")).alias("text")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(id_column(), text_column())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_bytes(text: Column) -> Column:
    return unhex(sha2(text, 256))


def row_key(content_hash: Column) -> Column:
    """Build a join key from the document id and content hash, so joins also work on null and duplicate ids."""
    return struct(id_column(), content_hash.alias("content")).alias("key")


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to a materialized table with one row per `key`, nesting documents in `doc` to avoid name collisions.

    Decisions are broadcast if they fit within the broadcast limit. Otherwise both sides are shuffled by the key,
    which includes the id so that duplicate texts are distributed evenly.
    """
    can_broadcast = measure_size_bytes(
        decisions.select("*", "key.*").drop("key")
    ) <= BROADCAST_BYTES.of(docs.sparkSession)
    nested_docs = docs.select(struct("*").alias("doc"), key)
    return nested_docs.join(
        broadcast(decisions) if can_broadcast else decisions.hint("merge"), "key", how
    )


def filter_kept_documents(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Filter `docs` to the rows marked as kept in `decisions`, which has a `key` and a `kept` flag for every row.

    Rows with the same key are deduplicated, keeping the one whose JSON representation sorts first.
    """
    key_stats = decisions.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys, num_keys_to_dedup = materialize_with_count(
        key_stats.where("rows > 1 OR NOT kept"), "contested", col("kept")
    )
    kept_docs = join_decisions(docs, key, affected_keys, "anti").select("doc")
    if num_keys_to_dedup:
        duplicates = join_decisions(docs, key, affected_keys.where("kept"), "semi")
        kept_docs = kept_docs.union(
            duplicates.groupBy("key").agg(min_by("doc", to_json("doc"))).drop("key")
        )
    return kept_docs.select("doc.*")
