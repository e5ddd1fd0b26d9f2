"""Near-duplicate detection with ProbMinHash signatures of weighted shingles, LSH banding and exact verification.

Texts are read twice and sketched once. Exact duplicates are collapsed into a single node before bucketing, and
only the texts of nodes that share a bucket are fetched again. `near_links` builds clusters from the buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from rowloom.cluster.scratch import (
    materialize,
    materialize_with_count,
    delete_scratch_tables,
)
from rowloom.llm.batches import map_slices
from rowloom.llm.documents import (
    join_decisions,
    filter_kept_documents,
    row_key,
    sha256_bytes,
    text_column,
)
from rowloom.llm.joins import skew_join_groups
from rowloom.llm.near_links import (
    NearDedupConfig,
    cluster_candidates,
    find_shared_buckets,
)
from rowloom.llm.probminhash import (
    band_keys,
    compute_signatures,
    compute_weighted_shingles,
)


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster (`class_id`), the cluster's row count (`class_size`) and a `kept` flag.

    A cluster is a connected component of the similarity graph, identified by its smallest id. Exactly one row with
    that id is kept, even if the row is duplicated. Null ids sort last. Words are split on whitespace and lowercased.
    Texts shorter than a shingle match only if their words are equal, so null and blank texts form one cluster.
    """
    return _assign_clusters(docs, config).drop("content")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_documents(
        docs,
        _key(),
        _assign_clusters(docs, config).select(row_key(col("content")), "kept"),
    )


def _assign_clusters(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    sketches, num_rows = materialize_with_count(
        _compute_sketches(docs, config), "sketches"
    )
    distinct_texts = sketches.groupBy("content").agg(
        F.min("identifier").alias("identifier"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members, num_members = materialize_with_count(
        find_shared_buckets(nodes, num_rows * config.bands), "bucket-members"
    )
    texts = _fetch_texts(
        docs, nodes.join(members.select("node").distinct(), "node", "semi")
    )
    roots = cluster_candidates(members, num_members, texts, config)
    delete_scratch_tables(members, texts)

    labelled = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = materialize(
        labelled.select("content", "identifier", "copies", "root"), "node-classes"
    )
    clusters = labelled.groupBy("root").agg(
        F.min("identifier").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = skew_join_groups(
        labelled.drop("identifier"), clusters, "root", "class_size", num_rows
    )
    assignments = materialize(assignments, "text-classes")
    delete_scratch_tables(nodes, labelled)
    return skew_join_groups(
        sketches.select("content", "identifier"),
        assignments,
        "content",
        "copies",
        num_rows,
    ).select(
        "identifier.doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("keeper") == col("identifier")).alias("kept"),
        "content",
    )


def _key() -> Column:
    return row_key(sha256_bytes(text_column()))


def _compute_sketches(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's `content` hash, LSH `buckets` and a unique `identifier` that sorts the row to keep first."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = compute_weighted_shingles(batch["text"], config.shingle_words)
        signatures = compute_signatures(shingles, config.bands * config.band_rows)
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32)
        buckets = pa.ListArray.from_arrays(
            offsets * config.bands, band_keys(signatures, config.bands).ravel()
        )
        return batch.drop_columns("text").append_column("buckets", buckets)

    schema = "doc_id bigint, content binary, buckets array<bigint>"
    sketches = map_slices(
        docs.select(_key(), text_column()).select("key.*", "text"), sketch_batch, schema
    )
    sort_keys = [
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("content").alias("tie"),
    ]
    identifier = struct(*sort_keys, monotonically_increasing_id().alias("row"))
    return sketches.withColumn("identifier", identifier).drop("doc_id")


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` with the `text` of its representative row."""
    keyed = nodes.select("*", "identifier.doc_id").select(
        row_key(col("content")), "node"
    )
    node_keys = materialize(keyed, "wanted")
    matched = join_decisions(
        docs.select("doc_id", text_column()), _key(), node_keys, "inner"
    )
    texts = materialize(matched.select("node", "doc.text").distinct(), "texts")
    delete_scratch_tables(node_keys)
    return texts
