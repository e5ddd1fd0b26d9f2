"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition is a leaf with one sorted run, containing an entry per distinct text. At each level of a
binomial tree, nodes whose ids differ only in their lowest bits share a parent, which merges their runs and
keeps the smallest identifier for each text. The digest only orders the entries: two entries are duplicates
if their SHA-256 and length also match.

Runs are partitioned into segments by digest range, and the ranges narrow as the node count falls. The root
therefore has the same parallelism as the leaves, and a text with a billion copies is still one entry per node.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from rowloom.cluster.scratch import materialize
from rowloom.llm.documents import (
    id_column,
    filter_kept_documents,
    row_key,
    sha256_bytes,
    text_column,
)
from rowloom.llm.joins import skew_join_groups

Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    level_bits: int = 4,
    segment_entries: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept`, and the `text_sha256` of its normalised text.

    Exactly one row per duplicate group is kept: the one with the smallest or largest id, even if that row is
    itself duplicated. Null ids rank last. Null and empty texts are treated as equal.

    Each parent merges the runs of `2 ** level_bits` nodes, in segments of about `segment_entries` entries.
    """
    if keep not in ("smallest", "largest") or level_bits < 1 or segment_entries < 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and the sizes of the tree positive"
        )
    rows = materialize(_hash_rows(docs, normalize, keep), "digests")
    partition_stats = (
        rows.groupBy("node")
        .count()
        .agg(F.max("node"), F.max("count"), F.sum("count"))
        .first()
    )
    max_node_id, max_node_rows, total_rows = (stat or 0 for stat in partition_stats)

    range_bits = (max_node_rows // segment_entries).bit_length()
    runs = _build_leaf_runs(rows, range_bits)
    while max_node_id:
        max_node_id = max_node_id >> level_bits
        max_node_rows = min(max_node_rows << level_bits, total_rows)
        next_range_bits = (max_node_rows // segment_entries).bit_length()
        runs = _merge_siblings(
            _split_segments(runs, range_bits, next_range_bits), level_bits
        )
        range_bits = next_range_bits
    # Use `inline_outer`: with `inline`, Spark adds an empty-run filter that recomputes the last merge for every entry.
    groups = materialize(
        runs.select(inline_outer("run")).where("copies > 1"), "duplicate-groups"
    )

    canonical = coalesce("winner", "identifier")
    return skew_join_groups(
        rows, groups, "content", "copies", total_rows, "left"
    ).select(
        "identifier.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical == col("identifier")).alias("kept"),
        lower(F.hex("content.sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    decisions = find_exact_duplicates(docs, normalize, keep).select(
        row_key(unhex("text_sha256")), "kept"
    )
    return filter_kept_documents(
        docs, row_key(sha256_bytes(_normalized_text(normalize))), decisions
    )


def _normalized_text(normalize: Normalizer | None) -> Column:
    return normalize(text_column()) if normalize else text_column()


def _digest(text: Column) -> Column:
    return shiftrightunsigned(xxhash64(text), 1)


def _range(digest: Column, bits: int) -> Column:
    return shiftright(digest, 63 - bits)


def _hash_rows(docs: DataFrame, normalize: Normalizer | None, keep: str) -> DataFrame:
    """Compute each row's leaf node, content key and unique identifier. The row to keep has the smallest identifier."""
    doc_id, text = col("doc_id"), col("text")
    content = [
        _digest(text).alias("digest"),
        sha256_bytes(text).alias("sha256"),
        octet_length(text).alias("length"),
    ]
    rank = doc_id if keep == "smallest" else bitwise_not(doc_id)
    sort_keys = [
        doc_id.isNull().alias("unnamed"),
        rank.alias("rank"),
        monotonically_increasing_id().alias("row"),
    ]
    return docs.select(id_column(), _normalized_text(normalize).alias("text")).select(
        spark_partition_id().alias("node"),
        struct(*content).alias("content"),
        struct(*sort_keys, doc_id).alias("identifier"),
    )


def _build_leaf_runs(rows: DataFrame, range_bits: int) -> DataFrame:
    entries = rows.groupBy("node", "content").agg(
        F.min("identifier").alias("winner"), count("*").alias("copies")
    )
    segments = entries.groupBy(
        "node", _range(col("content.digest"), range_bits).alias("range")
    )
    return segments.agg(
        sort_array(collect_list(struct("content", "winner", "copies"))).alias("run")
    )


def _split_segments(
    runs: DataFrame, range_bits: int, next_range_bits: int
) -> DataFrame:
    num_splits = 1 << (next_range_bits - range_bits)

    def build_segment(range_id: Column) -> Column:
        run = F.filter(
            "run",
            lambda entry: _range(entry["content"]["digest"], next_range_bits)
            == range_id,
        )
        return struct(range_id.alias("range"), run.alias("run"))

    start = col("range") * num_splits
    return runs.select(
        "node",
        inline(transform(sequence(start, start + num_splits - 1), build_segment)),
    ).where(size("run") > 0)


def _merge_siblings(runs: DataFrame, level_bits: int) -> DataFrame:
    """Merge one level of the tree. The JVM's sort detects and merges presorted runs, so this is a k-way merge."""
    parents = runs.groupBy(shiftright("node", level_bits).alias("node"), "range")
    merged = parents.agg(sort_array(flatten(collect_list("run"))).alias("run"))
    run, starts = col("run"), col("starts")

    def is_group_start(position: Column) -> Column:
        return ~get(run, position)["content"].eqNullSafe(
            get(run, position - 1)["content"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        duplicates = F.slice(
            run, start + 1, coalesce(get(starts, group_index + 1), size(run)) - start
        )
        group_size = aggregate(
            duplicates, lit(0).cast("bigint"), lambda acc, entry: acc + entry["copies"]
        )
        return get(run, start).withField("copies", group_size)

    with_starts = merged.withColumn(
        "starts", F.filter(sequence(lit(0), size(run) - 1), is_group_start)
    )
    return with_starts.select(
        "node", "range", transform(starts, merge_group).alias("run")
    )
