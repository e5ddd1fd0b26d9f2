"""Cluster texts from their ProbMinHash LSH buckets without enumerating all pairs in a bucket.

1. Pick each bucket's most central text as its pivot. Texts with the same pivot form a star graph and are verified
   against the pivot. This links duplicate groups of any size with one comparison per duplicate.
2. A star is unresolved if its texts span several clusters, typically because they share a passage. Prune texts
   with too much weight on shingles unique to their own cluster, as they cannot match. This pruning is lossless.
3. Compare the remaining texts in tiles of bounded size, emitting only the edges that merge clusters.

No bucket is capped or skipped, so no match is lost between texts that share a band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rowloom.cluster.joins import salted_join
from rowloom.cluster.scratch import materialize_with_count, delete_scratch_tables
from rowloom.cluster.tasks import map_groups
from rowloom.functions.blocks import factorize
from rowloom.llm.batches import SLICE_ROWS, map_slices, offsets_to_segment_ids
from rowloom.llm.components import connected_components
from rowloom.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_weighted_shingles,
)

_LINKS_SCHEMA = "left bigint, right bigint"
_BLOCK_BYTES = 2 << 20
_SHINGLES_PER_PRODUCT = 4096
_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are linked if the probability Jaccard similarity of their shingles is at least `threshold`.

    With the defaults, the LSH false negative rate is 3e-6 at the threshold and 4e-13 at a similarity of 0.9.
    A tile compares two blocks of about `tile_texts` texts each, or fewer if the texts are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_texts: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )
        if not 0 < self.tile_texts <= SLICE_ROWS:
            raise ValueError(f"tile_texts must be from 1 to {SLICE_ROWS}")

    def links(self, shingles: Shingles, left: int, right: int) -> bool:
        return (
            probability_jaccard(shingles.of_text(left), shingles.of_text(right))
            >= self.threshold - _FLOAT64_TOLERANCE
        )


def find_shared_buckets(nodes: DataFrame, max_rows: int) -> DataFrame:
    """Return `bucket`, `node` and `centrality` (the sum of the node's shared bucket sizes) for multi-node buckets."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return salted_join(members, bucket_sizes, "bucket", most_rows=max_rows).select(
        "bucket", "node", centrality
    )


def cluster_candidates(
    members: DataFrame, num_members: int, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Cluster the output of `find_shared_buckets` using each node's `text`, returning `node` and its `root`."""
    pivots = members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("pivot")
    )
    pairs = (
        salted_join(members, pivots, "bucket", most_rows=num_members)
        .where("node != pivot")
        .select("node", "pivot")
    )
    stars, num_rows = materialize_with_count(pairs.distinct(), "stars")
    clusters = connected_components(_verify_pivot_links(stars, num_rows, texts, config))

    unresolved, num_rows = materialize_with_count(
        _find_unresolved_stars(stars, num_rows, clusters), "open-stars"
    )
    delete_scratch_tables(stars)
    if not num_rows:
        return clusters
    candidates, num_rows = materialize_with_count(
        _filter_by_overlap_bound(unresolved, texts, config).join(texts, "node"),
        "doubtful",
    )
    delete_scratch_tables(unresolved)
    if not num_rows:
        return clusters
    tiles = _assign_tiles(candidates, num_rows, config)
    edges = map_groups(
        tiles,
        "tile",
        lambda batches: _verify_tile_pairs(batches, config),
        _LINKS_SCHEMA,
    )
    merge_edges, num_edges = materialize_with_count(edges, "bridges")
    delete_scratch_tables(candidates)
    return connected_components(merge_edges.union(clusters)) if num_edges else clusters


def _verify_pivot_links(
    stars: DataFrame, num_rows: int, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def verify_batch(pairs: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [pairs["text"], pairs["pivot_text"]]
        ).dictionary_encode()
        shingles = compute_weighted_shingles(encoded.dictionary, config.shingle_words)
        is_match = [
            config.links(shingles, *indices)
            for indices in encoded.indices.to_numpy().reshape(2, -1).T
        ]
        return pa.record_batch({"left": pairs["node"], "right": pairs["pivot"]}).filter(
            is_match
        )

    pivot_texts = texts.selectExpr("node AS pivot", "text AS pivot_text")
    joined = salted_join(
        stars.join(texts, "node"), pivot_texts, "pivot", most_rows=num_rows, like=stars
    )
    return map_slices(joined, verify_batch, _LINKS_SCHEMA, ("text", "pivot_text"))


def _find_unresolved_stars(
    stars: DataFrame, num_rows: int, clusters: DataFrame
) -> DataFrame:
    """Return `pivot`, `node` and `root` for the stars whose nodes span more than one cluster."""
    labelled = stars.join(clusters, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved_pivots = (
        labelled.groupBy("pivot")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .where("mixed")
    )
    return salted_join(
        labelled, unresolved_pivots, "pivot", "semi", num_rows, like=stars
    )


def _filter_by_overlap_bound(
    unresolved: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Drop nodes that overlap too little with other clusters to reach the threshold.

    The similarity of two texts cannot exceed the fraction of either text's weight that lies on shared shingles.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = compute_weighted_shingles(batch["text"], config.shingle_words)
        exploded = batch.select(["node", "root"]).take(
            offsets_to_segment_ids(shingles.offsets)
        )
        return exploded.append_column(
            "shingle", shingles.hashes.view(np.int64)
        ).append_column("share", shingles.shares)

    unresolved_texts = texts.join(unresolved.select("node", "root").distinct(), "node")
    node_shingles = map_slices(
        unresolved_texts,
        explode_shingles,
        "node bigint, root bigint, shingle bigint, share double",
    )
    shared = (
        node_shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("common"))
        .where("common")
    )
    overlap = (
        salted_join(node_shingles, shared, "shingle", "semi")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return unresolved.join(
        overlap.where(col("share") >= config.threshold - _FLOAT64_TOLERANCE),
        "node",
        "semi",
    )


def _assign_tiles(
    candidates: DataFrame, num_rows: int, config: NearDedupConfig
) -> DataFrame:
    """Assign each star's texts to tiles so that every pair from different clusters shares a `tile`.

    Texts in a star's largest cluster need not be compared with each other, so only the other texts form the probe
    side. Each probe block is paired with every target block, and the target blocks cover the whole star.
    """
    cost = greatest(
        lit(_BLOCK_BYTES // config.tile_texts),
        least(octet_length("text"), lit(_BLOCK_BYTES)),
    )
    cluster_costs = candidates.groupBy("pivot", "root").agg(F.sum(cost).alias("load"))
    layout = cluster_costs.groupBy("pivot").agg(
        max_by("root", struct("load", "root")).alias("largest"),
        ceil((F.sum("load") - F.max("load")) / _BLOCK_BYTES).alias("seeker_blocks"),
        ceil(F.sum("load") / _BLOCK_BYTES).alias("blocks"),
    )

    def tile_entry(probe_block: Column, target_block: Column, is_probe: bool) -> Column:
        tile = struct(
            "pivot", probe_block.alias("seeker_block"), target_block.alias("block")
        )
        return struct(tile.alias("tile"), lit(is_probe).alias("seeks"))

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def block_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    targets = transform(
        block_range("seeker_blocks"),
        lambda block: tile_entry(block, hash_to_block("blocks"), False),
    )
    probes = transform(
        block_range("blocks"),
        lambda block: tile_entry(hash_to_block("seeker_blocks"), block, True),
    )
    entries = when(col("root") == col("largest"), targets).otherwise(
        concat(targets, probes)
    )
    joined = salted_join(
        candidates, layout.where("seeker_blocks > 0"), "pivot", most_rows=num_rows
    )
    return joined.select(inline_outer(entries), "node", "root", "text")


def _verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], config: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Verify a tile's candidate pairs, skipping those whose clusters an earlier edge has already merged."""
    tile = pa.concat_batches(list(batches))
    is_probe, nodes, cluster_ids = (
        np.array(tile[name]) for name in ("seeks", "node", "root")
    )
    shingles = compute_weighted_shingles(tile["text"], config.shingle_words)
    candidate_mask = (
        _similarity_bounds(shingles, cluster_ids, is_probe)
        >= config.threshold - _FLOAT32_TOLERANCE
    )
    targets, edges = np.flatnonzero(~is_probe), []
    for probe, is_candidate in zip(np.flatnonzero(is_probe), candidate_mask):
        for target in targets[
            is_candidate & (cluster_ids[targets] != cluster_ids[probe])
        ]:
            if cluster_ids[target] != cluster_ids[probe] and config.links(
                shingles, probe, target
            ):
                edges.append((nodes[probe], nodes[target]))
                cluster_ids[cluster_ids == cluster_ids[target]] = cluster_ids[probe]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"left": left, "right": right})


def _similarity_bounds(
    shingles: Shingles, cluster_ids: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the similarity of each probe text to each target text in a different cluster.

    If two texts have fractions a and b of their weight on shared shingles, their similarity is at most
    1 / (1/a + 1/b - 1), with equality if no shingle repeats. Two matrix products compute all these fractions,
    using only the shingles that occur in more than one cluster.
    """
    text_ids = offsets_to_segment_ids(shingles.offsets)
    shares = shingles.shares
    uniques, codes = factorize(shingles.hashes)
    reference_cluster = np.empty(len(uniques), np.int64)
    is_shared = np.zeros(len(uniques), bool)
    reference_cluster[codes] = cluster_ids[text_ids]
    is_shared[codes[reference_cluster[codes] != cluster_ids[text_ids]]] = True
    entries = np.flatnonzero(is_shared[codes])
    chunk_ids, columns = np.divmod(
        np.cumsum(is_shared)[codes[entries]] - 1, _SHINGLES_PER_PRODUCT
    )

    a, b = np.zeros((2, is_probe.sum(), (~is_probe).sum()))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        weights = np.zeros((len(is_probe), columns[in_chunk].max() + 1), np.float32)
        weights[text_ids[entries[in_chunk]], columns[in_chunk]] = shares[
            entries[in_chunk]
        ]
        a += weights[is_probe] @ np.sign(weights[~is_probe]).T
        b += np.sign(weights[is_probe]) @ weights[~is_probe].T
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)
