"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from rowloom.cluster.joins import salted_join
from rowloom.cluster.scratch import materialize_with_count, delete_scratch_tables


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in the (`left`, `right`) pairs to its `root`, the smallest node in its component.

    Each iteration points a node at the smallest neighbour of its smallest neighbour, and reassigns its other edges
    to the smallest neighbours of their endpoints. Path lengths halve, the edge count never grows, and at convergence
    every edge points to a `root`. Each iteration is materialized to shared storage, so losing an executor costs at
    most one iteration.
    """
    directed_edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges, num_edges = materialize_with_count(
        directed_edges.where("node > root"), "edges"
    )
    num_changed = num_edges
    while num_changed:
        prev_edges = edges
        edges, num_changed = materialize_with_count(
            _propagate_min_labels(prev_edges.select("node", "root"), num_edges),
            "edges",
            col("moved"),
        )
        delete_scratch_tables(prev_edges)
    return edges.select("node", "root")


def _propagate_min_labels(edges: DataFrame, max_rows: int) -> DataFrame:
    min_labels = edges.groupBy("node").agg(F.min("root").alias("own"))
    root_min_labels = min_labels.select(
        col("node").alias("root"), col("own").alias("next")
    )
    joined = salted_join(edges, min_labels, "node", most_rows=max_rows)
    joined = salted_join(joined, root_min_labels, "root", "left", max_rows, like=edges)
    source = when(col("own") == col("root"), col("node")).otherwise(col("own"))
    target = coalesce("next", "root")
    has_changed = (source != col("node")) | (target != col("root"))
    endpoints = [
        greatest(source, target).alias("node"),
        least(source, target).alias("root"),
    ]
    return (
        joined.where(source != target)
        .groupBy(*endpoints)
        .agg(bool_or(has_changed).alias("moved"))
    )
