"""Connected components with an iteration count that grows only logarithmically with the longest path.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Both need only a minimum per node, so high-degree nodes do not cause skew. Between
steps, each task also merges the edges in its own partition, like a map-side combiner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.scratch import stage


def connected_components(
    edges: DataFrame, edges_per_merge: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node ID in its component. Root nodes are omitted.

    `edges` must have two non-null bigint columns. Each task buffers about `edges_per_merge` edges at a time.
    """
    merged_edges = stage(
        _merge_local_components(edges.toDF("node", "root"), edges_per_merge)
    )
    while not _is_star_forest(merged_edges):
        merged_edges = stage(
            _merge_local_components(
                _small_star(stage(_large_star(merged_edges))), edges_per_merge
            )
        )
    return merged_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. Edges always point to the smaller ID."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        lookup(edges, min_neighbours, how="left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, min_neighbours)
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge, to a node that has none."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "node", "points"
        )
    )
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return node_stats.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def _merge_local_components(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    """Replace each chunk of edges with a star forest of the same components, without a shuffle."""

    def build_star_forest(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, endpoint_idx = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        src, dst = np.split(endpoint_idx, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes[root] != nodes
        return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_merge:
                yield build_star_forest(chunk)
                chunk = []
        if chunk:
            yield build_star_forest(chunk)

    return edges.mapInArrow(merge_partition, "node bigint, root bigint")
