"""Vectorised BK-trees over 64-bit values. Many trees are built and searched together, level by level.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a search with
radius r that finds a node at distance d need only follow the edges keyed d - r to d + r (Burkhard and
Keller, "Some approaches to best-match file searching", 1973).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelbook.llm.arrays import concat_ranges

# An edge is encoded as parent_index * _EDGES_PER_NODE + distance, where distance is 0 to 64.
_EDGES_PER_NODE = 65
_PROBE_BATCH_SIZE = 256


class BKForest(NamedTuple):
    """One BK-tree per bucket, rooted at the bucket's first value. `buckets` and `edges` are sorted ascending."""

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, values: np.ndarray) -> BKForest:
    """Insert every value into its bucket's tree. The result is independent of input order."""
    order = np.lexsort((values, buckets))
    buckets, values = buckets[order], values[order]
    parents = np.searchsorted(buckets, buckets)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    edges = [np.empty(0, np.int64)]
    children = [np.empty(0, np.int64)]
    while len(pending):
        edge_keys = parents[pending] * _EDGES_PER_NODE + hamming_distance(
            values[pending], values[parents[pending]]
        )
        # The first value with each edge key becomes the child node; the rest are inserted below it.
        new_edges, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(pending[first_indices])
        parents[pending] = pending[first_indices][inverse]
        pending = np.delete(pending, first_indices)
    edges = np.concatenate(edges)
    children = np.concatenate(children)
    order = np.argsort(edges)
    return BKForest(buckets, values, edges[order], children[order])


def search(
    forest: BKForest, buckets: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays pairing each query value with all values within `radius` bits in its bucket's tree."""
    probe_indices = np.flatnonzero(np.isin(buckets, forest.buckets))
    for start in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
        batch_indices = probe_indices[start : start + _PROBE_BATCH_SIZE]
        probes = values[batch_indices]
        nodes = np.searchsorted(forest.buckets, buckets[batch_indices])
        while len(nodes):
            distance = hamming_distance(probes, forest.values[nodes])
            yield probes[distance <= radius], forest.values[nodes[distance <= radius]]
            low = np.searchsorted(
                forest.edges, nodes * _EDGES_PER_NODE + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                forest.edges,
                nodes * _EDGES_PER_NODE + np.minimum(distance + radius, 64),
                "right",
            )
            probes = np.repeat(probes, high - low)
            nodes = forest.children[concat_ranges(low, high - low)]
