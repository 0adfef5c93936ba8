"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.corpus import BROADCAST_BYTES
from tradeloom.llm.tasks import map_batches
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize

_BATCHES_PER_CHUNK = 50


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each ``(left, right)`` pair in place (union-find), keeping ``roots[i]`` the smallest index in i's set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given ``(left, right)`` edges of 64-bit ids.

    Each task merges bounded chunks of edges into local clusters. Clusters that share a node become adjacent nodes in
    the next, smaller graph. This repeats until no edges remain, taking a logarithmic number of levels even for a chain.
    ``edges`` is read more than once, so it should be materialized.
    """
    levels = []
    while not levels or not edges.isEmpty():
        clusters = map_batches(
            _partition_edges(edges, len(levels)),
            _local_components,
            "node long, root long",
        )
        # A node has at most one root per chunk of edges, regardless of its degree.
        nodes = materialize(
            clusters.groupBy("node").agg(F.collect_set("root").alias("roots")),
            "clusters",
        )
        levels.append(nodes.select("node", F.array_min("roots").alias("root")))
        overlaps = nodes.select(
            F.array_min("roots").alias("left"), F.explode("roots").alias("right")
        )
        edges = overlaps.filter("left != right")
    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        joined = lookup_join(
            level, parent_labels, ["root"], broadcast_bytes=BROADCAST_BYTES
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "root").alias("root")),
            "components",
        )
    return labels


def _partition_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Range-partition by the larger endpoint hash, which co-locates a low-degree node's edges but splits a hub's."""
    endpoint_hash = F.greatest(
        F.xxhash64(F.lit(seed), "left"), F.xxhash64(F.lit(seed), "right")
    ).alias("lot")
    keys = ["lot", "left", "right"]
    return (
        edges.select(endpoint_hash, "left", "right")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("lot")
    )


def _local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("left", "right")
                for batch in chunk
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield nodes, nodes[roots]
