"""Exact Hamming-distance self-join of 64-bit fingerprints, implemented by traversing pairs of binary trie nodes.

Each node pair tracks the Hamming distance between its prefixes and is pruned once that exceeds the distance budget.

With a single trie, the full budget must be allowed from the root, so the top levels prune nothing. Instead, for a
distance of k, the bits are split into k + 1 blocks and one trie is built per cyclic rotation of the blocks. By the
cycle lemma, two fingerprints within k bits have a rotation in which their first j blocks differ in fewer than j bits,
for every j. The budget can therefore start at zero and increase by one per block without missing a match.

Spark joins expand the top trie levels until a node pair fits in one task, which then completes the traversal locally.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.components import union_sets
from tradeloom.llm.corpus import BROADCAST_BYTES
from tradeloom.llm.tasks import map_batches
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize

BITS = 64

_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 100_000
_NODE_KEY = ["trie", "node"]
_PAIR_KEY = ["trie", "depth", "left", "right"]


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_task_leaves: int = 500_000
) -> DataFrame:
    """Return ``(left, right)`` edges that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Each task returns a spanning forest, which preserves connected components without emitting every pair in a dense
    cluster. Node pairs with more than ``max_task_leaves`` fingerprints are split across tasks; this does not affect
    the resulting components.
    """
    if not 0 <= max_distance < BITS or max_task_leaves < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and task_leaves at least 2"
        )
    block_starts = [
        BITS * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    budgets = np.searchsorted(block_starts, np.arange(BITS), side="right") - 1
    path_exprs = [
        f"shiftleft(fingerprint, {shift}) | shiftrightunsigned(fingerprint, {-shift % BITS})"
        for shift in block_starts
    ]
    leaves = fingerprints.selectExpr(
        f"posexplode(array({', '.join(path_exprs)})) AS (trie, path)", "fingerprint"
    )
    pair_leaves = reduce(
        DataFrame.unionByName, _task_sized_pairs(leaves, budgets, max_task_leaves)
    )
    sorted_leaves = pair_leaves.repartition(*_PAIR_KEY).sortWithinPartitions(
        *_PAIR_KEY, "side", "path"
    )
    columns = [
        F.col(name).cast("long") for name in (*_PAIR_KEY, "side", "path", "fingerprint")
    ]
    return map_batches(
        sorted_leaves.select(*columns),
        partial(_spanning_forests, budgets=budgets),
        "left long, right long",
    )


def _task_sized_pairs(
    leaves: DataFrame, budgets: np.ndarray, max_task_leaves: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the leaves of node pairs that fit in one task. ``side`` is 1 for a pair's second node."""
    join_on_node = partial(lookup_join, keys=_NODE_KEY, broadcast_bytes=BROADCAST_BYTES)
    depth = int((budgets == 0).sum())
    leaves = _with_node_at_depth(leaves, depth)
    # While the budget is zero, a node pairs only with itself.
    oversized_nodes = materialize(
        leaves.groupBy(*_NODE_KEY).count().filter(F.col("count") > max_task_leaves),
        "crowded-nodes",
    )
    self_pair_exprs = [
        "trie",
        f"{depth} AS depth",
        "node AS left",
        "node AS right",
        "0 AS side",
        "path",
        "fingerprint",
    ]
    yield join_on_node(leaves, oversized_nodes, how="left_anti").selectExpr(
        *self_pair_exprs
    )

    large_pairs = oversized_nodes.selectExpr("trie", "node AS left", "node AS right")
    while not large_pairs.isEmpty():
        leaves = materialize(
            join_on_node(
                leaves,
                _explode_pair_nodes(large_pairs).select(*_NODE_KEY),
                how="left_semi",
            ),
            "crowded-leaves",
        )
        step = min(_LEVELS_PER_JOIN, BITS - depth)
        depth += step
        leaves = _with_node_at_depth(leaves, depth)
        pairs = materialize(
            _child_pairs(large_pairs, leaves, step, int(budgets[depth - 1])),
            "node-pairs",
        )
        small_pairs = pairs.filter(F.col("leaves") <= max_task_leaves)
        large_pairs = pairs.filter(F.col("leaves") > max_task_leaves)
        yield join_on_node(
            leaves, _explode_pair_nodes(small_pairs), how="inner"
        ).withColumn("depth", F.lit(depth)).drop("node")


def _with_node_at_depth(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumn("node", F.shiftrightunsigned("path", BITS - depth))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "trie",
        "left",
        "right",
        "posexplode(array_distinct(array(left, right))) AS (side, node)",
    )


def _child_pairs(
    pairs: DataFrame, leaves: DataFrame, step: int, budget: int
) -> DataFrame:
    """Return the pairs ``step`` levels deeper that are within the budget. A node expands to at most 2 ** step nodes."""
    children = leaves.groupBy(*_NODE_KEY).count()
    for side in ("left", "right"):
        child_exprs = [
            f"shiftrightunsigned(node, {step}) AS {side}",
            "node",
            f"count AS {side}_leaves",
        ]
        pairs = (
            pairs.join(children.selectExpr("trie", *child_exprs), ["trie", side])
            .drop(side)
            .withColumnRenamed("node", side)
        )
    candidate_pairs = pairs.filter(
        f"left <= right AND bit_count(left ^ right) <= {budget}"
    )
    return candidate_pairs.selectExpr(
        "trie",
        "left",
        "right",
        "left_leaves + IF(left = right, 0, right_leaves) AS leaves",
    )


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of shape (columns, rows), splitting only at node pair boundaries."""
    buffer = []
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        if last_start := _pair_starts(rows)[-1]:
            yield np.hstack([*buffer, rows[:, :last_start]])
            buffer = []
        buffer.append(rows[:, last_start:])
    if buffer:
        yield np.hstack(buffer)


def _pair_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, np.diff(rows[: len(_PAIR_KEY)]).any(axis=0)])


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in _rebatch_by_pair(batches):
        sides, paths, fingerprints = rows[len(_PAIR_KEY) :]
        starts = _pair_starts(rows)
        ends = np.r_[starts[1:], len(paths)]
        left_ends = ends - np.add.reduceat(sides, starts)
        initial_pairs = np.stack(
            [
                starts,
                left_ends,
                np.where(left_ends == ends, starts, left_ends),
                ends,
                np.zeros_like(starts),
            ]
        )
        roots = _traverse_pairs(paths.view(np.uint64), initial_pairs, budgets)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield fingerprints[roots[non_roots]], fingerprints[non_roots]


def _traverse_pairs(
    paths: np.ndarray, initial_pairs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Traverse node pairs down to the leaves and return the union-find root of each leaf.

    A node is an index range in the sorted ``paths``. A pair is a column of five values: two ranges and the Hamming
    distance so far. Large frontiers are split in half and traversed depth first, which bounds memory use and lets
    later halves skip pairs that are already connected.
    """
    roots = np.arange(len(paths))
    stack = [(0, initial_pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += [
                (depth, half) for half in reversed(np.array_split(pairs, 2, axis=1))
            ]
            continue
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = is_leaf_pair & (
            np.bitwise_count(paths[left] ^ paths[right]) <= budgets[-1]
        )
        union_sets(roots, left[is_match], right[is_match])
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        has_uniform_roots = (run_ids[left] == run_ids[left_end - 1]) & (
            run_ids[right] == run_ids[right_end - 1]
        )
        is_connected = has_uniform_roots & (roots[left] == roots[right])
        if (needs_expansion := ~is_leaf_pair & ~is_connected).any():
            stack.append(
                (
                    depth + 1,
                    _expand_pairs(
                        paths, pairs[:, needs_expansion], depth, budgets[depth]
                    ),
                )
            )
    return roots


def _expand_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Return the distinct unordered pairs of non-empty child nodes that are within the budget."""
    cumulative_ones = np.r_[
        0, np.cumsum((paths >> np.uint64(BITS - 1 - depth)).view(np.int64) & 1)
    ]
    left, left_end, right, right_end, distances = pairs
    left_split = left_end - cumulative_ones[left_end] + cumulative_ones[left]
    right_split = right_end - cumulative_ones[right_end] + cumulative_ones[right]
    children = np.hstack(
        [
            [left, left_split, right, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left, left_split, right_split, right_end, distances + 1],
            [left_split, left_end, right, right_split, distances + 1],
        ]
    )
    left, left_end, right, right_end, distances = children
    return children[
        :,
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distances <= budget),
    ]
