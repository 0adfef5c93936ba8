"""Min-cost flow from document pools to the quotas of the sources they belong to.

Zero-cost edges connect each pool to its sources, and each source's capacity is its quota. Only supply has a cost: the
marginal cost of a pool's words rises in equal steps with the number of times the pool has been used.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_EPOCH = 8


def route(
    sizes: Mapping[Hashable, int],
    memberships: Mapping[Hashable, Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    max_epochs: int,
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute the min-cost max-flow by successive shortest paths, returning the word count per (pool, source) edge.

    Only a path's first edge has a cost, so any augmenting path from the cheapest available supply step is shortest.
    """
    unmet = dict(quotas)
    flow: dict[Hashable, dict[Hashable, int]] = defaultdict(lambda: defaultdict(int))
    active_pools = dict.fromkeys(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pool in list(active_pools):
            supply = (
                sizes[pool] * (step + 1) // STEPS_PER_EPOCH
                - sizes[pool] * step // STEPS_PER_EPOCH
            )
            while supply and (
                path := _find_augmenting_path(pool, memberships, flow, unmet)
            ):
                reverse_edges = [
                    (source, next_pool)
                    for (_, source), (next_pool, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                residual_capacity = min(
                    (flow[source][other] for source, other in reverse_edges),
                    default=math.inf,
                )
                amount = min(supply, unmet[last_source], residual_capacity)
                for supplier, source in path:
                    flow[source][supplier] += amount
                for source, other in reverse_edges:
                    flow[source][other] -= amount
                unmet[last_source] -= amount
                supply -= amount
            # If a pool cannot reach an unmet quota now, no later augmentation will make one reachable.
            if supply:
                del active_pools[pool]
    return {
        (pool, source): words
        for source, pools in flow.items()
        for pool, words in pools.items()
        if words
    }


def _find_augmenting_path(
    start: Hashable, memberships: Mapping, flow: Mapping, unmet: Mapping
) -> list[tuple] | None:
    """Search breadth-first for a path of (pool, source) edges to an unmet quota, or return None.

    At each intermediate source, flow from one pool replaces flow from the next pool on the path.
    """
    queue = deque([(start, [])])
    seen_pools = {start}
    seen_sources = set()
    while queue:
        pool, path = queue.popleft()
        sources = [source for source in memberships[pool] if source not in seen_sources]
        seen_sources.update(sources)
        for source in sources:
            if unmet[source]:
                return [*path, (pool, source)]
        for source in sources:
            suppliers = [
                other
                for other, words in flow[source].items()
                if words and other not in seen_pools
            ]
            seen_pools.update(suppliers)
            queue.extend((other, [*path, (pool, source)]) for other in suppliers)
    return None
