"""Mix overlapping sources according to target weights.

Documents that belong to the same sources form a pool. A min-cost flow allocates each pool's words to its sources
while minimising repetition. A pool's documents are then ordered by a seeded sampling key (``ticket``) and repeated for
each epoch, and each source samples one interval of that sequence. The plan stores only the interval bounds, so applying
it does not shuffle the texts. The exception is a group of duplicates (``twins``: rows with the same id and size) split
by an interval boundary. These share a sampling key, so they are numbered to let the interval select its share of them.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.components import connected_components
from tradeloom.llm.corpus import BROADCAST_BYTES, bind, word_count
from tradeloom.llm.flow import route
from tradeloom.llm.tasks import arrow_schema, ship_package
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import add_row_numbers, add_running_total
from tradeloom.sources.scratch import materialize

MAX_EPOCHS = 3

# A copy's position in its pool's sequence packs the epoch in the high bits and the sampling key in this many low bits.
_SAMPLING_KEY_BITS = 52
_INTERVALS_SCHEMA = (
    "pool array<string>, source string, pool_size long, start long, end long"
)

_join = partial(lookup_join, broadcast_bytes=BROADCAST_BYTES, null_safe=True)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, valid only for the documents it was built from.

    ``quotas`` lists each ``source`` with its ``source_size``, ``target`` and allocated word count (``routed``), which
    falls short of the target only if the combined demand of overlapping sources exceeds their documents' capacity.
    """

    quotas: DataFrame
    places: DataFrame
    described: Column
    parts_twins: bool

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return each row as the struct ``row``, with its ``size`` and ``draws`` (the source of each sampled copy)."""
        rows = _join(
            docs.select(F.inline(F.array(self.described)), F.struct("*").alias("row")),
            self.places,
            ["pool"],
        )
        rows = (
            _rank_boundary_duplicates(rows)
            if self.parts_twins
            else rows.withColumn("twin", F.lit(None).cast("long"))
        )

        def draw_copies(interval: Column) -> Column:
            first = interval.first + F.when(
                F.col("twin") < interval.first_twin, 1
            ).otherwise(0)
            last = interval.last - F.when(
                F.col("twin") > interval.last_twin, 1
            ).otherwise(0)
            last_epoch = F.shiftright(last - F.col("ticket"), _SAMPLING_KEY_BITS)
            epoch_before = F.shiftright(first - 1 - F.col("ticket"), _SAMPLING_KEY_BITS)
            return F.array_repeat(
                interval.source, (last_epoch - epoch_before).cast("int")
            )

        draws = F.when(
            F.col("size") > 0, F.flatten(F.transform("stretches", draw_copies))
        )
        return rows.select("row", "size", F.coalesce(draws, F.array()).alias("draws"))

    def corpus(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, adding or overwriting ``copy_no`` (0-based) and ``drawn_for``."""
        copies = self.draw(docs).select("row", F.posexplode("draws"))
        row = (
            F.col("row")
            .withField("copy_no", F.col("pos"))
            .withField("drawn_for", F.col("col"))
        )
        return copies.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    sources: Column | None = None,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> MixPlan:
    """Allocate ``budget_share`` of all words across sources by ``weights``, a table of ``source`` and ``weight``.

    ``sources`` is the array of a document's sources, by default just its ``source``, and ``size`` is its word or token
    count. Null is a valid source; sources without a positive weight get nothing. No document is sampled more than
    ``max_epochs`` times, so each target is capped at that multiple of the source's size and the excess redistributed.

    Documents are sampled whole, so each interval boundary is off by at most half a document. Documents without words
    or sources are never sampled. Duplicate rows and rows with a null id count as separate documents, however many there
    are. Sampling is deterministic: it depends only on ``seed`` and the rows, not on their order.
    """
    if not 0 < max_epochs < 1 << (63 - _SAMPLING_KEY_BITS):
        raise ValueError(
            f"max_epochs must be from 1 to {(1 << (63 - _SAMPLING_KEY_BITS)) - 1}"
        )
    sources = F.array("source") if sources is None else sources
    size = word_count() if size is None else size
    metadata = _sampling_metadata(sources, size, seed)
    rows = docs.select(F.inline(F.array(metadata)))
    totals = F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("twins")
    key_totals = materialize(rows.groupBy("pool", "ticket").agg(*totals), "tickets")
    pools = materialize(
        key_totals.groupBy("pool").agg(F.sum("size").alias("pool_size")), "pools"
    )
    edges = pools.select("pool", "pool_size", F.explode("pool").alias("source"))
    budget = budget_share * (pools.agg(F.sum("pool_size")).first()[0] or 0)
    targets = _compute_targets(
        edges.groupBy("source").agg(F.sum("pool_size").alias("source_size")),
        weights,
        budget,
        max_epochs,
    )
    intervals = materialize(
        _allocate_intervals(edges, targets, max_epochs), "stretches"
    )

    allocated = intervals.groupBy("source").agg(F.expr("sum(end - start) AS routed"))
    quotas = _join(targets, allocated, ["source"]).fillna({"routed": 0})
    bounds = materialize(_places(key_totals, intervals, max_epochs), "places")
    split_pools = bounds.filter(
        F.exists(
            "stretches", lambda s: s.first_twin.isNotNull() | s.last_twin.isNotNull()
        )
    )
    return MixPlan(quotas, bounds, metadata, parts_twins=not split_pools.isEmpty())


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to distinct ``source`` values, in code-point order with null last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    numbered = add_row_numbers(
        sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
    )
    return numbered.select(
        "source",
        F.lit(list(cycle))[(F.col("sort_position") - 1) % len(cycle)].alias("weight"),
    )


def _sampling_metadata(sources: Column, size: Column, seed: int) -> Column:
    def build_metadata(doc_size: Column) -> Column:
        sampling_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), doc_size),
            64 - _SAMPLING_KEY_BITS,
        )
        pool = F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
        return F.struct(
            pool.alias("pool"), sampling_key.alias("ticket"), doc_size.alias("size")
        )

    return bind(F.greatest(size.cast("long"), F.lit(0)), build_metadata)


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    per_source = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    weighted = _join(sizes, per_source, ["source"]).withColumn(
        "weight", F.expr("greatest(double(weight), 0D)")
    )
    weighted = materialize(weighted, "source-weights")
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        at_cap = weight * level >= cap
        capped_total, uncapped_weight = weighted.agg(
            F.sum(F.when(at_cap, cap)), F.sum(F.when(~at_cap, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_total or 0)) / uncapped_weight) <= level
        ):
            return weighted.select(
                "source", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _allocate_intervals(
    edges: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Solve the flow separately for each connected component of sources. Tasks load pool totals, not documents."""
    edges = _join(
        edges,
        targets.select("source", F.round("target").cast("long").alias("quota")),
        ["source"],
        "inner",
    )
    overlaps = edges.select(
        F.xxhash64(F.col("pool")[0]).alias("left"), F.xxhash64("source").alias("right")
    )
    components = connected_components(overlaps.filter("left != right"))
    edges = _join(edges.withColumn("node", F.xxhash64("source")), components, ["node"])
    schema = arrow_schema(_INTERVALS_SCHEMA)

    def solve(component: pa.Table) -> pa.Table:
        rows = sorted(component.to_pylist(), key=lambda row: repr(row["pool"]))
        sizes = {tuple(row["pool"]): row["pool_size"] for row in rows}
        flow = route(
            sizes,
            {pool: pool for pool in sizes},
            {row["source"]: row["quota"] for row in rows},
            max_epochs,
        )
        intervals = []
        for pool, pool_size in sizes.items():
            end = 0
            for source in pool:
                start = end
                end = end + flow.get((pool, source), 0)
                intervals.append(
                    dict(zip(schema.names, (list(pool), source, pool_size, start, end)))
                )
        return pa.Table.from_pylist(intervals, schema)

    ship_package(edges.sparkSession)
    return (
        edges.withColumn("root", F.coalesce("root", "node"))
        .groupBy("root")
        .applyInArrow(solve, _INTERVALS_SCHEMA)
    )


def _places(key_totals: DataFrame, intervals: DataFrame, max_epochs: int) -> DataFrame:
    """Return each source's first and last position per pool. A copy belongs to the interval containing its midpoint.

    If a boundary splits a group of duplicates, ``first_twin`` or ``last_twin`` is the 1-based row number of the first
    or last duplicate included.
    """

    def count_duplicates_before(boundary: str) -> Column:
        offset = f"{boundary} - (epoch * pool_size + reached - size)"
        doc_size = "(size DIV twins)"
        return F.expr(
            f"least(twins, greatest(0, (2 * ({offset}) + {doc_size} - 1) DIV (2 * {doc_size})))"
        )

    running_totals = add_running_total(
        key_totals.filter("size > 0"), ["pool"], ["ticket"], "size", "reached"
    )
    copies = _join(running_totals, intervals, ["pool"], "inner", key_source=key_totals)
    copies = copies.withColumn(
        "epoch", F.expr(f"explode(sequence(0L, {max_epochs - 1}))")
    )
    n_before_start = count_duplicates_before("start")
    n_before_end = count_duplicates_before("end")
    position = F.shiftleft("epoch", _SAMPLING_KEY_BITS) + F.col("ticket")
    lower = F.struct(
        position.alias("first"),
        F.nullif(n_before_start + 1, F.lit(1)).alias("first_twin"),
    )
    upper = F.struct(
        position.alias("last"),
        F.nullif(n_before_end, F.col("twins")).alias("last_twin"),
    )
    in_interval = copies.filter(n_before_start < n_before_end)
    bounds = in_interval.groupBy("pool", "source").agg(
        F.min(lower).alias("opening"), F.max(upper).alias("closing")
    )
    pool_intervals = F.sort_array(
        F.collect_list(F.struct("opening.*", "closing.*", "source"))
    )
    return bounds.groupBy("pool").agg(pool_intervals.alias("stretches"))


def _rank_boundary_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``twin``, the row number within a duplicate group split by an interval boundary.

    All other rows get null and are not shuffled.
    """

    def splits_group(interval: Column) -> Column:
        at_first, at_last = (
            F.col("ticket") == pos % (1 << _SAMPLING_KEY_BITS)
            for pos in (interval.first, interval.last)
        )
        return (at_first & interval.first_twin.isNotNull()) | (
            at_last & interval.last_twin.isNotNull()
        )

    on_boundary = (F.col("size") > 0) & F.coalesce(
        F.exists("stretches", splits_group), F.lit(False)
    )
    # The serial tie-breaker lets identical rows spread across tasks. Their relative order does not affect the result.
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    boundary_rows = materialize(
        rows.filter(on_boundary).withColumns(sort_keys), "parted-twins"
    )
    numbered = add_row_numbers(
        boundary_rows, list(sort_keys), ["pool", "ticket"]
    ).withColumnRenamed("sort_position", "twin")
    return rows.filter(~on_boundary).unionByName(
        numbered.drop(*sort_keys), allowMissingColumns=True
    )
