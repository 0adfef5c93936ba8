"""Refit the quantity tiers using exact one-dimensional k-means, initialized from the fixed tier boundaries."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.labels import TIER_LIMITS, TIERS
from tradeloom.schemas import BIGINT, DOUBLE, INT, STRING, table
from tradeloom.sources.scratch import materialize
from tradeloom.sources.small import create_local_df

FITTED_TIERS = table(
    tier=STRING,
    trade_count=BIGINT,
    min_quantity=BIGINT,
    mean_quantity=DOUBLE,
    max_quantity=BIGINT,
    round_count=INT,
)


class _QuantityBin(NamedTuple):
    """Trade count and total shares for quantities from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    trades: int
    shares: int

    @property
    def mean(self) -> Fraction:
        return Fraction(self.shares, self.trades)


def refit_tiers(
    trades: DataFrame, boundaries: Sequence[int] = TIER_LIMITS, radius: int = 2_000
) -> DataFrame:
    """Reassign each positive quantity to the tier with the nearest mean until convergence. Empty tiers are dropped.

    Each iteration needs only the totals on either side of each boundary. Quantities within ``radius`` of a boundary
    get their own bin, and the rest are aggregated into coarse bins. This summary has a bounded size and is reused
    across iterations; it is recomputed only when a boundary moves into a coarse bin.
    """
    counts = (
        trades.filter("quantity > 0")
        .groupBy("quantity")
        .agg(F.expr("count(*) AS trades"))
    )
    histogram = materialize(counts, "histogram")
    bins = _bin_histogram(histogram, boundaries, radius)
    tiers, iterations = _assign_tiers(bins, TIERS, boundaries), 0
    while True:
        # Round the midpoint down so that ties go to the tier with the smaller mean.
        boundaries = [
            math.floor((lower.mean + upper.mean) / 2)
            for lower, upper in pairwise(tiers.values())
        ]
        if any(b.low <= boundary < b.high for b in bins for boundary in boundaries):
            bins = _bin_histogram(histogram, boundaries, radius)
        new_tiers = _assign_tiers(bins, list(tiers), boundaries)
        if new_tiers == tiers:
            rows = [
                (name, t.trades, t.low, float(t.mean), t.high, iterations)
                for name, t in tiers.items()
            ]
            return create_local_df(trades.sparkSession, rows, FITTED_TIERS)
        tiers, iterations = new_tiers, iterations + 1


def _bin_histogram(
    histogram: DataFrame, boundaries: Sequence[int], radius: int
) -> list[_QuantityBin]:
    """Aggregate the histogram into at most ``2 * radius + 2`` bins per boundary, plus one. No bin crosses a boundary."""
    is_near_boundary = " OR ".join(
        f"abs(quantity - {boundary}L) <= {radius}" for boundary in boundaries
    )
    tier_index = " + ".join(f"int(quantity > {boundary}L)" for boundary in boundaries)
    bins = histogram.groupBy(
        F.expr(f"if({is_near_boundary}, quantity, -({tier_index}))")
    ).agg(
        F.min("quantity"),
        F.max("quantity"),
        F.sum("trades"),
        F.expr("sum(CAST(quantity AS DECIMAL(19, 0)) * trades)"),
    )
    return sorted(_QuantityBin(*map(int, row[1:])) for row in bins.collect())


def _assign_tiers(
    bins: Sequence[_QuantityBin], names: Sequence[str], boundaries: Sequence[int]
) -> dict[str, _QuantityBin]:
    """Assign bins to tiers and return the totals for each non-empty tier. Upper boundaries are inclusive."""
    tiers = {}
    for name, (lower, upper) in zip(names, pairwise([0, *boundaries, math.inf])):
        tier_bins = [b for b in bins if lower < b.high <= upper]
        if tier_bins:
            trade_count = sum(b.trades for b in tier_bins)
            total_shares = sum(b.shares for b in tier_bins)
            tiers[name] = _QuantityBin(
                tier_bins[0].low, tier_bins[-1].high, trade_count, total_shares
            )
    return tiers
