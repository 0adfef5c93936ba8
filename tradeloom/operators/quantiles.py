"""Scalable exact quantiles with linear interpolation at zero-based rank ``p * (n - 1)``.

Spark's ``percentile`` collects every distinct value of a group in one task, and ``percentile_approx`` is not exact.
These functions return exact results while bounding the number of values held by each task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import (
    case_when,
    literal,
    format_literals,
    quote,
    with_expressions,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import add_running_total
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import SMALL_TABLE_BYTES, coalesce_for_aggregation

# Maximum number of values from one group to sort in a single task.
TASK_VALUES = 50_000

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_values_per_task: int = TASK_VALUES,
) -> dict[str, list[float] | None]:
    """Compute exact quantiles per column, ignoring null and NaN. Columns with no values map to None.

    A sketch first brackets each target rank. Values outside the brackets are then clamped to the bracket bounds,
    which preserves the ranks inside them and leaves less than 0.1% of the values to sort per quantile.
    All columns share the same two scans.
    """
    if not columns:
        return {}
    aliases = [f"v{i}" for i in range(len(columns))]
    values = df.selectExpr(
        *(
            f"{null_if_nan(quote(name))} AS {alias}"
            for name, alias in zip(columns, aliases)
        )
    )

    # The margin covers the sketch error and, for columns large enough to be clamped, the ranks used in interpolation.
    margin = 1 / _SKETCH_ACCURACY + 4 / max_values_per_task
    bracket_probs = format_literals(
        min(1.0, max(0.0, p + sign * margin))
        for p in sorted(probabilities)
        for sign in (-1, 1)
    )
    sketch_exprs = (
        f"struct(count({a}), percentile_approx({a}, array({bracket_probs}), {_SKETCH_ACCURACY}))"
        for a in aliases
    )
    stats = coalesce_for_aggregation(values).selectExpr(*sketch_exprs).first()
    counts = {alias: count for alias, (count, _) in zip(aliases, stats)}
    clamp_exprs = {
        alias: _clamp_to_brackets(alias, bounds)
        for alias, (count, bounds) in zip(aliases, stats)
        if count > max_values_per_task
    }
    values = with_expressions(values, clamp_exprs)

    max_bracketed_count = (
        len(probabilities) * 2 * (margin + 1 / _SKETCH_ACCURACY) * max(counts.values())
    )
    if max_bracketed_count <= max_values_per_task:
        probs_expr = f"array({format_literals(map(float, probabilities))})"
        return dict(
            zip(
                columns,
                values.selectExpr(
                    *(f"percentile({alias}, {probs_expr})" for alias in aliases)
                ).first(),
            )
        )

    unpivoted = values.unpivot([], aliases, "slot", "_value").filter(
        "_value IS NOT NULL"
    )
    count_expr = f"map({format_literals(item for pair in counts.items() for item in pair)})[slot]"
    ranked = rank_values(unpivoted, ["slot"]).withColumn(
        "value_count", F.expr(count_expr)
    )
    quantiles = _interpolate(
        ranked, ["slot"], {f"p{i}": p for i, p in enumerate(probabilities)}
    )
    quantiles_by_alias = {row[0]: list(row[2:]) for row in quantiles.collect()}
    return {
        name: quantiles_by_alias.get(alias) for name, alias in zip(columns, aliases)
    }


def _clamp_to_brackets(value: str, bounds: Sequence[float]) -> str:
    """Build an order-preserving SQL expression that clamps ``value`` to the brackets (low, high, low, high...)."""
    brackets = [
        (literal(low), literal(high)) for low, high in zip(bounds[::2], bounds[1::2])
    ]
    branches = [
        (f"{value} <= {high}", f"greatest({value}, {low})") for low, high in brackets
    ]
    return case_when([*branches, (f"{value} IS NOT NULL", brackets[-1][1])], "NULL")


def compute_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_values_per_task: int = TASK_VALUES,
) -> DataFrame:
    """Return one row per group that has values, with its keys, ``value_count`` and a column per named quantile.

    Small groups are ranked with a window function. Skewed groups, with more than ``max_values_per_task`` rows, are
    first aggregated to counts per distinct value and then ranked across multiple tasks.
    """
    values = df.selectExpr(*keys, f"{null_if_nan(quote(column))} AS _value").filter(
        "_value IS NOT NULL"
    )
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("value_count"))
    skewed_groups = materialize(
        group_sizes.filter(f"value_count > {max_values_per_task}"), "heavy-groups"
    )
    if skewed_groups.isEmpty():
        return _interpolate(_rank_with_window(values, keys), keys, quantiles)

    def join_skewed_groups(left: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            left,
            skewed_groups,
            keys,
            how,
            null_safe=True,
            broadcast_bytes=SMALL_TABLE_BYTES,
        )

    non_skewed_ranks = _rank_with_window(join_skewed_groups(values, "left_anti"), keys)
    skewed_ranks = rank_values(
        join_skewed_groups(values, "inner"), [*keys, "value_count"]
    )
    return _interpolate(non_skewed_ranks, keys, quantiles).unionByName(
        _interpolate(skewed_ranks, keys, quantiles)
    )


def rank_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count (``_rows``) and inclusive cumulative count (``_up_to``) per group and distinct ``_value``."""
    histogram = values.groupBy(*keys, "_value").agg(F.count("*").alias("_rows"))
    return add_running_total(histogram, keys, ["_value"], "_rows", "_up_to")


def _rank_with_window(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values.withColumns(
        {
            "_rows": F.lit(1),
            "_up_to": F.row_number().over(window),
            "value_count": F.count("*").over(unbounded_window),
        }
    )


def value_at_rank(rank: str, offset: str = "0") -> Column:
    """Build an aggregate that interpolates ranked values at a fractional zero-based ``rank``, skipping ``offset`` rows."""

    def build_value_expr(integer_rank: str) -> str:
        return f"max(if(_up_to - _rows <= {offset} + {integer_rank}, _value, NULL))"

    low = build_value_expr(f"floor({rank})")
    high = build_value_expr(f"ceil({rank})")
    weight = f"max({rank} - floor({rank}))"
    return F.expr(
        f"if({low} = {high}, {low}, (1 - {weight}) * {low} + {weight} * {high})"
    )


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    agg_exprs = (
        value_at_rank(f"({literal(float(p))} * (value_count - 1))").alias(name)
        for name, p in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *agg_exprs
    )
