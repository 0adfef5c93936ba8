"""Iterative IQR outlier removal, repeated until no group has any outliers left.

Iterations run on a histogram of distinct values, so the input is scanned once regardless of the iteration count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.missing import null_if_nan
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import add_running_total
from tradeloom.operators.outliers import IQR_MULTIPLIER, fence_exprs
from tradeloom.operators.quantiles import value_at_rank
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import SMALL_TABLE_BYTES

# Maximum number of distinct values a group can have and still be trimmed in a single task.
MAX_VALUES_PER_TASK = 500_000

_RESULT_FIELDS = {
    "round_count": schemas.INT,
    "kept_count": schemas.BIGINT,
    "removed_count": schemas.BIGINT,
    "lower_fence": schemas.DOUBLE,
    "upper_fence": schemas.DOUBLE,
    "mean_value": schemas.DOUBLE,
}


def trim_until_stable(
    df: DataFrame,
    key: str,
    column: str,
    factor: float = IQR_MULTIPLIER,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Remove IQR outliers until convergence and return summary statistics for each group.

    The result has the number of iterations that removed rows, the kept and removed counts, and the final fences and
    mean. Groups with at most ``max_values_per_task`` distinct values are processed in a single task. Larger groups stay
    distributed and need a Spark job per iteration. Both paths give the same exact result.
    """
    values = df.selectExpr(key, f"{null_if_nan(column)} AS _value").dropna()
    histogram = materialize(
        values.groupBy(key, "_value").agg(F.expr("count(*) AS _rows")), "histogram"
    )
    large_keys = (
        histogram.groupBy(key)
        .count()
        .where(f"count > {max_values_per_task}")
        .select(key)
    )
    if large_keys.isEmpty():
        return _trim_with_pandas(histogram, key, factor)
    large_keys = materialize(large_keys, "large-groups")
    small_stats = _trim_with_pandas(
        _join_groups(histogram, large_keys, key, "left_anti"), key, factor
    )
    return small_stats.unionByName(
        _trim_distributed(
            _join_groups(histogram, large_keys, key, "left_semi"), key, factor
        )
    )


def _join_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return lookup_join(df, groups, [key], how, broadcast_bytes=SMALL_TABLE_BYTES)


def _trim_with_pandas(histogram: DataFrame, key: str, factor: float) -> DataFrame:
    schema = schemas.table(
        **schemas.select_column_types(histogram.schema, key), **_RESULT_FIELDS
    )
    output_columns = schema.names

    def trim_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_value")
        values = group["_value"].to_numpy()
        counts = group["_rows"].to_numpy()
        total_count, iterations = counts.sum(), 0
        while True:
            cumulative_counts = counts.cumsum()
            weights, ranks = np.modf(
                np.array([0.25, 0.75]) * (cumulative_counts[-1] - 1)
            )
            low = values[cumulative_counts.searchsorted(ranks, side="right")]
            high = values[
                cumulative_counts.searchsorted(ranks + (weights > 0), side="right")
            ]
            q1, q3 = np.where(low == high, low, (1 - weights) * low + weights * high)
            lower = q1 - factor * (q3 - q1)
            upper = q3 + factor * (q3 - q1)
            is_outlier = (values < lower) | (values > upper)
            if not is_outlier.any():
                kept_count = cumulative_counts[-1]
                mean = np.average(values, weights=counts)
                result = (
                    group[key].iloc[0],
                    iterations,
                    kept_count,
                    total_count - kept_count,
                    lower,
                    upper,
                    mean,
                )
                return pd.DataFrame([result], columns=output_columns)
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1

    return histogram.groupBy(key).applyInPandas(trim_group, schema)


def _trim_distributed(histogram: DataFrame, key: str, factor: float) -> DataFrame:
    """Trim large groups, ranking values once. Kept ranks are contiguous, so each iteration only narrows the range."""
    ranked = materialize(
        add_running_total(histogram, [key], ["_value"], "_rows", "_up_to"), "ranked"
    )
    totals = histogram.groupBy(key).agg(F.expr("sum(_rows) AS total"))
    ranges = totals.selectExpr(
        "*", "0 AS round_count", "0L AS skipped", "total AS kept_count"
    )
    ranges = materialize(ranges, "kept-ranks")
    within_fences = "_value >= lower_fence AND _value <= upper_fence"

    def build_quantile_expr(p: float) -> Column:
        return value_at_rank(f"({p}D * (kept_count - 1))", "skipped")

    while True:
        quartiles = (
            _join_groups(ranked, ranges, key)
            .groupBy(key, "total", "round_count", "skipped", "kept_count")
            .agg(
                build_quantile_expr(0.25).alias("q1"),
                build_quantile_expr(0.75).alias("q3"),
            )
        )
        fences = quartiles.selectExpr(
            key,
            "total",
            "round_count",
            "skipped AS first_rank",
            "kept_count AS had",
            *fence_exprs(factor),
        )
        trimmed = (
            _join_groups(ranked, materialize(fences, "fences"), key)
            .where("_up_to > first_rank AND _up_to <= first_rank + had")
            .groupBy(*fences.columns)
            .agg(
                F.expr(
                    "first_rank + sum(if(_value < lower_fence, _rows, 0)) AS skipped"
                ),
                F.expr(
                    "had - sum(if(_value < lower_fence OR _value > upper_fence, _rows, 0)) AS kept_count"
                ),
                F.expr(f"sum(if({within_fences}, _value * _rows, 0)) AS kept_sum"),
            )
        )
        next_ranges = trimmed.withColumn(
            "round_count", F.expr("round_count + int(kept_count < had)")
        )
        ranges = materialize(next_ranges, "kept-ranks")
        if ranges.where("kept_count < had").isEmpty():
            stats = ranges.selectExpr(
                "*",
                "total - kept_count AS removed_count",
                "kept_sum / kept_count AS mean_value",
            )
            return stats.selectExpr(key, *_RESULT_FIELDS)
