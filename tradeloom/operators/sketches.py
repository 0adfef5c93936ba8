"""Approximate aggregations with known error bounds, using fixed-size mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, format_literals, quote
from tradeloom.operators.outliers import count_outliers
from tradeloom.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, table
from tradeloom.sources.sizing import coalesce_for_aggregation
from tradeloom.sources.small import create_local_df

APPROX_FENCES = table(
    column_name=STRING,
    value_count=BIGINT,
    q1=DOUBLE,
    median_value=DOUBLE,
    q3=DOUBLE,
    lower_fence=DOUBLE,
    upper_fence=DOUBLE,
    outlier_count=BIGINT,
    needs_log=BOOLEAN,
)

# Table-wide sketches are first merged into this many groups, so no task receives a sketch from every partition.
_MERGE_GROUPS = 256


def approx_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and IQR fences, with an exact count of values outside them. Uses two scans and no shuffle."""
    values = df.selectExpr(
        *(f"{null_if_nan(quote(name))} AS {quote(name)}" for name in columns)
    )
    quartiles = coalesce_for_aggregation(values).approxQuantile(
        list(columns), [0.25, 0.5, 0.75], rank_error / 2
    )
    estimates = dict(zip(columns, quartiles))
    profiles = count_outliers(
        values,
        {name: column_quartiles[::2] for name, column_quartiles in estimates.items()},
    )
    rows = [
        (
            profile.column_name,
            profile.value_count,
            *(estimates[profile.column_name] or [None] * 3),
            profile.lower_fence,
            profile.upper_fence,
            profile.outlier_count,
            profile.applied_scale != "none",
        )
        for profile in profiles
    ]
    return create_local_df(df.sparkSession, rows, APPROX_FENCES)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles and the exact count, min and max per group, ignoring null and NaN."""
    percentiles_expr = f"percentile_approx({column}, array({format_literals(percentiles.values())}), {round(2 / rank_error)})"
    group_stats = (
        df.filter(f"{null_if_nan(column)} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(f"count(*) AS {column}_count"),
            F.expr(f"min({column}) AS min_{column}"),
            F.expr(f"{percentiles_expr} AS estimates"),
            F.expr(f"max({column}) AS max_{column}"),
        )
    )
    percentile_columns = (
        f"estimates[{i}] AS {name}" for i, name in enumerate(percentiles)
    )
    return group_stats.selectExpr(
        *keys, f"{column}_count", f"min_{column}", *percentile_columns, f"max_{column}"
    )


def approx_distinct_cube(
    df: DataFrame, keys: Sequence[str], column: str, precision_bits: int = 13
) -> DataFrame:
    """Compute ``row_count`` and ``distinct_estimate`` for every subset of ``keys``. Rolled-up keys are null.

    HyperLogLog sketches are built only at the finest grain and merged for the totals. The standard error is about
    ``2 ** (-precision_bits / 2)``. Rows with a null key or value are excluded.
    """
    base_sketches = (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"hll_sketch_agg({column}, {precision_bits}) AS sketch"),
        )
    )
    return base_sketches.cube(*keys).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
    )


def approx_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.001
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of the non-null rows.

    Uses one scan and shuffles only sketches. The frequency error is below ``min_support / 4``, so every value that
    reaches ``min_support`` is returned, and none below ``min_support / 2``.
    """
    max_items_tracked = round(16 / min_support)
    partial_sketches = (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(column, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        )
    )
    # Group by a constant so that approx_top_k_combine never runs on empty partitions, where it fails.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(rows) AS total_count"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items_expr = f"inline(approx_top_k_estimate(sketch, {round(2 / min_support)})) AS ({column}, estimated_count)"
    candidates = merged_sketch.selectExpr(top_items_expr, "total_count")
    return candidates.filter(
        f"estimated_count >= {literal(0.75 * min_support)} * total_count"
    )
