"""IQR-based outlier detection and log transformation of columns with a high outlier rate."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, quote, with_expressions
from tradeloom.operators.imputation import numeric_columns
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from tradeloom.schemas import BIGINT, DOUBLE, STRING, table
from tradeloom.sources.scratch import materialize
from tradeloom.sources.small import create_local_df

# Distance from each quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5
# Columns with more than this percentage of outliers are log-transformed.
MAX_OUTLIER_PERCENT = 10

_SCALES = {"none": "{}", "ln": "ln({})", "ln_plus_one": "ln({} + 1)"}

OUTLIER_REPORT = table(
    column_name=STRING,
    value_count=BIGINT,
    q1=DOUBLE,
    q3=DOUBLE,
    lower_fence=DOUBLE,
    upper_fence=DOUBLE,
    outlier_count=BIGINT,
    outlier_percent=DOUBLE,
    applied_scale=STRING,
)


@dataclass(frozen=True)
class OutlierProfile:
    """Outlier statistics for one column. Quartiles and fences are None if it has no values."""

    column_name: str
    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None
    row_count: int
    value_count: int
    outlier_count: int
    zero_count: int
    max_percent: float = MAX_OUTLIER_PERCENT

    @property
    def outlier_percent(self) -> float | None:
        """Outliers as a percentage of all rows, including rows with a missing value."""
        return 100 * self.outlier_count / self.row_count if self.row_count else None

    @property
    def applied_scale(self) -> str:
        """The transform to apply: ``none`` up to ``max_percent``, else ``ln`` (``ln_plus_one`` if there are zeros)."""
        if 100 * self.outlier_count <= self.max_percent * self.row_count:
            return "none"
        return "ln_plus_one" if self.zero_count else "ln"


def profile_outliers(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    multiplier: float = IQR_MULTIPLIER,
    max_percent: float = MAX_OUTLIER_PERCENT,
) -> list[OutlierProfile]:
    """Count each column's values strictly outside its exact IQR fences. Defaults to all numeric columns."""
    columns = numeric_columns(df) if columns is None else columns
    return count_outliers(
        df, compute_column_quantiles(df, columns, [0.25, 0.75]), multiplier, max_percent
    )


def count_outliers(
    df: DataFrame,
    quartiles: Mapping[str, Sequence[float] | None],
    multiplier: float = IQR_MULTIPLIER,
    max_percent: float = MAX_OUTLIER_PERCENT,
) -> list[OutlierProfile]:
    """Build outlier profiles from precomputed first and third quartiles in a single scan."""
    bounds, count_exprs = {}, []
    for name, column_quartiles in quartiles.items():
        q1, q3 = column_quartiles or (None, None)
        lower, upper = (
            (q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
            if column_quartiles
            else (None, None)
        )
        bounds[name] = (q1, q3, lower, upper)
        value = null_if_nan(quote(name))
        is_outlier = f"{value} < {literal(lower)} OR {value} > {literal(upper)}"
        count_exprs.append(
            f"array(count({value}), count_if({is_outlier}), count_if({value} = 0))"
        )
    row_count, *column_counts = df.selectExpr("count(*)", *count_exprs).first()
    return [
        OutlierProfile(name, *bounds[name], row_count, *counts, max_percent)
        for name, counts in zip(bounds, column_counts)
    ]


def log_transform_outliers(
    df: DataFrame, profiles: Iterable[OutlierProfile]
) -> DataFrame:
    """Apply each profile's ``applied_scale`` to its column, producing doubles. No rows are dropped.

    The logarithm of a non-positive value is null.
    """
    return apply_scales(
        df, {profile.column_name: profile.applied_scale for profile in profiles}
    )


def apply_scales(df: DataFrame, scales: Mapping[str, str]) -> DataFrame:
    """Apply previously selected transforms so that new rows are consistent with stored rows."""
    return with_expressions(
        df,
        {
            name: _SCALES[scale].format(null_if_nan(quote(name)))
            for name, scale in scales.items()
        },
    )


def build_outlier_report(
    spark: SparkSession, profiles: Iterable[OutlierProfile]
) -> DataFrame:
    """Return a DataFrame with each profiled column's fences, outlier percentage and selected transform."""
    rows = [
        [getattr(profile, name) for name in OUTLIER_REPORT.names]
        for profile in profiles
    ]
    return create_local_df(spark, rows, OUTLIER_REPORT)


def fence_exprs(multiplier: float = IQR_MULTIPLIER) -> list[str]:
    """Return SQL expressions that compute ``lower_fence`` and ``upper_fence`` from columns ``q1`` and ``q3``."""
    margin = f"{literal(float(multiplier))} * (q3 - q1)"
    return [f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"]


def compute_group_fences(
    df: DataFrame, key: str, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the exact IQR fences of ``column`` for each non-null ``key``."""
    quartiles = compute_group_quantiles(
        df.filter(f"{key} IS NOT NULL"), [key], column, {"q1": 0.25, "q3": 0.75}
    )
    return quartiles.selectExpr(key, *fence_exprs(multiplier))


def filter_outside_fences(
    df: DataFrame, fences: DataFrame, key: str, column: str, broadcast_bytes: int = 0
) -> DataFrame:
    """Return rows whose value is strictly outside their group's fences, with the fence columns added."""
    candidates = df.filter(f"{key} IS NOT NULL AND {null_if_nan(column)} IS NOT NULL")
    joined = lookup_join(
        candidates, fences, [key], "inner", broadcast_bytes=broadcast_bytes
    )
    return joined.filter(f"{column} < lower_fence OR {column} > upper_fence")


def find_group_outliers(
    df: DataFrame, key: str, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return rows that are IQR outliers within their group."""
    return filter_outside_fences(
        df,
        materialize(compute_group_fences(df, key, column, multiplier), "fences"),
        key,
        column,
    )
