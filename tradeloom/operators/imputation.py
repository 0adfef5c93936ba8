"""Missing value profiling and median imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tradeloom import schemas
from tradeloom.functions.missing import nan_to_null, null_if_nan
from tradeloom.functions.sql_text import case_when, literal, quote, with_expressions
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import materialize
from tradeloom.sources.small import create_local_df

IMPUTATION_LOOKUP = schemas.table(
    column_name=schemas.STRING,
    original_value=schemas.DOUBLE,
    imputed_value=schemas.DOUBLE,
)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column in a single scan."""
    entries = ", ".join(
        f"struct({literal(name)} AS name, count({quote(name)}) AS filled)"
        for name in df.columns
    )
    totals = nan_to_null(df).selectExpr(
        "count(*) AS row_count", f"array({entries}) AS entries"
    )
    return totals.selectExpr("row_count", "inline(entries)").selectExpr(
        "name AS column_name",
        "row_count",
        "row_count - filled AS missing_count",
        "row_count > filled AS has_missing",
    )


def fit_medians(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, float | None]:
    """Compute the exact median of each numeric column with missing values, or None if all its values are missing."""
    columns = numeric_columns(df) if columns is None else list(columns)
    if not columns:
        return {}
    missing_flags = df.selectExpr(
        *(f"count(*) > count({null_if_nan(quote(name))})" for name in columns)
    ).first()
    medians = compute_column_quantiles(
        df,
        [name for name, has_missing in zip(columns, missing_flags) if has_missing],
        [0.5],
    )
    return {
        name: quantiles[0] if quantiles else None for name, quantiles in medians.items()
    }


def impute_median(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill missing values with each column's fitted median. This is a plain projection, so it also works on streams."""
    impute_exprs = {
        name: f"coalesce({null_if_nan(quote(name))}, {literal(median)})"
        for name, median in medians.items()
    }
    return with_expressions(df, impute_exprs)


def imputation_lookup(
    spark: SparkSession, medians: Mapping[str, float | None]
) -> DataFrame:
    """Build an audit table with the original (null) value and the imputed value for each column."""
    return create_local_df(
        spark,
        [(name.upper(), None, median) for name, median in medians.items()],
        IMPUTATION_LOOKUP,
    )


def impute_group_median(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the group median, falling back to the column's overall median.

    Each column is followed by ``<column>_source``: ``given``, ``group``, ``overall`` or ``none``. Rows with no missing
    values (the vast majority) bypass the join and are never shuffled.
    """
    normalized_df = with_expressions(df, {name: null_if_nan(name) for name in columns})

    def fit_group_medians() -> DataFrame:
        unpivoted_df = normalized_df.filter(f"{key} IS NOT NULL").unpivot(
            key, list(columns), "_column", "_measure"
        )
        medians = compute_group_quantiles(
            unpivoted_df, [key, "_column"], "_measure", {"median": 0.5}
        )
        pivot_exprs = (
            F.expr(f"max(if(_column = {literal(name)}, median, NULL)) AS _{name}")
            for name in columns
        )
        return materialize(medians.groupBy(key).agg(*pivot_exprs), "group-medians")

    group_medians, overall_medians = run_concurrently(
        df.sparkSession,
        [
            fit_group_medians,
            lambda: compute_column_quantiles(normalized_df, columns, [0.5]),
        ],
    )
    has_missing = " OR ".join(f"{name} IS NULL" for name in columns)
    joined_df = lookup_join(normalized_df.filter(has_missing), group_medians, [key])
    joined_df = joined_df.unionByName(
        normalized_df.filter(f"NOT ({has_missing})"), allowMissingColumns=True
    )

    output_exprs = [quote(name) for name in df.columns if name not in columns]
    for name in columns:
        fallback = overall_medians[name][0] if overall_medians[name] else None
        source_expr = case_when(
            [(f"{name} IS NOT NULL", "'given'"), (f"_{name} IS NOT NULL", "'group'")],
            "'none'" if fallback is None else "'overall'",
        )
        output_exprs += [
            f"coalesce({name}, _{name}, {literal(fallback)}) AS {name}",
            f"{source_expr} AS {name}_source",
        ]
    return joined_df.selectExpr(*output_exprs)
