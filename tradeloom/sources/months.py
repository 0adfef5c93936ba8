"""Monthly partitioning of trade tables, which enables partition pruning for date filters."""

import datetime

from pyspark.sql import DataFrame

from tradeloom.functions.sql_text import literal
from tradeloom.sources import files
from tradeloom.sources.parquet_files import write_prepartitioned, write_parquet

MONTH_COLUMN = "trade_month"
TRADE_MONTH_EXPR = "trunc(trade_date, 'month')"

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Start and end dates, both inclusive.
DateRange = tuple[datetime.date, datetime.date]


def with_month(trades_df: DataFrame) -> DataFrame:
    """Add the month partition column: the first day of the trade's month, or null if ``trade_date`` is null."""
    return trades_df.selectExpr("*", f"{TRADE_MONTH_EXPR} AS {MONTH_COLUMN}")


def write_by_month(trades_df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Overwrite ``path``, partitioned by month. Rows are first rebalanced by month, splitting large months evenly.

    Pass ``rebalance=False`` to skip the shuffle when rows are already clustered, e.g. read from monthly files.
    """
    if rebalance:
        write_parquet(
            with_month(trades_df).hint("rebalance", MONTH_COLUMN), path, [MONTH_COLUMN]
        )
    else:
        write_prepartitioned(with_month(trades_df), path, [MONTH_COLUMN])
    preserve_schema_if_empty(trades_df, path)


def preserve_schema_if_empty(trades_df: DataFrame, path: str) -> None:
    """Write a schema-only file if ``path`` has no partitions, since an empty partitioned write produces no data files."""
    if not any(
        name.startswith(f"{MONTH_COLUMN}=")
        for name in files.list_names(trades_df.sparkSession, path)
    ):
        trades_df.limit(0).write.parquet(f"{path}/{MONTH_COLUMN}={NULL_PARTITION}")


def prune_month_partitions(df: DataFrame, date_range: DateRange | None) -> DataFrame:
    """Filter to the months overlapping ``date_range`` and drop the month column. No-op if that column is absent."""
    if date_range and MONTH_COLUMN in df.columns:
        df = df.filter(
            f"{MONTH_COLUMN} >= {literal(date_range[0].replace(day=1))} AND {MONTH_COLUMN} <= {literal(date_range[1])}"
        )
    return df.drop(MONTH_COLUMN)
