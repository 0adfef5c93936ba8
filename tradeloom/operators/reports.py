"""The ten predefined reports.

Each report takes *totals*: rows of grouping columns and additive measures, either at trade grain or pre-aggregated.
The same definition therefore supports a standalone report, the job that computes all ten from a shared rollup, and
the incremental refresh that adds each load to the stored totals.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.labels import format_ticker, decode_standard_category
from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, with_expressions
from tradeloom.operators.ordering import rank_report, top_k

CATEGORY_KEYS = (
    "stock_ticker",
    "stock_sector",
    "transaction_type",
    "customer_account_type",
    "day_name",
    "is_weekend",
    "is_holiday",
    "stock_liquidity_tier",
)

# SQL expression for each measure at trade grain. Decimal sums don't depend on row order.
_CATEGORY_MEASURES = {
    "trade_count": "1L",
    "quantity": "quantity",
    "price": "stock_price",
    "price_count": "bigint(stock_price IS NOT NULL)",
    "amount": "total_trade_amount",
    "amount_count": "bigint(total_trade_amount IS NOT NULL)",
    "exact_amount": "CAST(total_trade_amount AS DECIMAL(38, 6))",
}
_CUSTOMER_MEASURES = {"id_count": "bigint(transaction_id IS NOT NULL)"}


def build_transactions_view(encoded_trades: DataFrame) -> DataFrame:
    """Decode ticker, side, account type and sector, and replace NaN with null. Days and flags stay encoded."""
    label_exprs = {
        "stock_ticker": format_ticker("stock_ticker"),
        "transaction_type": decode_standard_category("transaction_type"),
        "customer_account_type": decode_standard_category("customer_account_type"),
        "stock_sector": decode_standard_category("stock_sector", default="Other"),
    }
    numeric_exprs = {
        name: null_if_nan(name)
        for name in (
            "quantity",
            "average_trade_size",
            "stock_price",
            "total_trade_amount",
        )
    }
    return with_expressions(encoded_trades, label_exprs | numeric_exprs)


def select_trade_measures(transactions: DataFrame) -> DataFrame:
    """Select each trade's grouping columns and measures. Spark prunes the columns a report doesn't use."""
    measures = _CATEGORY_MEASURES | _CUSTOMER_MEASURES
    return transactions.selectExpr(
        *CATEGORY_KEYS,
        "customer_id",
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )


def _roll_up(
    totals: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def aggregate_by_category(totals: DataFrame) -> DataFrame:
    """Aggregate totals by category keys. The result feeds nine reports and doesn't grow with the trade count."""
    return _roll_up(totals, CATEGORY_KEYS, _CATEGORY_MEASURES)


def aggregate_by_customer(totals: DataFrame) -> DataFrame:
    """Aggregate totals by customer for the active customers report."""
    return _roll_up(totals, ["customer_id"], _CUSTOMER_MEASURES)


def volume_by_ticker(totals: DataFrame) -> DataFrame:
    """Return the trading volume per ticker, ordered by ticker."""
    volumes = totals.groupBy("stock_ticker").agg(
        F.expr("sum(quantity) AS total_trading_volume")
    )
    return rank_report(volumes, "stock_ticker")


def avg_price_by_sector(totals: DataFrame) -> DataFrame:
    """Return the average trade price per sector, not weighted by quantity."""
    return totals.groupBy("stock_sector").agg(
        F.expr("try_divide(sum(price), sum(price_count)) AS average_price")
    )


def weekend_trades_by_side(totals: DataFrame) -> DataFrame:
    """Count weekend trades by transaction type."""
    return (
        totals.filter("is_weekend = 1")
        .groupBy("transaction_type")
        .agg(F.expr("sum(trade_count) AS count"))
    )


def active_customers(totals: DataFrame, more_than: int = 10) -> DataFrame:
    """Return customers whose count of trades with a non-null transaction ID exceeds ``more_than``."""
    counts = totals.groupBy("customer_id").agg(
        F.expr("sum(id_count) AS transaction_count")
    )
    return counts.filter(f"transaction_count > {more_than}")


def amount_by_weekday(totals: DataFrame) -> DataFrame:
    """Rank day-of-week codes by total trade amount, descending."""
    amounts = totals.groupBy("day_name").agg(F.expr("sum(amount) AS total_amount"))
    return rank_report(amounts, F.desc("total_amount"), "day_name")


def top_tickers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` tickers by trading volume."""
    volumes = totals.groupBy("stock_ticker").agg(
        F.expr("sum(quantity) AS total_quantity")
    )
    return top_k(volumes, k, F.desc("total_quantity"), "stock_ticker")


def avg_amount_by_account_type(totals: DataFrame) -> DataFrame:
    """Return the average trade amount per account type."""
    avg_amount = F.expr(
        "try_divide(sum(amount), sum(amount_count)) AS avg_trade_amount"
    )
    return totals.groupBy("customer_account_type").agg(avg_amount)


def trades_by_holiday(totals: DataFrame) -> DataFrame:
    """Count trades by holiday flag."""
    return totals.groupBy("is_holiday").agg(
        F.expr("sum(trade_count) AS transaction_count")
    )


def weekend_volume_by_sector(totals: DataFrame) -> DataFrame:
    """Rank sectors by weekend trading volume, descending."""
    volumes = (
        totals.filter("is_weekend = 1")
        .groupBy("stock_sector")
        .agg(F.expr("sum(quantity) AS total_volume"))
    )
    return rank_report(volumes, F.desc("total_volume"), "stock_sector")


def amount_by_liquidity_and_side(totals: DataFrame) -> DataFrame:
    """Sum trade amounts by liquidity tier and side as exact decimals, rounding to cents only after aggregation."""
    keys = ("stock_liquidity_tier", "transaction_type")
    amounts = totals.groupBy(*keys).agg(
        F.expr("CAST(sum(exact_amount) AS DECIMAL(20, 2)) AS total_amount")
    )
    return rank_report(amounts, *keys)


class Report(NamedTuple):
    """A report definition: its compute function and whether it reads customer totals instead of category totals."""

    compute: Callable[[DataFrame], DataFrame]
    per_customer: bool = False


# Reports keyed by published table name. Dashboards depend on these names.
REPORTS = {
    "spark_analytics_1": Report(volume_by_ticker),
    "spark_analytics_2": Report(avg_price_by_sector),
    "spark_analytics_3": Report(weekend_trades_by_side),
    "spark_analytics_4": Report(active_customers, per_customer=True),
    "spark_analytics_5": Report(amount_by_weekday),
    "spark_sql_1": Report(top_tickers),
    "spark_sql_2": Report(avg_amount_by_account_type),
    "spark_sql_3": Report(trades_by_holiday),
    "spark_sql_4": Report(weekend_volume_by_sector),
    "spark_sql_5": Report(amount_by_liquidity_and_side),
}


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame with columns ``report_table``, ``group_key``, ``sub_key`` and ``measure``."""
    report_dfs = []
    for name, report in reports.items():
        group_key, *sub_keys, measure = [
            column for column in report.columns if column != "sort_position"
        ]
        report_dfs.append(
            report.selectExpr(
                f"{literal(name)} AS report_table",
                f"string({group_key}) AS group_key",
                f"string({sub_keys[0] if sub_keys else 'NULL'}) AS sub_key",
                f"double(`{measure}`) AS measure",
            )
        )
    return reduce(DataFrame.union, report_dfs)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`union_reports` results on null-safe keys. ``presence`` shows which inputs contain each row."""
    combined = before.selectExpr("*", "true AS earlier").union(
        after.selectExpr("*", "false AS earlier")
    )
    presence_expr = "CASE WHEN every(earlier) THEN 'before_only' WHEN any(earlier) THEN 'both' ELSE 'after_only' END"
    return combined.groupBy("report_table", "group_key", "sub_key").agg(
        F.expr("max(if(earlier, measure, NULL)) AS measure_before"),
        F.expr("max(if(earlier, NULL, measure)) AS measure_after"),
        F.expr(f"{presence_expr} AS presence"),
    )
