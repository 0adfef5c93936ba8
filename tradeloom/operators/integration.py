"""Enrich trades with customer, date and stock attributes and the same-day price.

All four joins are left joins: unmatched trades are retained, and duplicate dimension keys cause row fan-out.
"""

from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, quote, with_expressions
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.sizing import SMALL_TABLE_BYTES
from tradeloom.sources.tables import RawTables

PRICE_KEYS = ("trade_date", "stock_ticker")


def unpivot_prices(prices: DataFrame, date_column: str = "price_date") -> DataFrame:
    """Unpivot prices to one row per date and uppercased ticker. Missing prices are retained as nulls."""
    tickers = [name for name in prices.columns if name != date_column]
    map_entries = ", ".join(
        f"{literal(name.upper())}, {null_if_nan(quote(name))}" for name in tickers
    )
    return prices.selectExpr(
        date_column, f"explode(map({map_entries})) AS (stock_ticker, stock_price)"
    )


def get_price_broadcast_threshold(prices: DataFrame) -> int:
    """Return the broadcast threshold for unpivoted price tables, whose size estimates count each date only once."""
    return 4 * SMALL_TABLE_BYTES // max(4, len(prices.columns))


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the join key and account type from the customer dimension."""
    return customers.selectExpr("customer_id", "account_type AS customer_account_type")


def select_date_attributes(dates: DataFrame) -> DataFrame:
    """Select the join key, day name, and weekend and holiday flags from the date dimension."""
    return dates.selectExpr(
        "calendar_date AS trade_date", "day_name", "is_weekend", "is_holiday"
    )


def select_stock_attributes(stocks: DataFrame) -> DataFrame:
    """Select the join key, liquidity tier, sector and industry from the stock dimension."""
    return stocks.selectExpr(
        "stock_ticker",
        "liquidity_tier AS stock_liquidity_tier",
        "sector AS stock_sector",
        "industry AS stock_industry",
    )


def build_price_lookup(prices: DataFrame) -> DataFrame:
    """Build a lookup of non-null prices keyed by trade date and ticker."""
    return (
        unpivot_prices(prices)
        .withColumnRenamed("price_date", "trade_date")
        .filter("stock_price IS NOT NULL")
    )


def join_customer(trades: DataFrame, customers: DataFrame, **options) -> DataFrame:
    """Add the account type. The customer dimension grows with trade volume, so this uses a salted join at scale."""
    return lookup_join(
        trades, select_customer_attributes(customers), ["customer_id"], **options
    )


def join_date(trades: DataFrame, dates: DataFrame, **options) -> DataFrame:
    """Add the day name and the weekend and holiday flags."""
    return lookup_join(
        trades,
        select_date_attributes(dates),
        ["trade_date"],
        broadcast_bytes=SMALL_TABLE_BYTES,
        **options,
    )


def join_stock(trades: DataFrame, stocks: DataFrame, **options) -> DataFrame:
    """Add the stock's liquidity tier, sector and industry."""
    return lookup_join(
        trades,
        select_stock_attributes(stocks),
        ["stock_ticker"],
        broadcast_bytes=SMALL_TABLE_BYTES,
        **options,
    )


def join_price(trades: DataFrame, prices: DataFrame, **options) -> DataFrame:
    """Add the same-day price from the wide price table. Missing prices are not forward-filled."""
    threshold = get_price_broadcast_threshold(prices)
    return lookup_join(
        trades,
        build_price_lookup(prices),
        PRICE_KEYS,
        broadcast_bytes=threshold,
        **options,
    )


def add_trade_amount(priced_trades: DataFrame) -> DataFrame:
    """Add the trade amount (price times quantity), which is not signed by side and is null if either is missing."""
    return with_expressions(
        priced_trades, {"total_trade_amount": null_if_nan("stock_price * quantity")}
    )


def integrate_trades(tables: RawTables, null_safe: bool = False) -> DataFrame:
    """Build the 16-column merged trades table. With ``null_safe``, null keys match null dimension keys."""
    trades = tables.trades.selectExpr(
        "transaction_id",
        "trade_date",
        "customer_id",
        "stock_ticker",
        "transaction_type",
        f"{null_if_nan('quantity')} AS quantity",
        f"{null_if_nan('average_trade_size')} AS average_trade_size",
    )
    options = {"null_safe": null_safe, "key_source": trades}
    # Only the customer join may shuffle, so run it first, while the rows are still narrow.
    merged = join_customer(trades, tables.dim_customer, **options)
    merged = join_date(merged, tables.dim_date, **options)
    merged = join_stock(merged, tables.dim_stock, **options)
    merged = join_price(merged, tables.daily_trade_prices, **options)
    return add_trade_amount(merged).selectExpr(*schemas.MERGED_TRADES.names)
