"""Portfolio positions, valuations and realized gains.

Trades are pre-aggregated by day (or quarter) before any window function runs. Each window partition then has at most
two rows per calendar day regardless of trade count, so high-volume customers do not cause data skew.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.sql_text import case_when, literal, format_literals
from tradeloom.operators.integration import (
    join_price,
    get_price_broadcast_threshold,
    add_trade_amount,
    unpivot_prices,
)
from tradeloom.operators.joins import lookup_join

_PARTITION_BY_HOLDING = "PARTITION BY customer_id, stock_ticker"


def forward_fill_prices(prices: DataFrame, end_date: datetime.date | None) -> DataFrame:
    """Forward-fill each ticker's non-null prices for every ``calendar_day`` from its first price to ``end_date``."""
    quotes = unpivot_prices(prices).filter("stock_price IS NOT NULL")
    next_quote_date = (
        "lead(price_date) OVER (PARTITION BY stock_ticker ORDER BY price_date)"
    )
    intervals = quotes.selectExpr(
        "*",
        f"coalesce(date_sub({next_quote_date}, 1), {literal(end_date)}) AS valid_to",
    )
    return intervals.selectExpr(
        "stock_ticker",
        "explode(sequence(price_date, valid_to)) AS calendar_day",
        "price_date",
        "stock_price",
    )


def join_last_price(df: DataFrame, prices: DataFrame, date_col: str) -> DataFrame:
    """Add the ticker's latest non-null price on or before ``date_col``, along with its ``price_date``.

    Prices are forward-filled to every calendar day, which makes the as-of join an equi-join and avoids sorting ``df``.
    """
    start_date, end_date, quoted_days = prices.selectExpr(
        "min(price_date)", "max(price_date)", "count(*)"
    ).first()
    calendar_days = (end_date - start_date).days + 1 if end_date else 1
    threshold = (
        get_price_broadcast_threshold(prices)
        * min(quoted_days, calendar_days)
        // calendar_days
    )
    keyed = df.selectExpr(
        "*",
        f"if({date_col} > {literal(end_date)}, {literal(end_date)}, {date_col}) AS calendar_day",
    )
    daily_prices = forward_fill_prices(prices, end_date)
    return lookup_join(
        keyed, daily_prices, ["stock_ticker", "calendar_day"], broadcast_bytes=threshold
    ).drop("calendar_day")


def value_trades_as_of(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each trade at the last known price, so trades on weekends and other unpriced days get an amount."""
    columns = ["transaction_id", "trade_date", "stock_ticker", "quantity"]
    priced_trades = join_last_price(trades.selectExpr(*columns), prices, "trade_date")
    price_age_expr = "datediff(trade_date, price_date) AS price_age_days"
    return add_trade_amount(
        priced_trades.selectExpr(*columns, "price_date", "stock_price", price_age_expr)
    )


def _position_changes(trades: DataFrame) -> DataFrame:
    """Return BUY and SELL trades with a non-null customer, ticker, date and quantity."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("customer_id", "stock_ticker", "trade_date", "quantity")
    )
    return trades.filter(f"{is_complete} AND transaction_type IN ('BUY', 'SELL')")


def _aggregate_daily_flows(trades: DataFrame) -> DataFrame:
    return (
        _position_changes(trades)
        .groupBy("customer_id", "stock_ticker", "trade_date")
        .agg(
            F.expr("sum(if(transaction_type = 'BUY', quantity, 0)) AS bought_quantity"),
            F.expr("sum(if(transaction_type = 'SELL', quantity, 0)) AS sold_quantity"),
        )
    )


def running_positions(trades: DataFrame) -> DataFrame:
    """Compute the closing position per customer and ticker for each day with trades."""
    running_window = (
        f"OVER ({_PARTITION_BY_HOLDING} ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    return _aggregate_daily_flows(trades).selectExpr(
        "*",
        f"sum(bought_quantity - sold_quantity) {running_window} AS closing_position",
    )


def compute_quarter_end_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each customer's long and short holdings at the last known prices as of the end of each quarter in ``prices``."""
    quarter_end_expr = "last_day(add_months(trunc(price_date, 'quarter'), 2))"
    quarter_ends = sorted(
        row[0]
        for row in prices.filter("price_date IS NOT NULL")
        .selectExpr(quarter_end_expr)
        .distinct()
        .collect()
    )
    quarter_index = case_when(
        (
            (f"trade_date <= {literal(end)}", str(i))
            for i, end in enumerate(quarter_ends)
        ),
        "int(NULL)",
    )

    changes = (
        _position_changes(trades)
        .filter(f"trade_date <= {literal(max(quarter_ends, default=None))}")
        .groupBy("customer_id", "stock_ticker", F.expr(quarter_index).alias("quarter"))
        .agg(F.expr("sum(if(transaction_type = 'BUY', quantity, -quantity)) AS change"))
    )
    window = f"OVER ({_PARTITION_BY_HOLDING} ORDER BY quarter)"
    intervals = changes.selectExpr(
        "*",
        f"sum(change) {window} AS shares",
        f"lead(quarter, 1, {len(quarter_ends)}) {window} AS next_change",
    )
    valuation_dates = f"slice(CAST(array({format_literals(quarter_ends)}) AS ARRAY<DATE>), quarter + 1, next_change - quarter)"
    holdings = intervals.filter("shares != 0").selectExpr(
        "customer_id",
        "stock_ticker",
        "shares",
        f"explode({valuation_dates}) AS valuation_date",
    )
    return (
        join_last_price(holdings, prices, "valuation_date")
        .groupBy("customer_id", "valuation_date")
        .agg(
            F.expr("count(*) AS holding_count"),
            F.expr("count_if(stock_price IS NULL) AS unpriced_count"),
            F.expr(
                "coalesce(sum(if(shares > 0, shares * stock_price, NULL)), 0D) AS long_value"
            ),
            F.expr(
                "coalesce(sum(if(shares < 0, -shares * stock_price, NULL)), 0D) AS short_value"
            ),
        )
    )


def compute_realized_gains(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute realized gains per customer, ticker and year using FIFO lot matching.

    Cumulative daily buy and sell quantities define the lot boundaries. Each segment between consecutive boundaries
    belongs to the buy lot and the sell lot that end next. A single pass over the boundaries in descending order
    finds both, which avoids joining buy lots to sell lots.
    """
    daily_flows = join_price(
        _aggregate_daily_flows(trades.filter("quantity > 0")), prices
    ).filter("stock_price IS NOT NULL")
    running_window = (
        f"OVER ({_PARTITION_BY_HOLDING} ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_flows = daily_flows.selectExpr(
        "*",
        "struct(trade_date AS day, CAST(stock_price AS DECIMAL(18, 4)) AS price) AS lot",
        f"sum(bought_quantity) {running_window} AS bought",
        f"sum(sold_quantity) {running_window} AS sold",
    )
    unpivot_expr = "stack(2, true, bought_quantity, bought, false, sold_quantity, sold) AS (is_buy, lot_size, lot_end)"
    lot_boundaries = cumulative_flows.selectExpr(
        "customer_id", "stock_ticker", "lot", unpivot_expr
    ).filter("lot_size > 0")

    descending_window = f"{_PARTITION_BY_HOLDING} ORDER BY lot_end DESC, is_buy"
    segments = lot_boundaries.selectExpr(
        "customer_id",
        "stock_ticker",
        f"lot_end - lead(lot_end, 1, 0) OVER ({descending_window}) AS shares",
        f"last(if(is_buy, lot, NULL), true) OVER ({descending_window} ROWS UNBOUNDED PRECEDING) AS buy",
        f"last(if(is_buy, NULL, lot), true) OVER ({descending_window} ROWS UNBOUNDED PRECEDING) AS sale",
    )
    amount_template = (
        "CAST(sum(CAST(shares AS DECIMAL(19, 0)) * {}.price) AS DECIMAL(28, 4))"
    )
    return (
        segments.filter("shares > 0 AND buy IS NOT NULL AND sale IS NOT NULL")
        .groupBy(
            "customer_id",
            "stock_ticker",
            F.expr("year(greatest(buy.day, sale.day))").alias("gain_year"),
        )
        .agg(
            F.expr("sum(shares) AS matched_quantity"),
            F.expr(f"{amount_template.format('buy')} AS cost"),
            F.expr(f"{amount_template.format('sale')} AS proceeds"),
        )
        .selectExpr("*", "CAST(proceeds - cost AS DECIMAL(28, 4)) AS realized_gain")
    )
