"""Portfolio queries for customer positions, valuations and realised gains."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import portfolio
from tradeloom.queries.cleaning import PRICE_CELLS_SQL
from tradeloom.sources.tables import load_table

_PRESENT_PRICES_SQL = f"FROM ({PRICE_CELLS_SQL}) WHERE stock_price IS NOT NULL"

_POSITION_CHANGES_SQL = """
SELECT *, if(transaction_type = 'BUY', quantity, -quantity) AS change FROM trades
WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND trade_date IS NOT NULL AND quantity IS NOT NULL
  AND transaction_type IN ('BUY', 'SELL')
"""


def _load_trades_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "trades"), load_table(
        spark, data_dir, "daily_trade_prices"
    )


def price_trades_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each trade at its ticker's latest price on or before the trade date, with no staleness limit."""
    return portfolio.value_trades_as_of(*_load_trades_and_prices(spark, data_dir))


PRICE_TRADES_AS_OF_SQL = f"""
SELECT transaction_id, trade_date, t.stock_ticker, quantity, price_date, stock_price,
       (trade_date - price_date)::INT AS price_age_days, stock_price * quantity AS total_trade_amount
FROM trades AS t
ASOF LEFT JOIN ({_PRESENT_PRICES_SQL}) AS p ON t.stock_ticker = p.stock_ticker AND trade_date >= price_date
"""


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's closing position per ticker for every day they traded it."""
    return portfolio.running_positions(load_table(spark, data_dir, "trades"))


RUNNING_POSITIONS_SQL = f"""
SELECT customer_id, stock_ticker, trade_date,
       coalesce(sum(quantity) FILTER (transaction_type = 'BUY'), 0)::BIGINT AS bought_quantity,
       coalesce(sum(quantity) FILTER (transaction_type = 'SELL'), 0)::BIGINT AS sold_quantity,
       sum(sum(change)) OVER (PARTITION BY customer_id, stock_ticker ORDER BY trade_date)::BIGINT AS closing_position
FROM ({_POSITION_CHANGES_SQL}) GROUP BY customer_id, stock_ticker, trade_date
"""


def quarter_end_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each customer's long and short holdings at every quarter end, using the last known prices."""
    return portfolio.compute_quarter_end_values(
        *_load_trades_and_prices(spark, data_dir)
    )


QUARTER_END_PORTFOLIO_VALUE_SQL = f"""
WITH quarter_ends AS (
    SELECT DISTINCT (date_trunc('quarter', price_date) + INTERVAL 3 MONTH)::DATE - 1 AS valuation_date
    FROM daily_trade_prices
),
holdings AS (
    SELECT customer_id, stock_ticker, valuation_date, sum(change) AS shares
    FROM ({_POSITION_CHANGES_SQL}) JOIN quarter_ends ON trade_date <= valuation_date GROUP BY ALL HAVING shares != 0
)
SELECT customer_id, valuation_date, count(*) AS holding_count, count(*) - count(stock_price) AS unpriced_count,
       coalesce(sum(shares * stock_price) FILTER (shares > 0), 0) AS long_value,
       coalesce(sum(-shares * stock_price) FILTER (shares < 0), 0) AS short_value
FROM holdings AS h
ASOF LEFT JOIN ({_PRESENT_PRICES_SQL}) AS p ON h.stock_ticker = p.stock_ticker AND valuation_date >= price_date
GROUP BY ALL
"""


def realized_gains_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's realised gain per ticker and year using FIFO lot matching."""
    return portfolio.compute_realized_gains(*_load_trades_and_prices(spark, data_dir))


REALIZED_GAINS_FIFO_SQL = f"""
WITH lots AS (
    SELECT customer_id, t.stock_ticker, transaction_type, trade_date, quantity,
           stock_price::VARCHAR::DECIMAL(18, 4) AS price,
           sum(quantity) OVER (PARTITION BY customer_id, t.stock_ticker, transaction_type
                               ORDER BY trade_date, quantity ROWS UNBOUNDED PRECEDING)::BIGINT AS last_share
    FROM ({_POSITION_CHANGES_SQL}) AS t
    JOIN ({_PRESENT_PRICES_SQL}) AS p ON t.stock_ticker = p.stock_ticker AND trade_date = price_date
    WHERE quantity > 0
),
matches AS (
    SELECT customer_id, stock_ticker, year(greatest(b.trade_date, s.trade_date))::INT AS gain_year,
           least(b.last_share, s.last_share) - greatest(b.last_share - b.quantity, s.last_share - s.quantity) AS shares,
           b.price AS paid, s.price AS received
    FROM lots AS b JOIN lots AS s USING (customer_id, stock_ticker)
    WHERE b.transaction_type = 'BUY' AND s.transaction_type = 'SELL'
)
SELECT customer_id, stock_ticker, gain_year, sum(shares)::BIGINT AS matched_quantity,
       sum(shares * paid)::DECIMAL(28, 4) AS cost, sum(shares * received)::DECIMAL(28, 4) AS proceeds,
       (proceeds - cost)::DECIMAL(28, 4) AS realized_gain
FROM matches WHERE shares > 0 GROUP BY customer_id, stock_ticker, gain_year
"""
