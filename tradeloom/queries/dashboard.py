"""Queries for the dashboard charts and monitor tables. Filterable queries take the user's ``selection``."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators import dashboard
from tradeloom.operators.filters import Selection, count_selections
from tradeloom.plans.panels import dashboard_panels, stack_panels
from tradeloom.plans.reporting import display_table
from tradeloom.queries.encoding import DECODE_FOR_DISPLAY_SQL
from tradeloom.queries.inputs import load_standard_encoded
from tradeloom.queries.reports import TRANSACTIONS_SQL
from tradeloom.sources.stores import FolderStore, TableStore, publish
from tradeloom.sources.tables import resolve_output_store

# Default filters for the charts, the monitor and the export.
_PERIOD = {"start": date(2023, 1, 1), "end": date(2024, 12, 31)}
MONITORED_SECTORS = ("Energy", "Finance", "Technology")
CHARTS = Selection(account_types=schemas.ACCOUNT_TYPES, **_PERIOD)
MONITOR = Selection(sectors=MONITORED_SECTORS, **_PERIOD)
EXPORT = Selection(
    sectors=("Consumer", "Finance", "Technology"), account_types=("Retail",), **_PERIOD
)

SAVED_SELECTIONS = {
    "all": Selection(),
    "one_day": Selection(start=date(2024, 3, 15)),
    "tickers": Selection(tickers=("STK001", "STK003", "STK020")),
    "sectors": Selection(sectors=("Energy", "Unknown")),
    "combined": Selection(
        ("STK001", "STK003", "STK007"),
        ("Technology",),
        ("Retail",),
        date(2024, 1, 1),
        date(2024, 12, 31),
    ),
    "reversed": Selection(start=date(2024, 12, 31), end=date(2024, 1, 1)),
}

_READABLE_ROWS_SQL = f"""
SELECT * REPLACE (replace(stock_sector, 'Other', 'Unknown') AS stock_sector),
       if(day_name BETWEEN 0 AND 6, {list(schemas.DAY_NAMES)}[day_name + 1], NULL) AS day_name_str,
       if(is_holiday = 1, 'Holiday', 'Regular Day') AS day_type,
       date_trunc('month', trade_date)::DATE AS trade_month
FROM ({TRANSACTIONS_SQL})
"""
_IN_PERIOD_SQL = "trade_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"
_CHART_ROWS_SQL = f"FROM ({_READABLE_ROWS_SQL}) WHERE {_IN_PERIOD_SQL} AND customer_account_type != 'Unknown'"
QUANTITY_TIER_SQL = "CASE WHEN quantity > 5000 THEN 'High' WHEN quantity > 1000 THEN 'Medium' ELSE 'Low' END"


def _rows(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    return dashboard.build_dashboard_table(
        load_standard_encoded(spark, data_dir, selection.days), selection
    )


def load_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard columns, with decoded tickers, categories and days, and customer ids as strings."""
    read_schema = schemas.build_encoded_schema("row_seq", *dashboard.SOURCE_COLUMNS)
    encoded = FolderStore(spark, data_dir).read_with_text(
        "encoded_trades", read_schema, ["customer_id", "stock_ticker"]
    )
    return dashboard.build_dashboard_table(encoded)


LOAD_DASHBOARD_TABLE_SQL = f"""
SELECT row_seq, trade_date, customer_id::VARCHAR AS customer_id, stock_ticker, transaction_type, customer_account_type,
       stock_sector, day_name_str, day_type, stock_price, total_trade_amount
FROM ({_READABLE_ROWS_SQL})
"""


def amount_by_ticker(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """The money traded per ticker."""
    return dashboard.amount_by_ticker(_rows(spark, data_dir, selection))


AMOUNT_BY_TICKER_SQL = f"""
SELECT stock_ticker, coalesce(sum(total_trade_amount), 0) AS total_trading_volume
FROM ({_CHART_ROWS_SQL}) WHERE stock_ticker IS NOT NULL GROUP BY ALL
"""


def sector_price_filtered(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return the average trade price per sector."""
    return dashboard.avg_price_by_sector(_rows(spark, data_dir, selection))


SECTOR_PRICE_FILTERED_SQL = f"""
SELECT stock_sector, avg(stock_price) AS average_price FROM ({_CHART_ROWS_SQL}) GROUP BY ALL
"""


def trades_by_side(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Count buy and sell trades."""
    return dashboard.trades_by_side(_rows(spark, data_dir, selection))


TRADES_BY_SIDE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY count DESC, transaction_type)::INT AS sort_position
FROM (SELECT transaction_type, count(*) AS count FROM ({_CHART_ROWS_SQL}) GROUP BY ALL)
"""


def activity_by_weekday(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Count trades per day of the week, starting with Monday."""
    return dashboard.activity_by_weekday(_rows(spark, data_dir, selection))


ACTIVITY_BY_WEEKDAY_SQL = f"""
SELECT day_name_str, count(*) AS total_activity, day_name + 1 AS sort_position
FROM ({_CHART_ROWS_SQL}) WHERE day_name_str IS NOT NULL GROUP BY ALL
"""


def trades_per_customer(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Count trades per customer, ordered by numeric customer id."""
    return dashboard.trades_per_customer(_rows(spark, data_dir, selection))


TRADES_PER_CUSTOMER_SQL = f"""
SELECT id::VARCHAR AS customer_id, transaction_count, row_number() OVER (ORDER BY id) AS sort_position
FROM (SELECT customer_id AS id, count(*) AS transaction_count FROM ({_CHART_ROWS_SQL}) GROUP BY ALL)
WHERE id IS NOT NULL
"""


def top_customers(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by total trade amount."""
    return dashboard.top_customers(_rows(spark, data_dir, selection), k)


TOP_CUSTOMERS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_trade_amount DESC, customer_id)::INT AS sort_position
FROM (SELECT customer_id, coalesce(sum(total_trade_amount), 0) AS total_trade_amount
      FROM ({_CHART_ROWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY ALL)
QUALIFY sort_position <= 10
"""


def amount_distribution_by_account_type(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return exact box-plot statistics of the trade amounts per account type."""
    return dashboard.amount_distribution_by_account_type(
        _rows(spark, data_dir, selection)
    )


AMOUNT_DISTRIBUTION_BY_ACCOUNT_TYPE_SQL = f"""
SELECT customer_account_type, count(x) AS amount_count, min(x) AS min_amount, quantile_cont(x, 0.25) AS q1_amount,
       median(x) AS median_amount, quantile_cont(x, 0.75) AS q3_amount, max(x) AS max_amount
FROM (SELECT customer_account_type, total_trade_amount AS x FROM ({_CHART_ROWS_SQL})) GROUP BY ALL
"""


def filtered_row_count(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Count the trades that match each named selection."""
    return count_selections(_rows(spark, data_dir), selections)


FILTERED_ROW_COUNT_SQL = f"""
FROM (
    SELECT count(*) AS "all",
           count(*) FILTER (trade_date = DATE '2024-03-15') AS one_day,
           count(*) FILTER (stock_ticker IN ('STK001', 'STK003', 'STK020')) AS tickers,
           count(*) FILTER (stock_sector IN ('Energy', 'Unknown')) AS sectors,
           count(*) FILTER (stock_ticker IN ('STK001', 'STK003', 'STK007') AND stock_sector = 'Technology'
                            AND customer_account_type = 'Retail' AND year(trade_date) = 2024) AS combined,
           0::BIGINT AS reversed
    FROM ({_READABLE_ROWS_SQL})
) UNPIVOT (row_count FOR selection_name IN (COLUMNS(*)))
"""


def avg_price_by_sector_and_side(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return the average buy and sell prices per sector."""
    return dashboard.avg_price_by_sector_and_side(_rows(spark, data_dir, selection))


AVG_PRICE_BY_SECTOR_AND_SIDE_SQL = f"""
SELECT stock_sector, transaction_type, avg(stock_price) AS average_price FROM ({_CHART_ROWS_SQL}) GROUP BY ALL
"""


def avg_amount_by_day_type(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return the average trade amount on holidays and on regular days."""
    return dashboard.avg_amount_by_day_type(_rows(spark, data_dir, selection))


AVG_AMOUNT_BY_DAY_TYPE_SQL = f"""
SELECT day_type, avg(total_trade_amount) AS avg_trade_amount FROM ({_CHART_ROWS_SQL}) GROUP BY ALL
"""


def amount_by_day_type(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return the total trade amount on holidays and on regular days, with each one's share of the grand total."""
    return dashboard.amount_by_day_type(_rows(spark, data_dir, selection))


AMOUNT_BY_DAY_TYPE_SQL = f"""
SELECT *, total_amount / nullif(sum(total_amount) OVER (), 0) AS amount_share
FROM (SELECT day_type, coalesce(sum(total_trade_amount), 0) AS total_amount FROM ({_CHART_ROWS_SQL}) GROUP BY ALL)
"""


def amount_by_sector_and_day_type(
    spark: SparkSession, data_dir: str, selection: Selection = CHARTS
) -> DataFrame:
    """Return each sector's total trade amount on holidays and on regular days."""
    return dashboard.amount_by_sector_and_day_type(_rows(spark, data_dir, selection))


AMOUNT_BY_SECTOR_AND_DAY_TYPE_SQL = f"""
SELECT stock_sector, day_type, coalesce(sum(total_trade_amount), 0) AS total_amount
FROM ({_CHART_ROWS_SQL}) GROUP BY ALL
"""


def liquidity_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = MONITOR
) -> DataFrame:
    """Count trades per quantity tier for the monitor. A missing sector defaults to the first, as in the display table."""
    encoded = load_standard_encoded(spark, data_dir, selection.days)
    return dashboard.liquidity_distribution(
        dashboard.build_dashboard_table(
            encoded, selection, no_sector=schemas.SECTORS[0]
        )
    )


LIQUIDITY_DISTRIBUTION_SQL = f"""
SELECT {QUANTITY_TIER_SQL} AS tier, count(*) AS count
FROM ({_READABLE_ROWS_SQL}) WHERE {_IN_PERIOD_SQL} AND stock_sector IN {MONITORED_SECTORS} GROUP BY ALL
"""


def latest_trades(
    spark: SparkSession, data_dir: str, selection: Selection = MONITOR, n: int = 100
) -> DataFrame:
    """Return the last ``n`` trades by arrival order, newest first, decoded for the monitor."""
    return dashboard.latest_trades(
        display_table(FolderStore(spark, data_dir), selection), n=n
    )


LATEST_TRADES_SQL = f"""
SELECT row_number() OVER (ORDER BY row_seq DESC)::INT AS sort_position, *
FROM ({DECODE_FOR_DISPLAY_SQL}) WHERE {_IN_PERIOD_SQL} AND stock_sector IN {MONITORED_SECTORS}
QUALIFY sort_position <= 100
"""


def export_filtered_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = EXPORT,
) -> DataFrame:
    """Export the decoded trades that match ``selection`` to ``filtered_trades.csv`` and return them."""
    filtered_df = display_table(FolderStore(spark, data_dir), selection)
    return publish(
        resolve_output_store(spark, output_dir, "export").as_csv(),
        "filtered_trades",
        filtered_df,
    )


EXPORT_FILTERED_TRADES_SQL = f"""
FROM ({DECODE_FOR_DISPLAY_SQL})
WHERE {_IN_PERIOD_SQL} AND stock_sector IN ('Consumer', 'Finance', 'Technology') AND customer_account_type = 'Retail'
"""


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: TableStore | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Return the rows for all charts and the monitor. Filters default to all values in the published reports."""
    source = FolderStore(spark, data_dir)
    return stack_panels(dashboard_panels(source, target or source, selection))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades for every combination of the month, ticker, sector and account type filters."""
    return dashboard.build_filter_cube(_rows(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
SELECT lpad(bin(15 - grouping(trade_month, stock_ticker, stock_sector, customer_account_type)), 4, '0') AS grouped_by,
       trade_month, stock_ticker, stock_sector, customer_account_type,
       count(*) AS trade_count, coalesce(sum(total_trade_amount), 0) AS total_amount, avg(stock_price) AS average_price
FROM ({_READABLE_ROWS_SQL})
GROUP BY CUBE (trade_month, stock_ticker, stock_sector, customer_account_type) HAVING count(*) > 0
"""


def sector_price_trend(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the month-over-month trend in each sector's average trade price."""
    return dashboard.sector_price_trend(_rows(spark, data_dir, selection))


SECTOR_PRICE_TREND_SQL = f"""
WITH months AS (
    SELECT stock_sector, trade_month, count(*) AS trade_count, avg(stock_price) AS average_price,
           sum(stock_price * quantity) FILTER (quantity > 0) / sum(quantity) FILTER (quantity > 0) AS weighted_price
    FROM ({_READABLE_ROWS_SQL}) WHERE trade_month IS NOT NULL AND stock_price IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.average_price / nullif(earlier.average_price, 0) AS month_ratio
FROM months AS m
LEFT JOIN months AS earlier
       ON earlier.stock_sector = m.stock_sector AND earlier.trade_month + INTERVAL 1 MONTH = m.trade_month
"""


def top_customers_per_ticker(
    spark: SparkSession, data_dir: str, selection: Selection = Selection(), k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers per ticker by total trade amount, with their share of the ticker's total."""
    return dashboard.top_customers_per_ticker(_rows(spark, data_dir, selection), k)


TOP_CUSTOMERS_PER_TICKER_SQL = f"""
SELECT *, total_amount / nullif(sum(total_amount) OVER (PARTITION BY stock_ticker), 0) AS amount_share,
       row_number() OVER (PARTITION BY stock_ticker ORDER BY total_amount DESC, customer_id)::INT AS sort_position
FROM (SELECT stock_ticker, customer_id, sum(total_trade_amount) AS total_amount
      FROM ({_READABLE_ROWS_SQL}) GROUP BY ALL)
WHERE stock_ticker IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
QUALIFY sort_position <= 10
"""
