"""The ten standard reports on encoded trades, run individually, published together, or built by the daily job.

Rows are not deduplicated by transaction id. Aggregates ignore null and NaN, and null keys form their own group.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators import reports
from tradeloom.plans import reporting
from tradeloom.plans.daily import DailyRun
from tradeloom.queries.encoding import ENCODED_WITHOUT_NAN_SQL, STANDARD_CODES_SQL
from tradeloom.queries.inputs import load_standard_encoded, load_full_encoded
from tradeloom.queries.merging import LOAD_MERGED_TRADES_SQL
from tradeloom.sources.stores import FolderStore, TableStore
from tradeloom.sources.tables import resolve_output_store

TRANSACTIONS_SQL = f"""
SELECT * REPLACE (if(stock_ticker >= 0, printf('STK%03d', stock_ticker::BIGINT + 1), NULL) AS stock_ticker),
       CASE WHEN transaction_type_buy THEN 'BUY' WHEN transaction_type_sell THEN 'SELL'
            ELSE 'Unknown' END AS transaction_type,
       CASE WHEN customer_account_type_institutional THEN 'Institutional'
            WHEN customer_account_type_retail THEN 'Retail'
            ELSE 'Unknown' END AS customer_account_type,
       CASE WHEN stock_sector_consumer THEN 'Consumer' WHEN stock_sector_energy THEN 'Energy'
            WHEN stock_sector_finance THEN 'Finance' WHEN stock_sector_healthcare THEN 'Healthcare'
            WHEN stock_sector_technology THEN 'Technology' ELSE 'Other' END AS stock_sector
FROM ({ENCODED_WITHOUT_NAN_SQL})
"""


def _load_trade_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.select_trade_measures(
        reports.build_transactions_view(load_standard_encoded(spark, data_dir))
    )


def volume_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total trading volume per ticker, including both buys and sells."""
    return reports.volume_by_ticker(_load_trade_measures(spark, data_dir))


VOLUME_BY_TICKER_SQL = f"""
SELECT stock_ticker, sum(quantity) AS total_trading_volume,
       row_number() OVER (ORDER BY stock_ticker NULLS FIRST)::INT AS sort_position
FROM ({TRANSACTIONS_SQL}) GROUP BY stock_ticker
"""


def avg_price_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trade price per sector."""
    return reports.avg_price_by_sector(_load_trade_measures(spark, data_dir))


AVG_PRICE_BY_SECTOR_SQL = f"""
SELECT stock_sector, avg(stock_price) AS average_price FROM ({TRANSACTIONS_SQL}) GROUP BY ALL
"""


def weekend_trades_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend trades by side (buy or sell)."""
    return reports.weekend_trades_by_side(_load_trade_measures(spark, data_dir))


WEEKEND_TRADES_BY_SIDE_SQL = f"""
SELECT transaction_type, count(*) AS count FROM ({TRANSACTIONS_SQL}) WHERE is_weekend = 1 GROUP BY ALL
"""


def active_customers(
    spark: SparkSession, data_dir: str, count_threshold: int = 10
) -> DataFrame:
    """Return customers with more than ``count_threshold`` transactions."""
    return reports.active_customers(
        _load_trade_measures(spark, data_dir), count_threshold
    )


ACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, count(transaction_id) AS transaction_count
FROM encoded_trades GROUP BY ALL HAVING transaction_count > 10
"""


def rank_weekdays_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the label-encoded days of the week by total trade amount."""
    return reports.amount_by_weekday(_load_trade_measures(spark, data_dir))


AMOUNT_BY_WEEKDAY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, day_name NULLS FIRST)::INT AS sort_position
FROM (SELECT day_name, sum(total_trade_amount) AS total_amount FROM ({TRANSACTIONS_SQL}) GROUP BY ALL)
"""


def top_tickers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` tickers by trading volume."""
    return reports.top_tickers(_load_trade_measures(spark, data_dir), k)


TOP_TICKERS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, stock_ticker NULLS FIRST)::INT AS sort_position
FROM (SELECT stock_ticker, total_trading_volume AS total_quantity FROM ({VOLUME_BY_TICKER_SQL}))
QUALIFY sort_position <= 5
"""


def avg_amount_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trade amount per account type (institutional or retail)."""
    return reports.avg_amount_by_account_type(_load_trade_measures(spark, data_dir))


AVG_AMOUNT_BY_ACCOUNT_TYPE_SQL = f"""
SELECT customer_account_type, avg(total_trade_amount) AS avg_trade_amount FROM ({TRANSACTIONS_SQL}) GROUP BY ALL
"""


def trades_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holiday and non-holiday trades, grouped by the encoded holiday flag."""
    return reports.trades_by_holiday(_load_trade_measures(spark, data_dir))


TRADES_BY_HOLIDAY_SQL = (
    "SELECT is_holiday, count(*) AS transaction_count FROM encoded_trades GROUP BY ALL"
)


def rank_sectors_by_weekend_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by weekend trading volume."""
    return reports.weekend_volume_by_sector(_load_trade_measures(spark, data_dir))


WEEKEND_VOLUME_BY_SECTOR_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_volume DESC NULLS LAST, stock_sector)::INT AS sort_position
FROM (SELECT stock_sector, sum(quantity) AS total_volume FROM ({TRANSACTIONS_SQL}) WHERE is_weekend = 1 GROUP BY ALL)
"""


def amount_by_liquidity_and_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total trade amount per stock liquidity tier and side, rounded to two decimal places."""
    return reports.amount_by_liquidity_and_side(_load_trade_measures(spark, data_dir))


AMOUNT_BY_LIQUIDITY_AND_SIDE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY stock_liquidity_tier NULLS FIRST, transaction_type)::INT AS sort_position
FROM (SELECT stock_liquidity_tier, transaction_type,
             round(sum(total_trade_amount::VARCHAR::DECIMAL(38, 6)), 2)::DECIMAL(20, 2) AS total_amount
      FROM ({TRANSACTIONS_SQL}) GROUP BY ALL)
"""


def publish_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: TableStore | None = None,
) -> DataFrame:
    """Overwrite the ten report tables in a directory or database and return their union."""
    target = target or resolve_output_store(spark, output_dir, "reports")
    return reports.union_reports(
        reporting.publish_reports(load_full_encoded(spark, data_dir), target)
    )


PUBLISH_TEN_REPORTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS report_table, #1::VARCHAR AS group_key, {sub_key}::VARCHAR AS sub_key,
           {measure}::DOUBLE AS measure
    FROM ({report_sql})
    """
    for table_name, report_sql, sub_key, measure in [
        ("spark_analytics_1", VOLUME_BY_TICKER_SQL, "NULL", "total_trading_volume"),
        ("spark_analytics_2", AVG_PRICE_BY_SECTOR_SQL, "NULL", "average_price"),
        ("spark_analytics_3", WEEKEND_TRADES_BY_SIDE_SQL, "NULL", "count"),
        ("spark_analytics_4", ACTIVE_CUSTOMERS_SQL, "NULL", "transaction_count"),
        ("spark_analytics_5", AMOUNT_BY_WEEKDAY_SQL, "NULL", "total_amount"),
        ("spark_sql_1", TOP_TICKERS_SQL, "NULL", "total_quantity"),
        ("spark_sql_2", AVG_AMOUNT_BY_ACCOUNT_TYPE_SQL, "NULL", "avg_trade_amount"),
        ("spark_sql_3", TRADES_BY_HOLIDAY_SQL, "NULL", "transaction_count"),
        ("spark_sql_4", WEEKEND_VOLUME_BY_SECTOR_SQL, "NULL", "total_volume"),
        (
            "spark_sql_5",
            AMOUNT_BY_LIQUIDITY_AND_SIDE_SQL,
            "transaction_type",
            "total_amount",
        ),
    ]
)


def get_filter_options(
    spark: SparkSession, data_dir: str, target: TableStore | None = None
) -> DataFrame:
    """Return filter options from the reports published in ``data_dir`` or ``target``, skipping missing reports."""
    return reporting.filter_choices(spark, target or FolderStore(spark, data_dir))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: TableStore | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full daily job on the five raw inputs and return the union of its ten reports.

    A rerun with the same ``output_dir`` and ``run_id`` resumes after the last completed stage.
    """
    pipeline = DailyRun(
        FolderStore(spark, data_dir),
        resolve_output_store(spark, output_dir, "daily-run"),
        target,
        run_id,
    )
    return reports.union_reports(pipeline.run())


_STANDARD_INDICATORS_SQL = ", ".join(
    f"{column} = '{value}' AS {column}_{value}"
    for column, values in schemas.STANDARD_CATEGORIES.items()
    for value in values
)

# Encodes the rows of the `merged` query and computes the ten reports from them.
REPORTS_OF_MERGED_SQL = f"""
WITH encoded_trades AS MATERIALIZED (
    SELECT * EXCLUDE ({", ".join(schemas.ONE_HOT_COLUMNS)}), {_STANDARD_INDICATORS_SQL}
    FROM ({STANDARD_CODES_SQL})
)
{PUBLISH_TEN_REPORTS_SQL}
"""

DAILY_RUN_SQL = REPORTS_OF_MERGED_SQL.format(merged=LOAD_MERGED_TRADES_SQL)
