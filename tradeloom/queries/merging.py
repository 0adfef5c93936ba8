"""Queries for the merged table: trades joined to prices and the customer, date and stock dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.audits import compute_integration_coverage
from tradeloom.operators.sampling import SEED, STREAM_FRACTION, union_batch_stream
from tradeloom.plans import cleaning
from tradeloom.plans.encoding import split_batch_stream
from tradeloom.queries.cleaning import (
    DAMPEN_PRICE_OUTLIERS_SQL,
    DAMPEN_TRADE_OUTLIERS_SQL,
    PRICE_CELLS_SQL,
)
from tradeloom.queries.inputs import load_merged_rows
from tradeloom.sources.scratch import materialize, scratch_scope
from tradeloom.sources.stores import FolderStore, TableStore
from tradeloom.sources.tables import load_raw_tables, resolve_output_store

# Expects a trades subquery and a prices subquery; prices must have one row per date and ticker.
MERGED_ROWS_SQL = """
SELECT t.transaction_id, t.trade_date, t.customer_id, t.stock_ticker, t.transaction_type,
       t.quantity::DOUBLE AS quantity,
       if(isnan(t.average_trade_size), NULL, t.average_trade_size) AS average_trade_size,
       c.account_type AS customer_account_type, d.day_name, d.is_weekend, d.is_holiday,
       s.liquidity_tier AS stock_liquidity_tier, s.sector AS stock_sector, s.industry AS stock_industry,
       p.stock_price, if(isnan(p.stock_price * t.quantity), NULL, p.stock_price * t.quantity) AS total_trade_amount
FROM ({trades}) AS t
LEFT JOIN dim_customer AS c ON c.customer_id = t.customer_id
LEFT JOIN dim_date AS d ON d.calendar_date = t.trade_date
LEFT JOIN dim_stock AS s ON s.stock_ticker = t.stock_ticker
LEFT JOIN ({prices}) AS p ON p.price_date = t.trade_date AND p.stock_ticker = t.stock_ticker
"""


def integrate_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the five raw input tables without cleaning, compute trade amounts and write the merged table."""
    return cleaning.merge_trades(
        load_raw_tables(spark, data_dir),
        resolve_output_store(spark, output_dir, "merged"),
    )


INTEGRATE_TRADES_SQL = MERGED_ROWS_SQL.format(
    trades="FROM trades", prices=PRICE_CELLS_SQL
)


def load_merged_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: TableStore | None = None,
) -> DataFrame:
    """Impute missing prices, dampen outliers, join the five inputs and publish the result to a folder or database."""
    output = resolve_output_store(spark, output_dir, "first-stage")
    return cleaning.load_merged_trades(
        FolderStore(spark, data_dir), output, target or output.subfolder("published")
    )


LOAD_MERGED_TRADES_SQL = MERGED_ROWS_SQL.format(
    trades=DAMPEN_TRADE_OUTLIERS_SQL, prices=DAMPEN_PRICE_OUTLIERS_SQL
)


def split_batch_and_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = STREAM_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Tag merged trades with a ``route``: ``stream`` for a deterministic, exact fraction and ``batch`` for the rest."""
    output = resolve_output_store(spark, output_dir, "routes")
    with scratch_scope(spark):
        stream_df, batch_df = split_batch_stream(
            materialize(load_merged_rows(spark, data_dir), "merged"),
            output,
            fraction,
            seed,
        )
    return union_batch_stream(
        batch_df.selectExpr("*", "'batch' AS route"),
        stream_df.selectExpr("*", "'stream' AS route"),
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades with a null join key, no match, one match or multiple matches in each of the four joins."""
    return compute_integration_coverage(load_raw_tables(spark, data_dir))


_JOIN_COVERAGE_SQL = """
SELECT '{name}' AS join_name,
       count(*) FILTER (null_key) AS null_key_rows,
       count(*) FILTER (NOT null_key AND matches = 0) AS unmatched_rows,
       count(*) FILTER (matches = 1) AS single_rows,
       count(*) FILTER (matches > 1) AS multiple_rows,
       coalesce(sum(greatest(matches - 1, 0)), 0)::BIGINT AS extra_rows
FROM (SELECT {null_key} AS null_key, (SELECT count(*) FROM {matching}) AS matches FROM trades AS t)
"""

JOIN_COVERAGE_AUDIT_SQL = " UNION ALL ".join(
    _JOIN_COVERAGE_SQL.format(name=join_name, null_key=null_key_sql, matching=match_sql)
    for join_name, null_key_sql, match_sql in [
        (
            "customer",
            "customer_id IS NULL",
            "dim_customer WHERE customer_id = t.customer_id",
        ),
        ("date", "trade_date IS NULL", "dim_date WHERE calendar_date = t.trade_date"),
        (
            "stock",
            "stock_ticker IS NULL",
            "dim_stock WHERE stock_ticker = t.stock_ticker",
        ),
        (
            "price",
            "trade_date IS NULL OR stock_ticker IS NULL",
            f"""({PRICE_CELLS_SQL})
            WHERE price_date = t.trade_date AND stock_ticker = t.stock_ticker AND stock_price IS NOT NULL""",
        ),
    ]
)
