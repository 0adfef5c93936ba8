"""Approximate and ML queries: sketches with known error bounds, refitted tiers and customer models."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.labels import format_ticker
from tradeloom.functions.sql_text import with_expressions
from tradeloom.operators import models, sketches, tiers
from tradeloom.queries.inputs import load_standard_encoded
from tradeloom.sources.tables import load_table

_TRADE_MONTH = "trunc(trade_date, 'month') AS trade_month"


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and outlier fences for the trade measures, within a rank error of 0.1%."""
    return sketches.approx_fences(
        load_table(spark, data_dir, "trades"), schemas.TRADE_MEASURES
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and p99 of trade amounts per ticker and month, within a rank error of 0.1%."""
    valid_df = load_standard_encoded(spark, data_dir).filter(
        "stock_ticker >= 0 AND trade_date IS NOT NULL"
    )
    amounts_df = valid_df.selectExpr(
        "stock_ticker", _TRADE_MONTH, "total_trade_amount AS amount"
    )
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimates_df = sketches.approx_percentiles(
        amounts_df, ["stock_ticker", "trade_month"], "amount", percentiles
    )
    return with_expressions(
        estimates_df, {"stock_ticker": format_ticker("stock_ticker")}
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per ticker and month, with subtotals for each and a grand total."""
    trades_df = load_table(spark, data_dir, "trades").selectExpr(
        "stock_ticker", _TRADE_MONTH, "customer_id"
    )
    keys = ["stock_ticker", "trade_month"]
    return sketches.approx_distinct_cube(trades_df, keys, "customer_id").toDF(
        *keys, "trade_count", "customer_estimate"
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return approximate trade counts for customers with at least ``min_share`` of all trades (0.1% by default)."""
    return sketches.approx_heavy_hitters(
        load_table(spark, data_dir, "trades"), "customer_id", min_share
    )


def refit_liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Low, Medium and High quantity tiers to the data, starting from thresholds of 1000 and 5000."""
    return tiers.refit_tiers(load_table(spark, data_dir, "trades"))


def predict_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as institutional or retail from their trades, to impute unknown account types."""
    return models.predict_account_types(
        *(load_table(spark, data_dir, name) for name in ("trades", "dim_customer"))
    )


def fit_trade_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted trade sizes for each combination of side, account type, sector and industry."""
    return models.fit_trade_size(load_table(spark, data_dir, "encoded_trades"))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by trade frequency, size and side."""
    return models.segment_customers(load_table(spark, data_dir, "trades"))
