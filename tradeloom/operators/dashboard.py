"""Aggregations for the dashboard charts.

Each chart function takes the output of :func:`build_dashboard_table`. Unlike the fixed reports, charts exclude the null
group and show null sums as 0. Charts of sums, means and counts also accept the much smaller, pre-aggregated output of
:func:`aggregate_chart_totals`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions import labels
from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, format_literals
from tradeloom.operators.filters import Selection
from tradeloom.operators.ordering import (
    add_row_numbers,
    rank_report,
    sort_by_category,
    top_k,
)
from tradeloom.operators.quantiles import compute_column_quantiles
from tradeloom.sources.sizing import coalesce_for_aggregation

# Encoded trade columns the dashboard requires, in addition to the side, account type and sector indicators.
SOURCE_COLUMNS = (
    "trade_date",
    "customer_id",
    "stock_ticker",
    "day_name",
    "is_holiday",
    "stock_price",
    "total_trade_amount",
)

_MEASURES = ("stock_price", "total_trade_amount")
_CUBE_COLUMNS = ("trade_month", "stock_ticker", "stock_sector", "customer_account_type")


def build_dashboard_table(
    encoded_df: DataFrame,
    selection: Selection = Selection(),
    no_sector: str = "Unknown",
) -> DataFrame:
    """Return the selected trades with tickers, categories and days decoded. ``no_sector`` labels missing sectors.

    ``row_seq`` and ``quantity`` are passed through if present. Ticker codes may be numeric or strings.
    """
    has_string_codes = encoded_df.schema["stock_ticker"].dataType == schemas.STRING
    ticker_codes = (
        None
        if has_string_codes
        else [labels.ticker_code(ticker) for ticker in selection.tickers]
    )
    fallbacks = {"stock_sector": no_sector, "customer_account_type": "Unknown"}
    encoded_df = selection.narrow(
        encoded_df,
        ticker_codes,
        {
            group: labels.standard_decoding(group, fallback)
            for group, fallback in fallbacks.items()
        },
    )
    ticker_formatter = (
        labels.format_ticker_text if has_string_codes else labels.format_ticker
    )
    measures = [
        name
        for name in ("stock_price", "total_trade_amount", "quantity")
        if name in encoded_df.columns
    ]
    decoded_df = encoded_df.selectExpr(
        *(["row_seq"] if "row_seq" in encoded_df.columns else []),
        "trade_date",
        "customer_id",
        f"{ticker_formatter('stock_ticker')} AS stock_ticker",
        f"{labels.decode_standard_category('transaction_type')} AS transaction_type",
        f"{labels.decode_standard_category('customer_account_type')} AS customer_account_type",
        f"{labels.decode_standard_category('stock_sector', no_sector)} AS stock_sector",
        f"{labels.weekday_name('day_name')} AS day_name_str",
        f"{labels.day_type('is_holiday')} AS day_type",
        *(f"{null_if_nan(name)} AS {name}" for name in measures),
    )
    return selection.apply(decoded_df)


def aggregate_chart_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate the measures by ``keys``, keeping the sums and counts needed to derive means and trade counts."""
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _MEASURES]
    count_exprs = [F.expr(f"count({name}) AS {name}_count") for name in _MEASURES]
    return df.groupBy(*keys).agg(
        *sum_exprs, *count_exprs, F.expr("count(*) AS trade_count")
    )


def _count(df: DataFrame, alias: str) -> Column:
    return F.expr(
        "sum(trade_count)" if "trade_count" in df.columns else "count(*)"
    ).alias(alias)


def _mean(df: DataFrame, measure: str, alias: str) -> Column:
    mean_from_totals = f"try_divide(sum({measure}), sum({measure}_count))"
    return F.expr(
        mean_from_totals if "trade_count" in df.columns else f"avg({measure})"
    ).alias(alias)


def _amount(alias: str) -> Column:
    return F.expr(f"coalesce(sum(total_trade_amount), 0D) AS {alias}")


def _average_price(df: DataFrame) -> Column:
    return _mean(df, "stock_price", "average_price")


def _trade_month() -> Column:
    return F.expr("trunc(trade_date, 'month')").alias("trade_month")


def amount_by_ticker(df: DataFrame) -> DataFrame:
    """Return the total trade amount per ticker, shown on the dashboard as trading volume."""
    return (
        df.groupBy("stock_ticker")
        .agg(_amount("total_trading_volume"))
        .filter("stock_ticker IS NOT NULL")
    )


def avg_price_by_sector(df: DataFrame) -> DataFrame:
    """Return the average trade price per sector."""
    return df.groupBy("stock_sector").agg(_average_price(df))


def avg_price_by_sector_and_side(df: DataFrame) -> DataFrame:
    """Return the average buy and sell prices per sector."""
    return df.groupBy("stock_sector", "transaction_type").agg(_average_price(df))


def trades_by_side(df: DataFrame) -> DataFrame:
    """Count buys and sells, ordered by descending count."""
    return rank_report(
        df.groupBy("transaction_type").agg(_count(df, "count")),
        F.desc("count"),
        "transaction_type",
    )


def activity_by_weekday(df: DataFrame) -> DataFrame:
    """Count trades per day of the week, starting with Monday."""
    counts = (
        df.groupBy("day_name_str")
        .agg(_count(df, "total_activity"))
        .filter("day_name_str IS NOT NULL")
    )
    return sort_by_category(counts, "day_name_str", schemas.DAY_NAMES)


def trades_per_customer(df: DataFrame) -> DataFrame:
    """Count trades per customer in numeric ID order. IDs are cast to strings for use as bar labels."""
    counts = (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(_count(df, "transaction_count"))
    )
    numbered_df = add_row_numbers(counts, ["customer_id"])
    return numbered_df.selectExpr(
        "string(customer_id) AS customer_id", "transaction_count", "sort_position"
    )


def top_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total trade amount."""
    amounts = (
        df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(_amount("total_trade_amount"))
    )
    return top_k(amounts, k, F.desc("total_trade_amount"), "customer_id")


def amount_distribution_by_account_type(df: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of trade amounts per account type.

    There are only three account types, so each is pivoted into its own column to avoid shuffling the amounts.
    """
    account_types = (*schemas.ACCOUNT_TYPES, "Unknown")
    pivot_exprs = (
        f"if(customer_account_type = {literal(account_type)}, total_trade_amount, NULL) AS {account_type}"
        for account_type in account_types
    )
    quartiles = compute_column_quantiles(
        df.selectExpr(*pivot_exprs), account_types, [0.25, 0.5, 0.75]
    )
    entries = (
        f"{literal(account_type)}, array({format_literals(values or [None] * 3)})"
        for account_type, values in quartiles.items()
    )
    lookup_expr = f"map({', '.join(entries)})[customer_account_type]"
    amount_stats = df.groupBy("customer_account_type").agg(
        F.expr("count(total_trade_amount) AS amount_count"),
        F.expr("min(total_trade_amount) AS min_amount"),
        F.expr("max(total_trade_amount) AS max_amount"),
    )
    quartile_exprs = (
        f"double({lookup_expr}[{i}]) AS {name}_amount"
        for i, name in enumerate(["q1", "median", "q3"])
    )
    return amount_stats.selectExpr(
        "customer_account_type",
        "amount_count",
        "min_amount",
        *quartile_exprs,
        "max_amount",
    )


def avg_amount_by_day_type(df: DataFrame) -> DataFrame:
    """Return the average trade amount on holidays and on regular days."""
    return df.groupBy("day_type").agg(
        _mean(df, "total_trade_amount", "avg_trade_amount")
    )


def amount_by_day_type(df: DataFrame) -> DataFrame:
    """Return the total trade amount on holidays and on regular days, with each one's share of the grand total."""
    amounts = df.groupBy("day_type").agg(_amount("total_amount"))
    grand_total = F.sum("total_amount").over(Window.partitionBy())
    return amounts.withColumn("amount_share", F.try_divide("total_amount", grand_total))


def amount_by_sector_and_day_type(df: DataFrame) -> DataFrame:
    """Return the total trade amount per sector on holidays and on regular days."""
    return df.groupBy("stock_sector", "day_type").agg(_amount("total_amount"))


def liquidity_distribution(df: DataFrame) -> DataFrame:
    """Count trades per quantity tier. The stock's own liquidity tier is not used."""
    return (
        df.selectExpr(f"{labels.liquidity_bucket('quantity')} AS tier")
        .groupBy("tier")
        .count()
    )


def latest_trades(
    df: DataFrame, sequence_column: str = "row_seq", n: int = 100
) -> DataFrame:
    """Return the latest ``n`` rows by arrival order (not trade date), newest first.

    The cutoff is computed from ``sequence_column`` alone, then applied as a filter so that the scan can skip most of
    the data in the other columns.
    """
    cutoff = (
        coalesce_for_aggregation(df.select(sequence_column))
        .orderBy(F.desc(sequence_column))
        .limit(n)
        .agg(F.min(sequence_column))
        .first()[0]
    )
    latest_df = top_k(
        df.filter(f"{sequence_column} >= {literal(cutoff)}"), n, F.desc(sequence_column)
    )
    return latest_df.selectExpr("sort_position", *df.columns)


def build_filter_cube(df: DataFrame) -> DataFrame:
    """Build a cube of totals over month, ticker, sector and account type, so that any filter becomes a lookup.

    Trades are first aggregated at the finest grain, so the 16 grouping sets expand those totals instead of raw trades.
    """
    base_totals = df.groupBy(_trade_month(), *_CUBE_COLUMNS[1:]).agg(
        F.expr("count(*) AS trades"),
        F.expr("sum(total_trade_amount) AS total_trade_amount"),
        F.expr("sum(stock_price) AS price"),
        F.expr("count(stock_price) AS priced"),
    )
    grouping_flags = ", ".join(
        f"string(1 - grouping({name}))" for name in _CUBE_COLUMNS
    )
    cube = base_totals.cube(*_CUBE_COLUMNS).agg(
        F.expr(f"concat({grouping_flags}) AS grouped_by"),
        F.expr("sum(trades) AS trade_count"),
        _amount("total_amount"),
        F.expr("try_divide(sum(price), sum(priced)) AS average_price"),
    )
    return cube.selectExpr(
        "grouped_by", *_CUBE_COLUMNS, "trade_count", "total_amount", "average_price"
    )


def sector_price_trend(df: DataFrame) -> DataFrame:
    """Return each sector's monthly average price, its month-over-month ratio, and the quantity-weighted average."""
    valid_df = df.filter("trade_date IS NOT NULL AND stock_price IS NOT NULL")
    weight_expr = "if(quantity > 0, quantity, NULL)"
    monthly_prices = valid_df.groupBy("stock_sector", _trade_month()).agg(
        F.expr("count(*) AS trade_count"),
        _average_price(df),
        F.expr(
            f"try_divide(sum(stock_price * {weight_expr}), sum({weight_expr})) AS weighted_price"
        ),
    )
    window_clause = "OVER (PARTITION BY stock_sector ORDER BY trade_month)"
    previous_price_expr = f"if(lag(trade_month) {window_clause} = add_months(trade_month, -1), lag(average_price) {window_clause}, NULL)"
    return monthly_prices.selectExpr(
        "*", f"try_divide(average_price, {previous_price_expr}) AS month_ratio"
    )


def top_customers_per_ticker(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers per ticker by trade amount, with their share of the ticker's total.

    Ticker totals come from a separate aggregation rather than the window. This lets Spark limit each task's output to
    the top ``k`` rows per ticker before the shuffle, so no single task has to receive all of a ticker's customers.
    """
    valid_df = df.filter(
        "stock_ticker IS NOT NULL AND customer_id IS NOT NULL AND total_trade_amount IS NOT NULL"
    )
    amounts = valid_df.groupBy("stock_ticker", "customer_id").agg(
        F.expr("sum(total_trade_amount) AS total_amount")
    )
    rank_expr = "row_number() OVER (PARTITION BY stock_ticker ORDER BY total_amount DESC, customer_id)"
    top_df = amounts.selectExpr("*", f"{rank_expr} AS sort_position").filter(
        f"sort_position <= {k}"
    )
    ticker_totals = amounts.groupBy("stock_ticker").agg(
        F.expr("sum(total_amount) AS ticker_amount")
    )
    return top_df.join(ticker_totals, "stock_ticker").selectExpr(
        "stock_ticker",
        "customer_id",
        "total_amount",
        "try_divide(total_amount, ticker_amount) AS amount_share",
        "sort_position",
    )
