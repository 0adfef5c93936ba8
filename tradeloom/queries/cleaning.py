"""Profile and clean missing values and outliers in the raw trades and prices."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.sql_text import literal, format_literals
from tradeloom.operators import imputation, outliers, trimming
from tradeloom.operators.integration import unpivot_prices
from tradeloom.plans import cleaning
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.stores import FolderStore, publish
from tradeloom.sources.tables import (
    RawTables,
    load_raw_tables,
    load_table,
    resolve_output_store,
)

_PRICE_COLUMNS = [ticker.lower() for ticker in schemas.TICKERS]

PRICE_CELLS_SQL = """
SELECT price_date, upper(ticker) AS stock_ticker, if(isnan(price), NULL, price) AS stock_price
FROM daily_trade_prices UNPIVOT INCLUDE NULLS (price FOR ticker IN (COLUMNS(* EXCLUDE (price_date))))
"""

FILLED_PRICE_CELLS_SQL = f"""
SELECT price_date, stock_ticker,
       coalesce(stock_price, median(stock_price) OVER (PARTITION BY stock_ticker)) AS stock_price
FROM ({PRICE_CELLS_SQL})
"""

_TRADE_MEASURE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS series, if(isnan({name}), NULL, {name}::DOUBLE) AS x FROM trades"
    for name in schemas.TRADE_MEASURES
)

# The ``cells`` placeholder takes a query returning (series, x) rows.
FENCES_PER_SERIES_SQL = """
SELECT series, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT series, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM ({cells}) GROUP BY series)
"""

_OUTLIERS_PER_SERIES_SQL = f"""
SELECT series, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (x < lower_fence OR x > upper_fence) AS outlier_count,
       100 * outlier_count / count(*) AS outlier_percent,
       CASE WHEN 10 * outlier_count <= count(*) THEN 'none' WHEN bool_or(x = 0) THEN 'ln_plus_one'
            ELSE 'ln' END AS scale
FROM ({{cells}}) JOIN ({FENCES_PER_SERIES_SQL}) USING (series)
GROUP BY series, q1, q3, lower_fence, upper_fence
"""

_SCALED_VALUE_SQL = """
CASE {scale} WHEN 'none' THEN {x} WHEN 'ln' THEN ln(if({x} > 0, {x}, NULL)) ELSE ln(if({x} > -1, {x} + 1, NULL)) END
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in every column of the five raw tables."""
    profiles = (
        imputation.profile_nulls(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in load_raw_tables(spark, data_dir).by_name().items()
    )
    return reduce(DataFrame.union, profiles)


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, (SELECT count(*) FROM {name}) AS row_count, missing_count,
           missing_count > 0 AS has_missing
    FROM (SELECT coalesce(sum((coalesce(to_json(COLUMNS(*))::VARCHAR, 'NaN') = 'NaN')::INT), 0)::BIGINT FROM {name})
    UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
    """ for name in RawTables.names())


def clean_missing_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the wide price table with each ticker's median; write the table and medians as CSV."""
    output = resolve_output_store(spark, output_dir, "filled-prices").as_csv()
    imputed = cleaning.impute_missing_prices(
        load_table(spark, data_dir, "daily_trade_prices"), output
    )
    return publish(output, "daily_trade_prices", imputed)


_FILLED_COLUMN_SQL = "coalesce(if(isnan({0}), NULL, {0}), median({0}) FILTER (NOT isnan({0})) OVER ()) AS {0}"

CLEAN_MISSING_PRICES_SQL = f"""
SELECT price_date, {", ".join(map(_FILLED_COLUMN_SQL.format, _PRICE_COLUMNS))} FROM daily_trade_prices
"""


def imputation_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the median used to impute each price column with missing values, for auditing."""
    prices = load_table(spark, data_dir, "daily_trade_prices")
    medians = cleaning.fit_and_save_price_medians(
        prices, resolve_output_store(spark, output_dir, "medians")
    )
    return imputation.imputation_lookup(spark, medians)


IMPUTATION_LOOKUP_SQL = f"""
SELECT stock_ticker AS column_name, NULL::DOUBLE AS original_value, median(stock_price) AS imputed_value
FROM ({PRICE_CELLS_SQL}) GROUP BY stock_ticker HAVING count(*) > count(stock_price)
"""


def impute_trade_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each trade measure with its exact median over all trades."""
    trades = load_table(spark, data_dir, "trades").withColumn(
        "quantity", F.col("quantity").cast("double")
    )
    return imputation.impute_median(
        trades, imputation.fit_medians(trades, schemas.TRADE_MEASURES)
    )


IMPUTE_TRADE_MEDIANS_SQL = f"""
SELECT * REPLACE ({", ".join(map(_FILLED_COLUMN_SQL.format, schemas.TRADE_MEASURES))}) FROM trades
"""


def impute_by_customer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trade sizes with the customer's median, falling back to the overall median; record the source."""
    size_columns = ["quantity", "average_trade_size"]
    trades = load_table(spark, data_dir, "trades").select(
        "transaction_id", "customer_id", *size_columns
    )
    imputed = imputation.impute_group_median(trades, "customer_id", size_columns)
    return imputed.replace(
        "group", "customer", [f"{name}_source" for name in size_columns]
    )


IMPUTE_BY_CUSTOMER_MEDIAN_SQL = """
SELECT transaction_id, customer_id,
       coalesce(q, own_q, all_q) AS quantity,
       CASE WHEN q IS NOT NULL THEN 'given' WHEN own_q IS NOT NULL THEN 'customer'
            WHEN all_q IS NOT NULL THEN 'overall' ELSE 'none' END AS quantity_source,
       coalesce(s, own_s, all_s) AS average_trade_size,
       CASE WHEN s IS NOT NULL THEN 'given' WHEN own_s IS NOT NULL THEN 'customer'
            WHEN all_s IS NOT NULL THEN 'overall' ELSE 'none' END AS average_trade_size_source
FROM (
    SELECT *, median(q) OVER () AS all_q, median(s) OVER () AS all_s,
           if(customer_id IS NULL, NULL, median(q) OVER (PARTITION BY customer_id)) AS own_q,
           if(customer_id IS NULL, NULL, median(s) OVER (PARTITION BY customer_id)) AS own_s
    FROM (SELECT *, quantity::DOUBLE AS q, if(isnan(average_trade_size), NULL, average_trade_size) AS s FROM trades)
)
"""


def iqr_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, IQR fences and outlier percentage for each trade measure and price column."""

    def profile_table(name: str, columns: tuple[str, ...] | None) -> DataFrame:
        report = outliers.build_outlier_report(
            spark, outliers.profile_outliers(load_table(spark, data_dir, name), columns)
        )
        return report.selectExpr(
            f"{literal(name)} AS table_name", "* EXCEPT (value_count, applied_scale)"
        )

    jobs = [
        lambda: profile_table("trades", schemas.TRADE_MEASURES),
        lambda: profile_table("daily_trade_prices", None),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


IQR_OUTLIER_PROFILE_SQL = f"""
WITH cells AS ({_TRADE_MEASURE_CELLS_SQL} UNION ALL SELECT lower(stock_ticker), stock_price FROM ({PRICE_CELLS_SQL}))
SELECT table_name, series AS column_name, q1, q3, lower_fence, upper_fence,
       coalesce(outlier_count, 0) AS outlier_count, outlier_percent
FROM (SELECT 'trades' AS table_name, unnest({list(schemas.TRADE_MEASURES)}) AS series
      UNION ALL SELECT 'daily_trade_prices', unnest({_PRICE_COLUMNS}))
LEFT JOIN ({_OUTLIERS_PER_SERIES_SQL.format(cells="FROM cells")}) USING (series)
"""


def dampen_price_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing prices, log-transform each ticker with over 10% outliers, and return the prices in long format."""
    output = resolve_output_store(spark, output_dir, "cleaned-prices")
    imputed = cleaning.impute_missing_prices(
        load_table(spark, data_dir, "daily_trade_prices"), output
    )
    cleaned, profiles = cleaning.transform_and_save_outliers(
        imputed, "daily_trade_prices", output
    )
    scales = format_literals(
        item
        for profile in profiles
        for item in (profile.column_name.upper(), profile.applied_scale)
    )
    return unpivot_prices(cleaned).selectExpr(
        "*", f"map({scales})[stock_ticker] AS applied_scale"
    )


DAMPEN_PRICE_OUTLIERS_SQL = f"""
WITH filled (price_date, series, x) AS ({FILLED_PRICE_CELLS_SQL})
SELECT price_date, series AS stock_ticker, {_SCALED_VALUE_SQL.format(scale="scale", x="x")} AS stock_price,
       scale AS applied_scale
FROM filled JOIN ({_OUTLIERS_PER_SERIES_SQL.format(cells="FROM filled")}) USING (series)
"""


def dampen_trade_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log-transform each trade measure with over 10% outliers, and write the trades and the applied scales."""
    output = resolve_output_store(spark, output_dir, "cleaned-trades")
    with scratch_scope(spark):
        trades = FolderStore(spark, data_dir).read_columnar("trades")
        return cleaning.transform_and_save_outliers(
            trades, "trades", output, schemas.TRADE_MEASURES
        )[0]


# Transforms the trades passed as ``{trades}``, using scales fitted on the outliers of the ``trades`` table.
SCALED_TRADES_SQL = """
WITH scales AS ({scales})
SELECT transaction_id, trade_date, customer_id, stock_ticker, transaction_type, {measures} FROM ({{trades}})
""".format(
    scales=_OUTLIERS_PER_SERIES_SQL.format(cells=_TRADE_MEASURE_CELLS_SQL),
    measures=", ".join(
        _SCALED_VALUE_SQL.format(
            scale=f"(SELECT scale FROM scales WHERE series = '{name}')",
            x=f"if(isnan({name}), NULL, {name}::DOUBLE)",
        )
        + f" AS {name}"
        for name in schemas.TRADE_MEASURES
    ),
)

DAMPEN_TRADE_OUTLIERS_SQL = SCALED_TRADES_SQL.format(trades="FROM trades")


def customer_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades whose quantity is an outlier among the same customer's trades."""
    columns = [
        "transaction_id",
        "customer_id",
        "trade_date",
        "stock_ticker",
        "quantity",
    ]
    outlier_df = outliers.find_group_outliers(
        load_table(spark, data_dir, "trades"), "customer_id", "quantity"
    )
    return outlier_df.selectExpr(*columns, "lower_fence", "upper_fence")


CUSTOMER_OUTLIER_TRADES_SQL = f"""
SELECT transaction_id, customer_id, trade_date, stock_ticker, quantity, lower_fence, upper_fence
FROM trades
JOIN ({FENCES_PER_SERIES_SQL.format(cells="SELECT customer_id AS series, quantity AS x FROM trades")})
  ON customer_id = series
WHERE quantity < lower_fence OR quantity > upper_fence
"""


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's quantity range after iteratively removing outliers until none remain."""
    trimmed = trimming.trim_until_stable(
        load_table(spark, data_dir, "trades"), "stock_ticker", "quantity"
    )
    return trimmed.withColumnRenamed("mean_value", "mean_quantity")
