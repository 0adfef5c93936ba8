"""Queries that fit the encoding lookups and use them to encode and decode merged trades."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.labels import indicator_bits
from tradeloom.functions.sql_text import with_expressions
from tradeloom.operators.audits import find_round_trip_mismatches
from tradeloom.operators.lookups import expand_lookups
from tradeloom.operators.vocabulary import (
    STANDARD_ORDERS,
    Vocabulary,
    build_ordinal_labels,
    build_indicators,
    get_traded_categories,
)
from tradeloom.plans import encoding
from tradeloom.plans.reporting import display_table
from tradeloom.queries.inputs import load_merged_rows, load_saved_vocabulary
from tradeloom.queries.merging import INTEGRATE_TRADES_SQL
from tradeloom.sources.stores import FolderStore, publish
from tradeloom.sources.tables import load_table, resolve_output_store

# Applies the batch encoder's label codes to merged rows.
STANDARD_CODES_SQL = f"""
SELECT * REPLACE (
    (coalesce(list_position({list(schemas.TICKERS)}, stock_ticker), 0) - 1)::INT AS stock_ticker,
    (coalesce(list_position({list(schemas.DAY_NAMES[:5])}, day_name), 0) - 1)::INT AS day_name,
    coalesce(is_weekend::INT, -1) AS is_weekend,
    coalesce(is_holiday::INT, -1) AS is_holiday)
FROM ({{merged}})
"""

ENCODED_WITHOUT_NAN_SQL = """
SELECT * REPLACE (
    if(isnan(quantity), NULL, quantity) AS quantity,
    if(isnan(average_trade_size), NULL, average_trade_size) AS average_trade_size,
    if(isnan(stock_price), NULL, stock_price) AS stock_price,
    if(isnan(total_trade_amount), NULL, total_trade_amount) AS total_trade_amount)
FROM encoded_trades
"""


def _load_traded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_traded_categories(
        *(
            load_table(spark, data_dir, name)
            for name in ("trades", "dim_customer", "dim_stock")
        )
    )


def encode_batch_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the merged trades, save the lookups and initialize the final table.

    The stored indicator columns depend on the data, so the result packs them into one ``indicator_bits`` string.
    """
    output = resolve_output_store(spark, output_dir, "encoded")
    vocabulary = Vocabulary(
        build_ordinal_labels(STANDARD_ORDERS),
        build_indicators(_load_traded_categories(spark, data_dir)),
    )
    encoded_df = encoding.encode_batch(
        load_merged_rows(spark, data_dir), vocabulary, output
    )
    indicator_cols = vocabulary.indicator_columns
    return with_expressions(
        encoded_df,
        {"indicator_bits": indicator_bits(indicator_cols)},
        drop=indicator_cols,
    )


_GROUP_BITS_SQL = """
coalesce((SELECT string_agg(if(category = coded.{group}, '1', '0'), '' ORDER BY category)
          FROM (SELECT DISTINCT {group} AS category FROM merged WHERE {group} IS NOT NULL)), '')
"""

ENCODE_BATCH_TRADES_SQL = f"""
WITH merged AS ({INTEGRATE_TRADES_SQL})
SELECT * EXCLUDE ({", ".join(schemas.ONE_HOT_COLUMNS)}),
       {" || ".join(_GROUP_BITS_SQL.format(group=group) for group in schemas.ONE_HOT_COLUMNS)} AS indicator_bits
FROM ({STANDARD_CODES_SQL.format(merged="FROM merged")}) AS coded
"""


def fit_label_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label codes for the trades' tickers (sorted), day names (first-seen order) and both flags."""
    trades_df = load_table(spark, data_dir, "trades")
    dates_df = load_table(spark, data_dir, "dim_date")
    return encoding.fit_observed_labels(
        trades_df, dates_df, resolve_output_store(spark, output_dir, "lookups")
    )


FIT_LABEL_LOOKUP_SQL = """
SELECT 'stock_ticker' AS label_column, stock_ticker AS original_value,
       (row_number() OVER (ORDER BY stock_ticker) - 1)::INT AS code
FROM trades WHERE stock_ticker IS NOT NULL GROUP BY stock_ticker
UNION ALL
SELECT 'day_name', day_name, (row_number() OVER (ORDER BY min(transaction_id), day_name) - 1)::INT
FROM trades JOIN dim_date ON trade_date = calendar_date WHERE day_name IS NOT NULL GROUP BY day_name
UNION ALL
VALUES ('is_weekend', 'False', 0), ('is_weekend', 'True', 1), ('is_holiday', 'False', 0), ('is_holiday', 'True', 1)
"""


def fit_one_hot_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the list of one-hot indicator columns for the categories observed in the trades."""
    output = resolve_output_store(spark, output_dir, "lookups")
    return encoding.fit_observed_indicators(
        _load_traded_categories(spark, data_dir), output
    )


FIT_ONE_HOT_LOOKUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{group}' AS original_column,
           coalesce(string_agg('{group}_' || category, ',' ORDER BY category), '') AS new_columns,
           count(category)::INT AS indicator_count
    FROM (SELECT DISTINCT {categories_sql}) AS observed (category)
    """
    for group, categories_sql in {
        "transaction_type": "transaction_type FROM trades",
        "customer_account_type": "account_type FROM dim_customer SEMI JOIN trades USING (customer_id)",
        "stock_sector": "sector FROM dim_stock SEMI JOIN trades USING (stock_ticker)",
        "stock_industry": "industry FROM dim_stock SEMI JOIN trades USING (stock_ticker)",
    }.items()
)


def expand_saved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved lookups into one row per code or indicator, with the indicator names exposed in SQL."""
    lookups = (
        load_table(spark, data_dir, name)
        for name in ("saved_label_lookup", "saved_one_hot_lookup")
    )
    return with_expressions(
        expand_lookups(*lookups),
        {"sql_name": "replace(listed_name, ' ', '_')"},
        ["listed_name"],
    )


EXPAND_SAVED_LOOKUPS_SQL = r"""
SELECT 'label' AS lookup_kind, label_column AS source_column, (place - 1)::INT AS item_position,
       original_value, code, NULL::VARCHAR AS sql_name
FROM (SELECT label_column, unnest(items) AS original_value, unnest(codes) AS code,
             generate_subscripts(items, 1) AS place
      FROM (SELECT label_column, try_cast(original_values AS VARCHAR[]) AS items,
                   try_cast(encoded_values AS INT[]) AS codes FROM saved_label_lookup))
WHERE original_value IS NOT NULL AND code IS NOT NULL
UNION ALL
SELECT 'one_hot', original_column, (place - 1)::INT,
       if(starts_with(name, original_column || '_'), name[length(original_column) + 2:], name),
       NULL, replace(name, ' ', '_')
FROM (SELECT original_column, unnest(names) AS name, generate_subscripts(names, 1) AS place
      FROM (SELECT original_column, string_split(new_columns, ',') AS names
            FROM saved_one_hot_lookup WHERE new_columns != ''))
"""

LOOKUP_ITEMS_SQL = f"""
SELECT *, regexp_replace(lower(sql_name), '[^a-z0-9]+', '_', 'g') AS indicator FROM ({EXPAND_SAVED_LOOKUPS_SQL})
"""


def decode_for_display(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the encoded trades into sixteen human-readable columns and write the display table as CSV."""
    decoded_df = display_table(FolderStore(spark, data_dir))
    return publish(
        resolve_output_store(spark, output_dir, "display").as_csv(),
        "display_trades",
        decoded_df,
    )


_LABEL_OF_CODE_SQL = """
(SELECT arg_min(original_value, item_position) FROM items WHERE source_column = '{0}' AND code = e.{0})
"""
_FIRST_LISTED_SQL = "(SELECT arg_min(original_value, item_position) FROM items WHERE source_column = '{0}')"
_FIRST_TRUE_SQL = f"""
coalesce((SELECT arg_min(original_value, item_position) FROM set_items
          WHERE source_column = '{{0}}' AND row_seq = e.row_seq), {_FIRST_LISTED_SQL}) AS {{0}}
"""

DECODE_FOR_DISPLAY_SQL = f"""
WITH items AS ({LOOKUP_ITEMS_SQL}),
set_items AS (
    SELECT row_seq, items.*
    FROM encoded_trades UNPIVOT (is_set FOR indicator IN (COLUMNS('^({"|".join(schemas.ONE_HOT_COLUMNS)})_')))
    JOIN items USING (indicator) WHERE is_set
)
SELECT row_seq, transaction_id, trade_date, customer_id,
       coalesce({_LABEL_OF_CODE_SQL.format("stock_ticker")}, stock_ticker::VARCHAR) AS stock_ticker,
       {_FIRST_TRUE_SQL.format("transaction_type")}, quantity, average_trade_size,
       {_FIRST_TRUE_SQL.format("customer_account_type")},
       coalesce({_LABEL_OF_CODE_SQL.format("day_name")}, day_name::VARCHAR) AS day_name,
       {_LABEL_OF_CODE_SQL.format("is_weekend")}::BOOLEAN AS is_weekend,
       {_LABEL_OF_CODE_SQL.format("is_holiday")}::BOOLEAN AS is_holiday,
       stock_liquidity_tier, {_FIRST_TRUE_SQL.format("stock_sector")}, {_FIRST_TRUE_SQL.format("stock_industry")},
       stock_price, total_trade_amount
FROM ({ENCODED_WITHOUT_NAN_SQL}) AS e
"""


def reconcile_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged trade values that change after an encode/decode round trip with the saved lookups."""
    return find_round_trip_mismatches(
        load_merged_rows(spark, data_dir), load_saved_vocabulary(spark, data_dir)
    )


RECONCILE_ROUND_TRIP_SQL = f"""
WITH items AS (
    SELECT * REPLACE (if(starts_with(source_column, 'is_'), lower(original_value), original_value) AS original_value)
    FROM ({LOOKUP_ITEMS_SQL})
),
cells AS (
    FROM (SELECT transaction_id, COLUMNS({[*schemas.LABEL_COLUMNS, *schemas.ONE_HOT_COLUMNS]})::VARCHAR
          FROM ({INTEGRATE_TRADES_SQL}))
    UNPIVOT INCLUDE NULLS (value_before FOR column_name IN (COLUMNS(* EXCLUDE (transaction_id))))
),
returns AS (
    SELECT source_column, original_value AS sent, arg_min(decoded, item_position) AS decoded
    FROM (SELECT *, first(original_value) OVER (PARTITION BY source_column, code, indicator ORDER BY item_position)
                        AS decoded FROM items)
    GROUP BY ALL
)
SELECT transaction_id, column_name, value_before, coalesce(decoded, first_listed.original_value) AS value_after,
       count(*) AS row_count
FROM cells
LEFT JOIN returns ON source_column = column_name AND sent = value_before
LEFT JOIN (FROM items WHERE lookup_kind = 'one_hot' AND item_position = 0) AS first_listed
       ON first_listed.source_column = column_name
WHERE value_before IS DISTINCT FROM value_after
GROUP BY ALL
"""
