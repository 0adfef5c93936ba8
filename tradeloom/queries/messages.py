"""Queries that publish, parse and store trade messages.

Each streaming query processes all available input and returns the stored result. Rerunning with the same
``output_dir`` resumes where the previous run stopped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.sql_text import literal, quote, with_expressions
from tradeloom.operators.encoding import indicator_columns
from tradeloom.operators.messages import (
    find_first_end_markers,
    flag_before_marker,
    parse_messages,
)
from tradeloom.plans.cleaning import impute_missing_prices
from tradeloom.plans.encoding import final_table_path
from tradeloom.plans.extension import VersionedTable
from tradeloom.queries.cleaning import FILLED_PRICE_CELLS_SQL
from tradeloom.queries.deliveries import VALUE_OF_TEXT_SQL
from tradeloom.queries.encoding import ENCODED_WITHOUT_NAN_SQL, LOOKUP_ITEMS_SQL
from tradeloom.queries.inputs import (
    load_merged_rows,
    open_message_topic,
    load_saved_vocabulary,
)
from tradeloom.queries.merging import MERGED_ROWS_SQL
from tradeloom.sources.loads import INITIAL_LOAD_ID
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import spread
from tradeloom.sources.stores import FolderStore, TableStore, publish
from tradeloom.sources.tables import load_raw_tables, load_table, resolve_output_store
from tradeloom.streaming import consumers, producer
from tradeloom.streaming.topics import stream_files

_TRADE = schemas.MERGED_TRADES.names


def publish_trade_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the merged trades and an end marker to a folder-backed topic, then read it back as a consumer would."""
    topic = open_message_topic(
        spark, resolve_output_store(spark, output_dir, "topic").root
    )
    producer.publish_trades(load_merged_rows(spark, data_dir), topic)
    return producer.read_published_trades(topic)


def parse_trade_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Batch-read the topic, parse trades into typed columns and classify each message as trade, marker or malformed.

    With ``strict``, a malformed message fails the job.
    """
    messages_df = open_message_topic(spark, data_dir).read()
    flagged_df = flag_before_marker(
        spread(messages_df), materialize(find_first_end_markers(messages_df), "markers")
    )
    return parse_messages(flagged_df, strict).selectExpr(
        "message_id", "kind", "before_marker", *_TRADE
    )


_MESSAGE_VALUES_SQL = ", ".join(
    VALUE_OF_TEXT_SQL[column.dataType.simpleString()].format(
        f"nullif(trade ->> '{schemas.EXTERNAL_NAMES.get(column.name, column.name)}', 'NaN')"
    )
    + f" AS {column.name}"
    for column in schemas.MERGED_TRADES
)

_PARSED_MESSAGES_SQL = f"""
SELECT message_id, sent_at, payload,
       CASE WHEN payload = '"EOS"' THEN 'marker' WHEN trade IS NOT NULL THEN 'trade' ELSE 'malformed' END AS kind,
       count(*) FILTER (payload = '"EOS"') OVER (PARTITION BY shard_no ORDER BY message_id) = 0 AS before_marker,
       {_MESSAGE_VALUES_SQL}
FROM (SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS trade
      FROM trade_messages)
"""

PARSE_TRADE_MESSAGES_SQL = (
    f"SELECT * EXCLUDE (sent_at, payload) FROM ({_PARSED_MESSAGES_SQL})"
)

STREAMED_TRADES_SQL = f"FROM ({_PARSED_MESSAGES_SQL}) WHERE kind = 'trade'"

_CODE_OF_VALUE_SQL = """
(SELECT arg_min(code, item_position) FROM items WHERE source_column = '{0}' AND {1} = t.{0}) AS {0}
"""
_INDICATOR_OF_VALUE_SQL = """
EXISTS (FROM items WHERE source_column = '{0}' AND indicator = '{0}_{1}' AND original_value = t.{0}) AS {0}_{1}
"""
# SQL can't derive column names from a lookup, so these queries assume a dataset with these industry indicators.
_INDUSTRIES = "cloud_tools diagnostics food_drink grid_storage home_goods lending robotics tidal_power".split()
_INDICATORS_SQL = ", ".join(
    _INDICATOR_OF_VALUE_SQL.format(group, category.lower())
    for group, categories in (
        schemas.STANDARD_CATEGORIES | {"stock_industry": _INDUSTRIES}
    ).items()
    for category in categories
)

ENCODED_MESSAGES_SQL = f"""
WITH items AS ({LOOKUP_ITEMS_SQL})
SELECT before_marker, message_id, transaction_id, trade_date, customer_id,
       {_CODE_OF_VALUE_SQL.format("stock_ticker", "original_value")}, quantity, average_trade_size,
       {_CODE_OF_VALUE_SQL.format("day_name", "original_value")},
       {_CODE_OF_VALUE_SQL.format("is_weekend", "try_cast(original_value AS BOOLEAN)")},
       {_CODE_OF_VALUE_SQL.format("is_holiday", "try_cast(original_value AS BOOLEAN)")},
       stock_liquidity_tier, stock_price, total_trade_amount, {_INDICATORS_SQL}
FROM ({STREAMED_TRADES_SQL}) AS t
"""


def _final_table(
    spark: SparkSession, data_dir: str, output: FolderStore, until_marker: bool
) -> consumers.EncodedTradesSink:
    """Build the final table's sink from the saved lookups and, if ``encoded_trades`` exists, its indicator columns."""
    source = FolderStore(spark, data_dir)
    columns = (
        indicator_columns(source.read("encoded_trades"))
        if source.exists("encoded_trades")
        else None
    )
    vocabulary = load_saved_vocabulary(spark, data_dir)
    return consumers.EncodedTradesSink(
        spark, final_table_path(output), vocabulary, until_marker, indicators=columns
    )


def _catch_up_from_stream(
    sink: consumers.EncodedTradesSink, data_dir: str
) -> DataFrame:
    if not sink.rows.has(INITIAL_LOAD_ID):
        sink.start_afresh(load_table(sink.spark, data_dir, "encoded_trades"))
    return sink.catch_up(open_message_topic(sink.spark, data_dir).stream()).read()


def consume_and_encode_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume each shard from the start up to its end marker, encoding the trades with the saved lookups."""
    sink = _final_table(
        spark,
        data_dir,
        resolve_output_store(spark, output_dir, "consumed"),
        until_marker=True,
    )
    streamed_df = (
        sink.catch_up(open_message_topic(spark, data_dir).stream())
        .read()
        .filter("origin = 'stream'")
    )
    return streamed_df.drop("origin").withColumnRenamed("origin_seq", "message_id")


CONSUME_AND_ENCODE_STREAM_SQL = f"SELECT * EXCLUDE (before_marker) FROM ({ENCODED_MESSAGES_SQL}) WHERE before_marker"


def append_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the final table with the encoded trades and append each streamed trade exactly once across restarts."""
    sink = _final_table(
        spark,
        data_dir,
        resolve_output_store(spark, output_dir, "appended"),
        until_marker=False,
    )
    return _catch_up_from_stream(sink, data_dir)


APPEND_STREAM_SQL = f"""
SELECT 'batch' AS origin, row_seq AS origin_seq, * EXCLUDE (row_seq) FROM ({ENCODED_WITHOUT_NAN_SQL})
UNION ALL
SELECT 'stream', * EXCLUDE (before_marker) FROM ({ENCODED_MESSAGES_SQL})
"""


def extend_saved_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add newly listed tickers and unseen streamed categories to the lookups, and evolve the final table's schema.

    The stored indicator columns depend on the data, so the result lists each row's ``true_indicators``.
    """
    versioned_table = VersionedTable(
        FolderStore(spark, data_dir),
        resolve_output_store(spark, output_dir, "extended"),
    )
    table = versioned_table.extend(
        load_table(spark, data_dir, "dim_stock"), open_message_topic(spark, data_dir)
    )
    df = table.read()
    indicators = sorted(
        {item for items in table.vocabulary.indicators.values() for item in items}
    )
    names_sql = "".join(
        f", if({quote(item.column)}, {literal(item.name)}, NULL)" for item in indicators
    )
    return with_expressions(
        df,
        {"true_indicators": f"concat_ws(','{names_sql})"},
        drop=indicator_columns(df),
    )


_EXTENDED_CODE_SQL = """
coalesce(e.{0}, (SELECT code FROM new_labels WHERE source_column = '{0}' AND original_value = t.{0})) AS {0}
"""
_INDICATOR_COLUMNS_SQL = f"'^({'|'.join(schemas.ONE_HOT_COLUMNS)})_'"

EXTEND_SAVED_LOOKUPS_SQL = f"""
WITH items AS ({LOOKUP_ITEMS_SQL}),
streamed AS MATERIALIZED ({STREAMED_TRADES_SQL}),
new_labels AS (
    SELECT *, (row_number() OVER (PARTITION BY source_column ORDER BY original_value)
               + (SELECT coalesce(max(code), -1) FROM items WHERE source_column = seen.source_column))::INT AS code
    FROM (SELECT 'stock_ticker' AS source_column, stock_ticker AS original_value FROM dim_stock
          UNION SELECT 'day_name', day_name FROM streamed WHERE day_name IS NOT NULL
          EXCEPT SELECT source_column, original_value FROM items) AS seen
),
true_names AS (
    SELECT 'batch' AS origin, row_seq AS origin_seq, source_column || '_' || original_value AS name
    FROM encoded_trades UNPIVOT (is_set FOR indicator IN (COLUMNS({_INDICATOR_COLUMNS_SQL})))
    JOIN items USING (indicator) WHERE is_set
    UNION
    SELECT 'stream', message_id, grp || '_' || coalesce(sharing.original_value, category)
    FROM streamed UNPIVOT (category FOR grp IN ({", ".join(schemas.ONE_HOT_COLUMNS)}))
    LEFT JOIN items AS own ON own.source_column = grp AND own.original_value = category
    LEFT JOIN items AS sharing ON sharing.indicator = own.indicator
)
SELECT origin, origin_seq, e.transaction_id, e.trade_date, e.customer_id, {_EXTENDED_CODE_SQL.format("stock_ticker")},
       e.quantity, e.average_trade_size, {_EXTENDED_CODE_SQL.format("day_name")}, e.is_weekend, e.is_holiday,
       e.stock_liquidity_tier, e.stock_price, e.total_trade_amount, coalesce(names, '') AS true_indicators
FROM ({APPEND_STREAM_SQL}) AS e
LEFT JOIN streamed AS t ON if(origin = 'stream', origin_seq, NULL) = message_id
LEFT JOIN (SELECT origin, origin_seq, string_agg(name, ',' ORDER BY name) AS names FROM true_names GROUP BY ALL)
    USING (origin, origin_seq)
"""


def publish_encoded_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: TableStore | None = None,
) -> DataFrame:
    """Overwrite the published ``encoded_trades`` with batch rows and the stream up to its end markers; read it back."""
    output = resolve_output_store(spark, output_dir, "final")
    final_df = _catch_up_from_stream(
        _final_table(spark, data_dir, output, until_marker=True), data_dir
    )
    return publish(
        target or output.subfolder("published"),
        "encoded_trades",
        final_df.drop("origin", "origin_seq"),
    )


PUBLISH_ENCODED_TABLE_SQL = f"""
SELECT * EXCLUDE (row_seq) FROM ({ENCODED_WITHOUT_NAN_SQL})
UNION ALL
SELECT * EXCLUDE (message_id) FROM ({CONSUME_AND_ENCODE_STREAM_SQL})
"""


def stream_upsert_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed trades into the encoded table by transaction ID and return each row with its merge action."""
    path = resolve_output_store(spark, output_dir, "upserted").root
    sink = consumers.UpsertTradesSink(
        spark, path, load_saved_vocabulary(spark, data_dir)
    )
    sink.start_with(load_table(spark, data_dir, "encoded_trades"))
    sink.catch_up(open_message_topic(spark, data_dir).stream())
    return sink.read_with_actions()


STREAM_UPSERT_TRADES_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (before_marker) FROM ({ENCODED_MESSAGES_SQL}) WHERE transaction_id IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY transaction_id)
)
SELECT 'kept' AS merge_action, row_seq AS origin_seq, * EXCLUDE (row_seq)
FROM ({ENCODED_WITHOUT_NAN_SQL}) ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT if(transaction_id IN (SELECT transaction_id FROM encoded_trades), 'updated', 'inserted'), * FROM winners
"""


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed trades, dropping duplicates from producer retries while keeping corrections."""
    job = consumers.TradeDeduplicationJob(
        spark, resolve_output_store(spark, output_dir, "first-deliveries").root
    )
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT DISTINCT ON (sent_at, payload) sent_at, {", ".join(_TRADE)} FROM ({STREAMED_TRADES_SQL})
"""


def stream_integrate_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join raw trade files to the dimensions and imputed prices on arrival, instead of in a daily batch."""
    tables = load_raw_tables(spark, data_dir)
    output = resolve_output_store(spark, output_dir, "merged-stream")
    tables = replace(
        tables,
        daily_trade_prices=impute_missing_prices(tables.daily_trade_prices, output),
    )
    trades_stream = stream_files(
        spark, FolderStore(spark, data_dir).locate("trades"), schemas.TRADES
    )
    return (
        consumers.TradeEnrichmentJob(spark, output.path("merged_trades"), tables)
        .catch_up(trades_stream)
        .read()
    )


STREAM_INTEGRATE_TRADES_SQL = MERGED_ROWS_SQL.format(
    trades="FROM trades", prices=FILLED_PRICE_CELLS_SQL
)
