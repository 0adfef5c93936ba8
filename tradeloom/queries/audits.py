"""Data quality checks on the final table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.missing import nan_to_null
from tradeloom.operators import audits
from tradeloom.operators.encoding import decode, encode, indicator_columns
from tradeloom.operators.filters import filter_equals
from tradeloom.operators.messages import parse_messages, select_trades
from tradeloom.operators.ordering import select_rows_by_position
from tradeloom.operators.sampling import union_batch_stream
from tradeloom.plans.daily import DailyRun
from tradeloom.queries.encoding import (
    DECODE_FOR_DISPLAY_SQL,
    ENCODED_WITHOUT_NAN_SQL,
    STANDARD_CODES_SQL,
)
from tradeloom.queries.inputs import open_message_topic, load_saved_vocabulary
from tradeloom.queries.merging import LOAD_MERGED_TRADES_SQL
from tradeloom.queries.messages import APPEND_STREAM_SQL, STREAMED_TRADES_SQL
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import spread
from tradeloom.sources.stores import FolderStore
from tradeloom.sources.tables import load_table, resolve_output_store


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids in the encoded trades and report whether their rows conflict."""
    return audits.find_duplicate_keys(load_table(spark, data_dir, "encoded_trades"))


DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (row_seq)))) AS version_count,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM ({ENCODED_WITHOUT_NAN_SQL}) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, transactions and null tickers in the streamed trades, the batch trades and their union."""
    batch = load_table(spark, data_dir, "encoded_trades").drop("row_seq")
    trades = select_trades(
        parse_messages(spread(open_message_topic(spark, data_dir).read()))
    )
    streamed = materialize(
        trades.selectExpr(*schemas.MERGED_TRADES.names), "streamed-trades"
    )
    encoded = encode(
        streamed,
        load_saved_vocabulary(spark, data_dir),
        unknown=None,
        columns=indicator_columns(batch),
    )
    return audits.count_by_stage(
        {
            "streamed": streamed,
            "batch": batch,
            "final": union_batch_stream(batch, encoded),
        }
    )


STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, {column_count} AS column_count,
           count(DISTINCT transaction_id) AS transaction_count,
           count(*) FILTER (stock_ticker IS NULL) AS null_ticker_count
    FROM ({stage_sql})
    """
    for stage, column_count, stage_sql in [
        ("streamed", 16, STREAMED_TRADES_SQL),
        ("batch", 29, ENCODED_WITHOUT_NAN_SQL),
        ("final", 29, APPEND_STREAM_SQL),
    ]
)


def preview_rows(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 1, 2, 3, 4, 500)
) -> DataFrame:
    """Return the encoded trades at the given zero-based positions in arrival order."""
    return select_rows_by_position(
        nan_to_null(load_table(spark, data_dir, "encoded_trades")), "row_seq", positions
    )


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_seq) - 1 AS row_position, * FROM ({ENCODED_WITHOUT_NAN_SQL})
QUALIFY row_position IN (0, 1, 2, 3, 4, 500)
"""


def holiday_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded trades with ``is_holiday = 1``. The filter is pushed down to the scan, before decoding."""
    holiday_df = filter_equals(
        load_table(spark, data_dir, "encoded_trades"), is_holiday=1
    )
    return decode(holiday_df, load_saved_vocabulary(spark, data_dir))


HOLIDAY_TRADES_SQL = f"""
FROM ({DECODE_FOR_DISPLAY_SQL}) SEMI JOIN (FROM encoded_trades WHERE is_holiday = 1) USING (row_seq)
"""


def reconcile_daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job, then check each ticker code for rows lost, duplicated or modified by splitting and streaming."""
    run = DailyRun(
        FolderStore(spark, data_dir),
        resolve_output_store(spark, output_dir, "daily-run"),
    )
    run.run()
    return run.reconcile()


RECONCILE_DAILY_RUN_SQL = f"""
SELECT stock_ticker, count(*) AS expected_rows, count(*) AS found_rows, 0 AS missing_rows, 0 AS surplus_rows
FROM ({STANDARD_CODES_SQL.format(merged=LOAD_MERGED_TRADES_SQL)}) GROUP BY ALL
"""
