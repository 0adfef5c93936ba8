"""Live metrics over the trade message stream.

Each query processes all available messages and returns the stored result. Rerunning with the same ``output_dir``
resumes where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators.filters import Selection
from tradeloom.queries.cleaning import FENCES_PER_SERIES_SQL
from tradeloom.queries.dashboard import MONITORED_SECTORS, QUANTITY_TIER_SQL
from tradeloom.queries.encoding import LOOKUP_ITEMS_SQL
from tradeloom.queries.inputs import open_message_topic, load_saved_vocabulary
from tradeloom.queries.messages import STREAMED_TRADES_SQL
from tradeloom.sources.tables import load_table, resolve_output_store
from tradeloom.streaming import monitors


def stream_live_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(sectors=MONITORED_SECTORS),
) -> DataFrame:
    """Return the latest 100 streamed trades matching ``selection``, with the total match count."""
    job = monitors.LiveMonitor(
        spark, resolve_output_store(spark, output_dir, "live-monitor").root, selection
    )
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_LIVE_MONITOR_SQL = f"""
SELECT row_number() OVER (ORDER BY message_id DESC)::INT AS sort_position, message_id,
       count(*) OVER () AS filtered_count, {", ".join(schemas.MERGED_TRADES.names)}
FROM ({STREAMED_TRADES_SQL}) WHERE stock_sector IN {MONITORED_SECTORS}
QUALIFY sort_position <= 100
"""


def stream_liquidity_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running counts of streamed trades per ticker and quantity tier."""
    job = monitors.LiquidityTiers(
        spark, resolve_output_store(spark, output_dir, "liquidity-tiers").root
    )
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_LIQUIDITY_TIERS_SQL = f"""
SELECT stock_ticker, {QUANTITY_TIER_SQL} AS tier, count(*) AS trade_count FROM ({STREAMED_TRADES_SQL}) GROUP BY ALL
"""


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum streamed trade quantity and amount per ticker and hourly ``sent_at`` window, including late messages."""
    job = monitors.HourlyVolume(
        spark, resolve_output_store(spark, output_dir, "hourly-volume").root
    )
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', sent_at) AS window_start, stock_ticker, count(*) AS trade_count,
       coalesce(sum(quantity), 0) AS total_quantity, coalesce(sum(total_trade_amount), 0) AS total_amount
FROM ({STREAMED_TRADES_SQL}) WHERE stock_ticker IS NOT NULL GROUP BY ALL
"""


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit per-ticker outlier fences on the ledger, then return the streamed trades whose quantity is outside them."""
    job = monitors.OutlierAlerts(
        spark, resolve_output_store(spark, output_dir, "outlier-alerts").root
    )
    job.fit(load_table(spark, data_dir, "trades"))
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_OUTLIER_ALERTS_SQL = f"""
SELECT message_id, transaction_id, customer_id, stock_ticker, quantity, lower_fence, upper_fence
FROM ({STREAMED_TRADES_SQL})
JOIN ({FENCES_PER_SERIES_SQL.format(cells="SELECT stock_ticker AS series, quantity AS x FROM trades")})
  ON stock_ticker = series
WHERE quantity < lower_fence OR quantity > upper_fence
"""


def stream_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer with more than ten streamed transactions and the message that crossed the threshold."""
    job = monitors.ActiveCustomers(
        spark, resolve_output_store(spark, output_dir, "active-customers").root
    )
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_ACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS transaction_count,
       message_id AS crossing_message_id, sent_at AS crossing_sent_at
FROM ({STREAMED_TRADES_SQL}) WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY message_id) = 11
"""


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the streamed categories missing from the saved lookups, to signal when the lookups need refitting."""
    path = resolve_output_store(spark, output_dir, "unseen-categories").root
    job = monitors.UnseenCategories(spark, path, load_saved_vocabulary(spark, data_dir))
    return job.catch_up(open_message_topic(spark, data_dir).stream()).read()


STREAM_UNSEEN_CATEGORIES_SQL = f"""
SELECT column_name, unseen_value, count(*) AS message_count,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM ({STREAMED_TRADES_SQL})
UNPIVOT (unseen_value FOR column_name IN (stock_ticker, day_name, {", ".join(schemas.ONE_HOT_COLUMNS)}))
ANTI JOIN ({LOOKUP_ITEMS_SQL}) ON source_column = column_name AND original_value = unseen_value
GROUP BY ALL
"""
