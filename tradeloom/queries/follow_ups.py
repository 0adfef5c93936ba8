"""Jobs downstream of the daily run. If ``output_dir`` has no completed run, the daily job runs first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.daily import DailyRun
from tradeloom.plans.delivery import DeliveryProcessor
from tradeloom.plans.tracing import trace_transactions
from tradeloom.queries.cleaning import DAMPEN_PRICE_OUTLIERS_SQL, SCALED_TRADES_SQL
from tradeloom.queries.deliveries import UPSERT_TRADE_FILES_SQL
from tradeloom.queries.inputs import load_delivered_lines
from tradeloom.queries.merging import MERGED_ROWS_SQL
from tradeloom.queries.reports import DAILY_RUN_SQL, REPORTS_OF_MERGED_SQL
from tradeloom.sources.stores import FolderStore, TableStore
from tradeloom.sources.tables import resolve_output_store
from tradeloom.streaming.topics import Topic


def _ensure_run_complete(run: DailyRun) -> DailyRun:
    if run.finished_run_id() is None:
        run.run()
    return run


def trace_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ids: Sequence[int] = (),
    target: TableStore | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Return the raw, merged and final rows of the given transactions (default: all) and whether they were streamed."""
    output = resolve_output_store(spark, output_dir, "daily-run")
    run = DailyRun(
        FolderStore(spark, data_dir),
        output,
        target or output.subfolder("published"),
        topic=topic,
    )
    return trace_transactions(_ensure_run_complete(run), ids)


def apply_daily_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: TableStore | None = None,
) -> DataFrame:
    """Apply the delivered trades to the run's merged table, encoded table and reports, and return the report diff."""
    run = DailyRun(
        FolderStore(spark, data_dir),
        resolve_output_store(spark, output_dir, "daily-run"),
        target,
    )
    return DeliveryProcessor(_ensure_run_complete(run)).apply(
        load_delivered_lines(spark, data_dir)
    )


_MERGED_AFTER_DELIVERY_SQL = MERGED_ROWS_SQL.format(
    trades=SCALED_TRADES_SQL.format(trades=UPSERT_TRADE_FILES_SQL),
    prices=DAMPEN_PRICE_OUTLIERS_SQL,
)

APPLY_DAILY_DELIVERY_SQL = f"""
SELECT coalesce(b.report_table, a.report_table) AS report_table, coalesce(b.group_key, a.group_key) AS group_key,
       coalesce(b.sub_key, a.sub_key) AS sub_key, b.measure AS measure_before, a.measure AS measure_after,
       CASE WHEN a.report_table IS NULL THEN 'before_only' WHEN b.report_table IS NULL THEN 'after_only'
            ELSE 'both' END AS presence
FROM ({DAILY_RUN_SQL}) AS b
FULL JOIN ({REPORTS_OF_MERGED_SQL.format(merged=_MERGED_AFTER_DELIVERY_SQL)}) AS a
       ON b.report_table = a.report_table AND b.group_key IS NOT DISTINCT FROM a.group_key
      AND b.sub_key IS NOT DISTINCT FROM a.sub_key
"""
