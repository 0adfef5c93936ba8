"""Tests for downstream jobs that read stored outputs: tracing, deliveries, the dashboard and lookup extension."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    collect_rows,
    collect_values,
)
from tradeloom import schemas
from tradeloom.operators.encoding import indicator_columns
from tradeloom.operators.lookups import load_vocabulary
from tradeloom.operators.reports import union_reports
from tradeloom.plans.daily import DailyRun
from tradeloom.plans.delivery import DeliveryProcessor
from tradeloom.plans.extension import VersionedTable
from tradeloom.queries import (
    analyst,
    audits,
    dashboard,
    encoding,
    follow_ups,
    merging,
    messages,
    reports,
)
from tradeloom.queries.inputs import load_delivered_lines, open_message_topic
from tradeloom.sources.stores import FolderStore
from tradeloom.streaming.consumers import EncodedTradesSink
from tradeloom.streaming.producer import publish_trades
from tradeloom.streaming.topics import FolderTopic


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    """Return a completed run with a separate target and a topic that other producers write to before and after it."""
    store = FolderStore(spark, str(tmp_path_factory.mktemp("run")))
    topic = FolderTopic(spark, f"{store.root}/shared_topic", shards=3)
    unrelated_df = create_df(spark, schemas.MERGED_TRADES, [{"transaction_id": -5}] * 4)
    publish_trades(unrelated_df, topic)
    daily_run = DailyRun(
        FolderStore(spark, small_dir),
        store.subfolder("out"),
        store.subfolder("target"),
        topic=topic,
    )
    daily_run.run()
    publish_trades(unrelated_df, topic)
    return daily_run


def test_queries_return_same_rows_from_output_and_target(spark, run):
    for query in (
        dashboard.latest_trades,
        dashboard.amount_by_ticker,
        analyst.sql_holiday_count,
    ):
        output_rows = collect_rows(query(spark, run.output.root))
        assert output_rows
        assert_same_rows(query(spark, run.target.root), output_rows)


def test_encoded_rows_are_written_once_in_transaction_id_order(
    spark, run, as_if_large, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "3")
    DailyRun(run.source, FolderStore(spark, str(tmp_path))).run()
    assert not (tmp_path / "final_table").exists()
    assert_same_rows(
        audits.preview_rows(spark, str(tmp_path)),
        audits.preview_rows(spark, run.output.root),
    )
    batch_df = (
        spark.read.parquet(str(tmp_path / "encoded_trades.parquet"))
        .filter("load = -1")
        .orderBy("row_seq")
    )
    positions, ids = zip(*collect_rows(batch_df.select("row_seq", "transaction_id")))
    assert (list(positions), list(ids)) == (list(range(len(ids))), sorted(ids))


def test_trace_covers_every_stage_and_is_read_only(spark, small_dir, run):
    mtimes_before = get_file_mtimes(Path(run.output.root).parent)
    trace_df = follow_ups.trace_trades(
        spark, small_dir, run.output.root, topic=run.topic
    )
    rows = trace_df.collect()
    assert get_file_mtimes(Path(run.output.root).parent) == mtimes_before

    stage_counts = Counter((row.stage, row.transaction_id) for row in rows)
    stream_counts = {row.transaction_id: row.streamed_rows for row in rows}
    assert all(
        row.stage_rows == stage_counts[row.stage, row.transaction_id] for row in rows
    )
    assert all(
        stage_counts["merged", key] == stage_counts["final", key] >= count
        for key, count in stream_counts.items()
    )
    assert sum(stream_counts.values()) == round(
        run.output.read("merged_trades").count() / 20
    )

    columns = [name for name in schemas.MERGED_TRADES.names if name != "stock_industry"]
    merged_sql = f"SELECT {', '.join(columns)} FROM ({merging.LOAD_MERGED_TRADES_SQL})"
    categories = schemas.STANDARD_CATEGORIES | {
        "stock_ticker": schemas.TICKERS,
        "day_name": schemas.DAY_NAMES[:5],
    }
    decode_exprs = ", ".join(
        f"if({name} IN {values}, {name}, NULL) AS {name}"
        for name, values in categories.items()
    )
    assert_matches_sql(
        trace_df.filter("stage = 'merged'").select(columns), small_dir, merged_sql
    )
    final_df = trace_df.filter("stage = 'final'").select(columns)
    assert_matches_sql(
        final_df, small_dir, f"SELECT * REPLACE ({decode_exprs}) FROM ({merged_sql})"
    )
    raw_df = trace_df.filter("stage = 'raw'").select(
        "transaction_id", "stock_ticker", "quantity", "stock_price"
    )
    raw_sql = "SELECT transaction_id, stock_ticker, quantity::DOUBLE AS quantity, NULL AS stock_price FROM trades"
    assert_matches_sql(raw_df, small_dir, raw_sql)

    ids = [min(stream_counts), max(stream_counts, key=stream_counts.get)]
    filtered_df = follow_ups.trace_trades(
        spark, small_dir, run.output.root, ids, topic=run.topic
    )
    assert_same_rows(
        filtered_df, [tuple(row) for row in rows if row.transaction_id in ids]
    )


def test_interrupted_delivery_recovers_and_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    output = FolderStore(spark, str(tmp_path))
    run = DailyRun(FolderStore(spark, small_dir), output, output.subfolder("target"))
    processor = DeliveryProcessor(run)
    lines_df = load_delivered_lines(spark, small_dir)
    with pytest.raises(FileNotFoundError, match="no finished daily run"):
        processor.apply(lines_df)
    run.run()

    def fail_after_partial_write(_):
        output.replace("encoded_trades", spark.range(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyRun, "publish", fail_after_partial_write)
        processor.apply(lines_df)
    staged_rows = collect_rows(
        output.subfolder("deliveries").read("next_encoded_trades")
    )
    diff_df = processor.apply(lines_df)

    expected_sql = f"SELECT * EXCLUDE (measure_before, presence) FROM ({follow_ups.APPLY_DAILY_DELIVERY_SQL})"
    expected_sql += " WHERE presence != 'before_only'"
    assert_matches_sql(
        diff_df.drop("measure_before", "presence"), small_dir, expected_sql
    )
    assert set(collect_values(diff_df, "presence")) == {"both"}
    assert_same_rows(run.target.read("encoded_trades"), staged_rows)
    assert_same_rows(run.target.read("merged_trades"), output.read("merged_trades"))
    assert set(collect_values(run.reconcile(), "missing_rows + surplus_rows")) == {0}
    assert not processor.quarantine.read_latest().isEmpty()


def test_extended_lookups_match_table_after_failure_and_rerun(
    spark, small_dir, tmp_path, monkeypatch
):
    source = FolderStore(spark, small_dir)
    versioned_table = VersionedTable(source, FolderStore(spark, str(tmp_path)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EncodedTradesSink, "catch_up", lambda *_: 1 / 0)
        messages.extend_saved_lookups(spark, small_dir, str(tmp_path))
    assert versioned_table.current() is None

    table = versioned_table.extend(
        source.read("dim_stock"), open_message_topic(spark, small_dir)
    )
    original = load_vocabulary(source)
    extended = load_vocabulary(versioned_table.current())
    assert sorted(indicator_columns(table.read())) == sorted(extended.indicator_columns)
    for before, after in [
        (original.labels, extended.labels),
        (original.indicators, extended.indicators),
    ]:
        assert after != before and all(
            after[name][: len(items)] == items for name, items in before.items()
        )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = messages.extend_saved_lookups(spark, small_dir, str(tmp_path))
    assert_matches_sql(rerun_df, small_dir, messages.EXTEND_SAVED_LOOKUPS_SQL)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_encoder_and_daily_job_handle_thousands_of_invalid_categories(
    spark, small_dir, tmp_path
):
    for path in Path(small_dir).iterdir():
        if path.name != "trades.parquet":
            (tmp_path / path.name).symlink_to(path)
    trades = pq.read_table(f"{small_dir}/trades.parquet").take([0] * 2_500)
    categories = pa.array(["BUY", *(f"junk {number}" for number in range(1, 2_500))])
    pq.write_table(
        trades.set_column(4, "transaction_type", categories),
        tmp_path / "trades.parquet",
    )
    bits = collect_values(
        encoding.encode_batch_trades(spark, str(tmp_path)), "left(indicator_bits, 2500)"
    )
    assert {row.index("1") for row in bits} == set(range(2_500))
    assert_matches_sql(
        reports.daily_run(spark, str(tmp_path)), str(tmp_path), reports.DAILY_RUN_SQL
    )
