"""Test that streaming results are independent of batch boundaries, input order, restarts and replays."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_message,
    get_physical_plan,
    small_vocabulary,
    collect_values,
    write_parquet,
)
from tradeloom import schemas
from tradeloom.operators.encoding import encode
from tradeloom.operators.filters import Selection
from tradeloom.operators.messages import END_MARKER
from tradeloom.queries import messages
from tradeloom.queries import monitors as monitor_queries
from tradeloom.sources.loads import LoadFolder
from tradeloom.streaming import consumers, monitors
from tradeloom.streaming.topics import FolderTopic, stream_files

STREAMS = [
    (messages, "consume_and_encode_stream"),
    (messages, "append_stream"),
    (messages, "stream_upsert_trades"),
    (messages, "stream_drop_redeliveries"),
    (messages, "stream_integrate_trades"),
    (monitor_queries, "stream_live_monitor"),
    (monitor_queries, "stream_liquidity_tiers"),
    (monitor_queries, "stream_hourly_volume"),
    (monitor_queries, "stream_outlier_alerts"),
    (monitor_queries, "stream_active_customers"),
    (monitor_queries, "stream_unseen_categories"),
]


def delete_last_commit(output_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint, so that Spark replays it."""
    (commits_dir,) = output_dir.rglob("_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("module", "name"), STREAMS, ids=[name for _, name in STREAMS])
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, small_dir, tmp_path, module, name
):
    source_name = (
        "trades.parquet"
        if name == "stream_integrate_trades"
        else "trade_messages.parquet"
    )
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    (input_dir / source_name).mkdir(parents=True)
    for path in Path(small_dir).iterdir():
        if path.name != source_name:
            (input_dir / path.name).symlink_to(path)

    rows = pq.read_table(f"{small_dir}/{source_name}")
    query = getattr(module, name)
    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))),
            input_dir / source_name / f"{part}.parquet",
        )
        query(spark, str(input_dir), str(output_dir))
        if part == 1:
            delete_last_commit(output_dir)
    rerun_df = query(spark, str(input_dir), str(output_dir))
    assert_matches_sql(rerun_df, small_dir, getattr(module, f"{name.upper()}_SQL"))


@pytest.fixture
def topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)


def publish_to_topic(topic, *rows):
    """Add a file to the topic atomically, so that a running stream never reads a partial file."""
    path = Path(topic.path) / f"{len(os.listdir(topic.path))}.parquet"
    write_parquet(path.with_name("_arriving"), schemas.TRADE_MESSAGES, rows)
    return path.with_name("_arriving").rename(path)


def test_shard_end_marker_persists_across_restarts_and_malformed_messages_are_quarantined(
    spark, topic, tmp_path
):
    sink = consumers.EncodedTradesSink(
        spark, str(tmp_path / "final"), small_vocabulary(), until_marker=True
    )
    publish_to_topic(
        topic,
        make_message(1),
        make_message(2, "heartbeat"),
        make_message(3, END_MARKER),
        make_message(4),
    )
    sink.catch_up(topic.stream())
    publish_to_topic(topic, make_message(5), make_message(6, shard_no=1))
    assert sorted(
        collect_values(sink.catch_up(topic.stream()).read(), "origin_seq")
    ) == [1, 6]
    assert sorted(collect_values(spark.read.parquet(sink.path), "origin_seq")) == [1, 6]
    assert collect_values(sink.quarantine.read(), "payload") == ["heartbeat"]


def test_sink_reset_replays_topic_after_new_batch_rows(spark, topic, tmp_path):
    sink = consumers.EncodedTradesSink(
        spark, str(tmp_path / "final"), small_vocabulary()
    )
    publish_to_topic(topic, make_message(0, transaction_id=9))
    for transaction_id in (1, 2):
        batch_df = create_df(
            spark, schemas.MERGED_TRADES, [{"transaction_id": transaction_id}]
        )
        sink.start_afresh(encode(batch_df, sink.vocabulary))
        sink.catch_up(topic.stream())
        assert collect_values(
            sink.read_in_sequence().orderBy("row_seq"), "transaction_id"
        ) == [transaction_id, 9]


def test_upsert_replaces_row_with_latest_message_and_quarantines_missing_ids(
    spark, topic, tmp_path
):
    sink = consumers.UpsertTradesSink(
        spark, str(tmp_path / "table"), small_vocabulary()
    )
    initial_df = create_df(
        spark,
        schemas.DISPLAY_TRADES,
        [{"row_seq": 1, "transaction_id": 7, "quantity": 1.0}, {"row_seq": 2}],
    )
    sink.start_with(encode(initial_df, sink.vocabulary))
    publish_to_topic(
        topic,
        make_message(20, transaction_id=7),
        make_message(21, quantity=5),
        make_message(22, "[]"),
        make_message(23, END_MARKER),
    )
    publish_to_topic(topic, make_message(10, transaction_id=7, quantity=3))
    result_df = (
        sink.catch_up(topic.stream())
        .read()
        .select("transaction_id", "quantity", "row_seq", "message_id")
    )
    assert_same_rows(result_df, [(7, None, None, 20), (None, None, 2, None)])
    expected_quarantined = [
        ('{"quantity": 5}', "no transaction id"),
        ("[]", "malformed"),
    ]
    assert_same_rows(
        sink.quarantine.read().select("payload", "reason"), expected_quarantined
    )


def test_deduplicates_on_timestamp_and_exact_payload(spark, topic, tmp_path):
    publish_to_topic(
        topic,
        make_message(1, quantity=1),
        make_message(2, quantity=1),
        make_message(3, '{"quantity":1}'),
    )
    publish_to_topic(topic, make_message(4, sent_at="2025-06-01 00:00", quantity=1))
    publish_to_topic(topic, make_message(5, shard_no=3, quantity=1))
    assert (
        consumers.TradeDeduplicationJob(spark, str(tmp_path / "once"))
        .catch_up(topic.stream())
        .read()
        .count()
        == 3
    )


def test_file_with_old_modification_time_is_not_skipped(spark, topic, tmp_path):
    job = monitors.HourlyVolume(spark, str(tmp_path / "hours"))
    publish_to_topic(
        topic, make_message(2, sent_at="2024-12-01 10:59", stock_ticker="A")
    )
    job.catch_up(topic.stream())
    # This hour falls in a daylight saving gap in the session time zone.
    os.utime(
        publish_to_topic(
            topic, make_message(1, sent_at="2024-03-10 02:30", stock_ticker="A")
        ),
        (86_400, 86_400),
    )
    window_starts = sorted(
        collect_values(job.catch_up(topic.stream()).read(), "string(window_start)")
    )
    assert window_starts == ["2024-03-10 02:00:00", "2024-12-01 10:00:00"]


def test_state_store_count_is_applied_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    monkeypatch.setattr(
        session.conf,
        "set",
        lambda *_: pytest.fail("the caller's settings were changed"),
    )
    write_parquet(
        tmp_path / "topic" / "0.parquet",
        schemas.TRADE_MESSAGES,
        [make_message(1, quantity=2000)],
    )
    job = monitors.LiquidityTiers(session, str(tmp_path / "tiers"), state_stores=20)
    assert_same_rows(
        job.catch_up(FolderTopic(session, str(tmp_path / "topic")).stream()).read(),
        [(None, "Medium", 1)],
    )
    assert (
        len(list((tmp_path / "tiers").glob("_checkpoint/state/0/*/1.changelog"))) == 20
    )


def test_micro_batch_reads_and_writes_only_affected_customers(
    spark, topic, tmp_path, monkeypatch
):
    job = monitors.ActiveCustomers(spark, str(tmp_path / "active"), more_than=0)
    publish_to_topic(
        topic, *(make_message(n, customer_id=n, transaction_id=1) for n in range(50))
    )
    job.catch_up(topic.stream())
    publish_to_topic(topic, make_message(50, customer_id=7, transaction_id=1))
    with monkeypatch.context() as patch:
        patch.setattr(
            LoadFolder, "read", lambda *_: pytest.fail("the stored customers were read")
        )
        job.catch_up(topic.stream())
    assert_same_rows(
        job.table.winners([1]).select("customer_id", "transaction_count"), [(7, 2)]
    )


def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, topic, tmp_path, monkeypatch
):
    file_counts = []
    original_seen_before = consumers.TradeDeduplicationJob.seen_before

    def seen_before_spy(*args):
        seen_df = original_seen_before(*args)
        file_counts.append(len(seen_df.inputFiles()))
        return seen_df

    monkeypatch.setattr(consumers.TradeDeduplicationJob, "seen_before", seen_before_spy)
    job = consumers.TradeDeduplicationJob(
        spark, str(tmp_path / "once"), compact_after=2
    )
    for message_id in range(1, 10):
        publish_to_topic(
            topic, make_message(message_id, sent_at=f"2024-12-0{message_id} 10:00")
        )
    job.catch_up(topic.stream())
    delete_last_commit(tmp_path / "once")
    publish_to_topic(topic, make_message(10, sent_at="2024-12-01 10:00"))
    assert job.catch_up(topic.stream()).read().count() == 9
    # A batch reads at most its own day's partition and one load (a data file plus Spark's empty first file).
    assert len(file_counts) == 10 and max(file_counts) <= 3


def test_encoded_trades_sink_compacts_as_batches_accumulate(spark, topic, tmp_path):
    sink = consumers.EncodedTradesSink(
        spark, str(tmp_path / "final"), small_vocabulary(), compact_after=2
    )
    sink.start_afresh(
        encode(
            create_df(spark, schemas.MERGED_TRADES, [{"transaction_id": -1}]),
            sink.vocabulary,
        )
    )
    for message_id in range(8):
        publish_to_topic(
            topic,
            make_message(message_id, transaction_id=message_id, timestamp="2024-12-01"),
        )
    sink.catch_up(topic.stream())
    delete_last_commit(tmp_path / "final")
    result_df = sink.catch_up(topic.stream()).read()
    assert sorted(collect_values(result_df, "transaction_id")) == list(range(-1, 8))
    assert len(result_df.inputFiles()) <= 4


def test_late_message_updates_threshold_crossing(spark, topic, tmp_path):
    job = monitors.ActiveCustomers(spark, str(tmp_path / "active"), more_than=2)
    for ids, expected in [((5, 6), []), ((7,), [(1, 3, 7)]), ((1,), [(1, 4, 6)])]:
        trade_without_id = make_message(100 + ids[0], customer_id=1)
        publish_to_topic(
            topic,
            *(make_message(n, customer_id=1, transaction_id=1) for n in ids),
            trade_without_id,
        )
        assert_same_rows(
            job.catch_up(topic.stream()).read().drop("crossing_sent_at"), expected
        )


def test_running_monitor_processes_new_messages(spark, topic, tmp_path):
    job = monitors.LiveMonitor(
        spark, str(tmp_path / "monitor"), Selection(tickers=["A"]), size=2
    )
    query = job.start(topic.stream(), every="100 milliseconds")
    try:
        for end_id in (3, 6):
            publish_to_topic(
                topic,
                *(
                    make_message(n, stock_ticker="AAB"[n % 3])
                    for n in range(end_id - 3, end_id)
                ),
            )
            deadline = time.monotonic() + 60
            while (
                job.screens.latest() != end_id // 3 - 1 and time.monotonic() < deadline
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().select("sort_position", "message_id", "filtered_count"),
        [(1, 4, 4), (2, 3, 4)],
    )


def test_streams_trades_from_csv(spark, tmp_path):
    (tmp_path / "trades.csv").write_text(
        "id,timestamp,c,t,side,q,a,v\n1,2024-01-08,7.0,STK001,BUY,5,,NaN\n"
    )
    stream_df = stream_files(spark, str(tmp_path / "trades.csv"), schemas.TRADES)
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "out")).awaitTermination()
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        stored_df.drop("trade_date"), [(1, 7, "STK001", "BUY", 5, None, None)]
    )


def test_hot_ticker_is_salted_when_outlier_bounds_are_too_large_to_broadcast(
    spark, as_if_large, tmp_path
):
    job = monitors.OutlierAlerts(spark, str(tmp_path / "job"), broadcast_bytes=0)
    job.fit(
        create_df(
            spark,
            schemas.TRADES,
            [{"stock_ticker": f"T{n}", "quantity": 5} for n in range(600)],
        )
    )
    skewed_messages = [
        make_message(n, stock_ticker=f"T{n if n % 3 else 0}", quantity=5 + n % 2)
        for n in range(600)
    ]
    write_parquet(
        tmp_path / "topic" / "first.parquet", schemas.TRADE_MESSAGES, skewed_messages
    )
    assert "_salt" in get_physical_plan(
        job.find(spark.read.parquet(str(tmp_path / "topic")))
    )
    alerts_df = job.catch_up(
        FolderTopic(spark, str(tmp_path / "topic")).stream()
    ).read()
    assert sorted(collect_values(alerts_df, "message_id")) == list(range(1, 600, 2))


def test_unseen_categories_are_found_without_broadcasting_the_vocabulary(
    spark, as_if_large, small_dir, monkeypatch
):
    monkeypatch.setattr("tradeloom.operators.vocabulary.SMALL_TABLE_BYTES", 0)
    unseen_df = monitor_queries.stream_unseen_categories(spark, small_dir)
    assert_matches_sql(
        unseen_df, small_dir, monitor_queries.STREAM_UNSEEN_CATEGORIES_SQL
    )
