import datetime
import json
from unittest.mock import MagicMock

import pytest

from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    day,
    create_df,
    make_message,
    collect_rows,
    collect_values,
    write_parquet,
)
from tradeloom import schemas
from tradeloom.operators.messages import (
    END_MARKER,
    find_first_end_markers,
    parse_messages,
    until_end_marker,
)
from tradeloom.queries import merging, messages
from tradeloom.sources.csv_files import write_csv
from tradeloom.streaming import producer
from tradeloom.streaming.topics import FolderTopic, KafkaTopic, from_kafka_records


def parse_payloads(spark, payloads, **options):
    return parse_messages(
        create_df(spark, "payload string", [(payload,) for payload in payloads]),
        **options,
    )


def test_only_single_complete_json_object_is_classified_as_trade(spark):
    # The malformed payloads are synthetic test data.
    trades = [
        "{}",
        ' {"quantity": NaN}\n',
        '{"remark": "EOS", "deep": {"a": [1, {"quantity": 5}]}}',
    ]
    malformed = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        "7",
        "EOS",
        '"eos"',
        "heartbeat",
        "{'quantity': 1}",
        '{"quantity": 1',
    ]
    malformed += [
        '{"quantity": 1,}',
        '{"quantity": 1} x',
        '{"quantity": 1}}',
        "{}{}",
        "{},{}",
        '{"quantity": 1}]}',
    ]
    malformed += [
        '{"quantity": tru, "customer_id": 1}',
        '{"quantity": 01}',
        '{"quantity": 1, "a": "cut',
    ]
    trades += [
        '{"remark": "Infinity \\" INF"}',
        '{"_seal": "x", "items": [], "damage": "none"}',
    ]
    malformed += [
        f'{{"transaction_id":1,"quantity":{literal}}}'
        for literal in ("Infinity", "-Infinity", "-INF", "+INF")
    ]
    malformed += [
        '{"transaction_id":1}],"x":[1',
        '{"transaction_id":1}],"closed":true} junk',
        '{"a": [Infinity]}',
    ]
    malformed += [
        '{}],"items":[{},{"quantity":1}',
        '{"quantity":1},{}]}',
        '"EO\\u0073"',
    ]
    markers = [END_MARKER, f" {END_MARKER} ", '"\\u0045OS"', '"\\u0045\\u004f\\u0053"']
    result = parse_payloads(spark, [*trades, *markers, *malformed])
    expected_kinds = (
        ["trade"] * len(trades)
        + ["marker"] * len(markers)
        + ["malformed"] * len(malformed)
    )
    assert collect_values(result, "kind") == expected_kinds
    assert set(collect_values(result, "coalesce(quantity, customer_id)")) == {None}


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "customer_id",
            {
                "77": 77,
                "770.0": 770,
                '"77.0"': 77,
                "9007199254740993.0": 2**53 + 1,
                str(2**63): None,
            },
        ),
        (
            "customer_id",
            {
                "7.5": None,
                '"C-7"': None,
                "true": None,
                "NaN": None,
                "null": None,
                str(-(2**63)): -(2**63),
            },
        ),
        (
            "customer_id",
            {
                "77.00000000000000001": None,
                "76.99999999999999999": None,
                '77.0, "a": 100000000': 77,
            },
        ),
        (
            "quantity",
            {
                "5": 5.0,
                '"2.5"': 2.5,
                "1e3": 1000.0,
                "0.0000001": 1e-7,
                "1e999": None,
                "NaN": None,
            },
        ),
        (
            "quantity",
            {
                '"n/a"': None,
                '" 5"': None,
                "true": None,
                "[1]": None,
                "0.30000000000000004": 0.1 + 0.2,
            },
        ),
        (
            "trade_date",
            {
                '"2024-02-29"': day("2024-02-29"),
                '"2023-02-29"': None,
                '"1/2/2024"': None,
                "20240229": None,
            },
        ),
        ("is_holiday", {"true": True, '"False"': False, "1": True, '"0"': False}),
        ("is_holiday", {"2": None, '"yes"': None, "NaN": None}),
        (
            "stock_ticker",
            {'" a\\u00e9\\n"': " aé\n", '""': "", "7": "7", "true": "true"},
        ),
        ("stock_ticker", {'"NaN"': "NaN", '"\\"NaN\\""': '"NaN"', '"[1]"': "[1]"}),
        (
            "stock_ticker",
            {
                "NaN": None,
                "null": None,
                "[1]": None,
                '{"a": 1}': None,
                '"a", "stock_ticker": "b"': "b",
            },
        ),
    ],
)
def test_field_is_parsed_as_its_type_or_null(spark, name, cases):
    key = schemas.EXTERNAL_NAMES.get(name, name)
    result = parse_payloads(spark, [f'{{"{key}": {value}}}' for value in cases])
    assert collect_rows(result.select("kind", name)) == [
        ("trade", value) for value in cases.values()
    ]


def test_strict_parsing_fails_on_malformed_message(spark):
    assert parse_payloads(spark, ["{}", END_MARKER], strict=True).count() == 2
    with pytest.raises(Exception, match="malformed message: heartbeat"):
        parse_payloads(spark, ["{}", "heartbeat"], strict=True).count()


def test_each_shard_stops_at_its_first_end_marker(spark):
    rows = [
        make_message(1),
        make_message(2, END_MARKER),
        make_message(3),
        make_message(4, END_MARKER),
        make_message(5, shard_no=1),
    ]
    messages_df = create_df(spark, schemas.TRADE_MESSAGES, rows)
    assert sorted(
        collect_values(
            until_end_marker(messages_df, find_first_end_markers(messages_df)),
            "message_id",
        )
    ) == [1, 5]


def test_published_trades_round_trip_as_valid_json(spark, tmp_path):
    edge_case_row = {
        "transaction_id": 2**63 - 1,
        "stock_ticker": ' "Ü"\\\n𝔈 ',
        "day_name": "NaN",
        "stock_price": 1e-300,
    }
    rows = [
        edge_case_row | {"trade_date": day("2024-02-29"), "is_holiday": False},
        {},
        {},
    ]
    write_csv(
        create_df(spark, schemas.MERGED_TRADES, [*rows[:2], {"quantity": NAN}]),
        str(tmp_path / "rows.csv"),
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    producer.publish_trade_files(spark, str(tmp_path / "rows.csv"), topic)
    published_df = producer.read_published_trades(topic)
    assert_same_rows(
        published_df.drop("key_count", "payload"),
        create_df(spark, schemas.MERGED_TRADES, rows),
    )
    for payload in collect_values(published_df, "payload"):
        record = json.loads(payload, parse_constant=pytest.fail)
        assert len(record) == 16 and record["timestamp"] in ("2024-02-29", None)


def test_each_run_appends_end_marker_to_every_shard(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), shards=3)
    for _ in range(2):
        producer.publish_trades(
            create_df(spark, schemas.MERGED_TRADES, [{}] * 5), topic
        )
    rows = collect_rows(topic.read().orderBy("message_id"))
    assert [payload == END_MARKER for *_, payload in rows] == (
        [False] * 5 + [True] * 3
    ) * 2
    assert {row[1] for row in rows[5:8]} == {row[1] for row in rows[13:]} == {0, 1, 2}
    assert len({row[0] for row in rows}) == len(rows)


def test_send_scans_topic_only_after_external_write(spark, tmp_path, monkeypatch):
    topic = FolderTopic(spark, str(tmp_path))
    payloads_df = create_df(spark, "payload string", [("{}",)]).coalesce(1)
    with monkeypatch.context() as patch:
        patch.setattr(
            FolderTopic, "read", lambda _: pytest.fail("the topic was scanned")
        )
        for batch_df in (payloads_df, payloads_df.limit(0), payloads_df):
            topic.send(batch_df)
    write_parquet(
        tmp_path / "other.parquet", schemas.TRADE_MESSAGES, [make_message(50)]
    )
    topic.send(payloads_df)
    assert sorted(collect_values(topic.read(), "message_id")) == [0, 1, 50, 51]


def test_merged_table_round_trips_through_topic(spark, small_dir):
    published_df = messages.publish_trade_messages(spark, small_dir)
    assert_matches_sql(
        published_df.drop("key_count", "payload"),
        small_dir,
        merging.INTEGRATE_TRADES_SQL,
    )
    assert set(collect_values(published_df, "key_count")) == {16}


def test_kafka_records_are_converted_to_messages(spark):
    sent_at = datetime.datetime(2024, 12, 1, 10, tzinfo=datetime.UTC)
    records = [
        ("é".encode(), 0, 5, sent_at),
        (None, 1, 5, sent_at),
        (b"{}", 0, 6, sent_at),
    ]
    kafka_df = create_df(
        spark,
        "value binary, `partition` int, `offset` bigint, `timestamp` timestamp",
        records,
    )
    first, second, third = collect_rows(from_kafka_records(kafka_df))
    assert first[1:] == (0, sent_at.replace(tzinfo=None), "é")
    assert first[0] != second[0] and first[0] < third[0]


def test_kafka_receives_unkeyed_trades_and_end_marker_per_partition(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        KafkaTopic, "_save", lambda _, df: writes.append((df.columns, collect_rows(df)))
    )
    producer.publish_trades(
        create_df(spark, schemas.MERGED_TRADES, [{}]),
        KafkaTopic(spark, "broker", "trades", shards=2),
    )
    assert [columns for columns, _ in writes] == [["value"], ["partition", "value"]]
    assert writes[1][1] == [(0, END_MARKER), (1, END_MARKER)]


def test_kafka_topic_requires_partition_count_and_limits_micro_batch_size():
    session = MagicMock()
    session.sparkContext.defaultParallelism = 4
    with pytest.raises(TypeError, match="shards"):
        KafkaTopic(session, "broker", "trades")
    KafkaTopic(session, "broker", "trades", shards=2).stream()
    session.readStream.option.assert_called_once_with("maxOffsetsPerTrigger", 2_000_000)
