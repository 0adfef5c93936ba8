"""Publish merged trades as messages. Executors write directly to the topic, without rate limiting."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators.messages import (
    parse_messages,
    json_payload_expr,
    select_trades,
)
from tradeloom.sources.csv_files import read_csv
from tradeloom.streaming.topics import Topic


def to_messages(trades: DataFrame) -> DataFrame:
    """Serialize each merged trade to a JSON ``payload``."""
    return trades.selectExpr(f"{json_payload_expr()} AS payload")


def publish_trades(trades: DataFrame, topic: Topic) -> None:
    """Publish all trades, then send the end marker once the write completes."""
    topic.send(to_messages(trades))
    topic.send_end_marker()


def publish_trade_files(spark: SparkSession, path: str, topic: Topic) -> None:
    """Read merged trades from CSV files with a header row and publish them."""
    publish_trades(read_csv(spark, path, schemas.MERGED_TRADES), topic)


def read_published_trades(topic: Topic) -> DataFrame:
    """Read trades as a consumer would, returning their typed columns, JSON key count and raw ``payload``."""
    trades = select_trades(parse_messages(topic.read().select("payload")))
    return trades.selectExpr(
        *schemas.MERGED_TRADES.names,
        "size(json_object_keys(payload)) AS key_count",
        "payload",
    )
