"""Message topics backed by a Parquet directory or by Kafka.

Both expose ``message_id``, ``shard_no``, ``sent_at`` and ``payload``. IDs are unique and increase within each shard.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.functions.sql_text import literal, format_literals
from tradeloom.operators.messages import END_MARKER
from tradeloom.sources import csv_files, files
from tradeloom.sources.sizing import spread

# Approximate per-core micro-batch limits, so a failure while processing a backlog loses little work.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 500_000

# Kafka offsets are unique only within a partition, so message IDs encode both the offset and the partition.
_MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    """An ordered log of unkeyed messages, divided into shards."""

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Read messages as a streaming DataFrame, starting from the earliest."""

    def send(self, payloads: DataFrame) -> None:
        """Append a message for each ``payload``."""

    def send_end_marker(self) -> None:
        """Send an end-of-run marker to every shard."""


def get_last_message_ids(topic: Topic) -> list[tuple[int, int]]:
    """Return the shard number and last message ID of each non-empty shard."""
    if isinstance(topic, FolderTopic) and not files.exists(topic.spark, topic.path):
        return []
    return [
        tuple(row)
        for row in topic.read().groupBy("shard_no").max("message_id").collect()
    ]


def build_after_ids_predicate(last_ids: Sequence[Sequence[int]]) -> str:
    """Build a SQL predicate matching messages after the per-shard IDs from :func:`get_last_message_ids`."""
    last_id_expr = f"try_element_at(map({format_literals(value for pair in last_ids for value in pair)}), shard_no)"
    return f"coalesce(message_id > {last_id_expr}, true)" if last_ids else "true"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files arriving at ``path``: CSV with a header row if the path ends in ``.csv``, otherwise Parquet."""
    # By default Spark would ignore a file that arrives with a timestamp over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    is_file = files.is_file(spark, path)
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file else path
    if path.endswith(".csv"):
        return csv_files.stream_csv(spark, reader, source_path, schema)
    stream_df = reader.schema(schema).parquet(source_path)
    return (
        spread(stream_df, spark.read.schema(schema).parquet(path))
        if is_file
        else stream_df
    )


@dataclass(frozen=True)
class FolderTopic:
    """A brokerless topic backed by Parquet files on shared storage. Supports only one producer at a time."""

    spark: SparkSession
    path: str
    shards: int = 8
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.TRADE_MESSAGES).parquet(self.path)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path, schemas.TRADE_MESSAGES, self.files_per_batch
        )

    def send(self, payloads: DataFrame, afresh: bool = False) -> None:
        """Append a message for each ``payload``, or overwrite the whole topic if ``afresh`` is set."""
        first_id = 0 if afresh else self._next_id()
        with_ids = payloads.selectExpr(
            f"{first_id}L + monotonically_increasing_id() AS message_id", "payload"
        )
        messages = with_ids.selectExpr(
            "message_id",
            f"int(message_id % {self.shards}) AS shard_no",
            "convert_timezone('UTC', localtimestamp()) AS sent_at",
            "payload",
        )
        observation = Observation()
        observed_df = messages.observe(
            observation, F.expr(f"coalesce(max(message_id) + 1, {first_id}) AS next_id")
        )
        observed_df.write.parquet(self.path, mode="overwrite" if afresh else "append")
        files.write_text(
            self.spark,
            self._note,
            json.dumps(observation.get | {"files": self._file_count()}),
        )

    def send_end_marker(self) -> None:
        # Consecutive IDs map to different shards, so each shard gets one marker.
        self.send(
            self.spark.range(self.shards, numPartitions=1).selectExpr(
                f"{literal(END_MARKER)} AS payload"
            )
        )

    @property
    def _note(self) -> str:
        return f"{self.path}/_next_id.json"

    def _file_count(self) -> int:
        return sum(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, self.path)
        )

    def _next_id(self) -> int:
        """Return the next message ID from the metadata file, scanning the data only if the file count has changed."""
        metadata = json.loads(files.read_text(self.spark, self._note) or "{}")
        file_count = self._file_count()
        if file_count == metadata.get("files", 0):
            return metadata.get("next_id", 0)
        return self.read().selectExpr("coalesce(max(message_id) + 1, 0)").first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with ``shards`` partitions. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Like Kafka offsets, message IDs are ordered only within a partition. For last-write-wins operations such as
    upserts, the producer must key messages by transaction ID so all versions of a trade go to the same partition.
    """

    spark: SparkSession
    servers: str
    name: str
    shards: int
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        batch_size = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        )

    def send(self, payloads: DataFrame) -> None:
        self._save(payloads.selectExpr("payload AS value"))

    def send_end_marker(self) -> None:
        self._save(
            self.spark.range(self.shards).selectExpr(
                "int(id) AS partition", f"{literal(END_MARKER)} AS value"
            )
        )

    def _load(self, reader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return from_kafka_records(
            reader.format("kafka").options(**(options | dict(self.options))).load()
        )

    def _save(self, records: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records.write.format("kafka").options(**(options | dict(self.options))).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.selectExpr(
        f"`offset` * {_MAX_KAFKA_PARTITIONS} + `partition` AS message_id",
        "`partition` AS shard_no",
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01') AS sent_at",
        "string(value) AS payload",
    )
