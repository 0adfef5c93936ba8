"""Streaming consumers that append, upsert, deduplicate or enrich incoming trades."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import literal, quote, with_expressions
from tradeloom.operators.encoding import encode, indicator_columns
from tradeloom.operators.integration import integrate_trades
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.messages import (
    find_first_end_markers,
    parse_messages,
    select_trades,
    until_end_marker,
)
from tradeloom.operators.ordering import sort_with_index
from tradeloom.operators.upserts import get_latest_per_key, upsert_with_action
from tradeloom.operators.vocabulary import Vocabulary
from tradeloom.sources.appends import AppendTable
from tradeloom.sources.loads import KeyedTable, LoadFolder
from tradeloom.sources.scratch import cached
from tradeloom.sources.tables import RawTables
from tradeloom.streaming.jobs import MicroBatchJob

_TRADE_COLUMNS = schemas.MERGED_TRADES.names
_DEDUP_KEY_COLUMNS = ("sent_at", "digest")

# Offset added to message IDs so that streamed rows get a higher row_seq than any batch row.
STREAM_ROW_SEQ_START = 1 << 62

# Number of micro-batches between compactions of an append-only table.
COMPACTION_THRESHOLD = 32


def _parse_batch(batch_df: DataFrame) -> DataFrame:
    """Parse messages, keeping only payloads that may be quarantined, since raw payloads would dominate the cache."""
    return with_expressions(
        parse_messages(batch_df),
        {"payload": "if(transaction_id IS NULL, payload, NULL)"},
    )


def _get_stored_indicators(existing_df: DataFrame | None) -> list[str] | None:
    return None if existing_df is None else indicator_columns(existing_df)


@dataclass(frozen=True)
class EncodedTradesSink(MicroBatchJob):
    """Sink that encodes streamed trades with the same vocabulary as the batch rows and appends each exactly once.

    Malformed messages are quarantined. With ``until_marker``, each shard ends at its first end marker; otherwise
    markers are skipped. ``unknown`` is the code for out-of-vocabulary labels. Indicator columns come from
    ``indicators``, falling back to the existing table and then the vocabulary. Every ``compact_after``
    micro-batches, the streamed rows are compacted into a few files per month.
    """

    vocabulary: Vocabulary
    until_marker: bool = False
    unknown: int | None = None
    indicators: Sequence[str] | None = None
    compact_after: int = COMPACTION_THRESHOLD

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.path)

    @property
    def rows(self) -> LoadFolder:
        return self.table.loads

    @property
    def quarantine(self) -> LoadFolder:
        return self.rows.inner("quarantine")

    @property
    def _markers(self) -> LoadFolder:
        return self.rows.inner("markers")

    def start_afresh(self, encoded_df: DataFrame) -> None:
        """Overwrite the table with the given batch rows and reset the streaming checkpoint.

        If ``row_seq`` is missing, it is assigned in transaction ID order, which matches booking order.
        """
        encoded_df = nan_to_null(encoded_df)
        if "row_seq" not in encoded_df.columns:
            encoded_df = sort_with_index(encoded_df, ["transaction_id"], "row_seq")
        value_columns = [
            quote(name) for name in encoded_df.columns if name != "row_seq"
        ]
        origin_exprs = [
            "'batch' AS origin",
            "row_seq AS origin_seq",
            "int(NULL) AS shard_no",
        ]
        self.rows.start_afresh(
            self._as_stored(encoded_df.selectExpr(*origin_exprs, *value_columns))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.until_marker:
            markers_df = find_first_end_markers(batch_df)
            previous_df = self._markers.read_latest(before=batch_id)
            if previous_df is not None:
                markers_df = (
                    markers_df.union(previous_df)
                    .groupBy("shard_no")
                    .min("marker_id")
                    .toDF(*previous_df.columns)
                )
            batch_df = until_end_marker(
                batch_df, self._markers.write(batch_id, markers_df)
            )
        with cached(_parse_batch(batch_df)) as parsed_df:
            trades_df = select_trades(parsed_df).selectExpr(
                "'stream' AS origin",
                "message_id AS origin_seq",
                "shard_no",
                *_TRADE_COLUMNS,
            )
            indicators = self.indicators or _get_stored_indicators(
                self.rows.read_latest(before=batch_id)
            )
            self._append(
                batch_id,
                self._as_stored(
                    encode(trades_df, self.vocabulary, self.unknown, indicators)
                ),
            )
            self.quarantine.store(
                batch_id,
                parsed_df.filter("kind = 'malformed'").selectExpr(
                    *schemas.TRADE_MESSAGES.names
                ),
            )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _append(self, batch_id: int, df: DataFrame) -> None:
        self.table.append(batch_id, df)
        # Leave the previous batch uncompacted: a retry of this batch reads it to determine the indicator columns.
        self.table.compact(before=batch_id - 1, least_loads=self.compact_after)

    def read(self) -> DataFrame:
        """Read all rows, with leading ``origin`` (``batch`` or ``stream``) and ``origin_seq`` (position or message ID)."""
        df = self.table.read()
        if self.until_marker and self._markers.latest():
            # Files can arrive out of order, so messages past an end marker may have been written before it was seen.
            streamed_df = df.filter("origin = 'stream'").selectExpr(
                "*", "origin_seq AS message_id"
            )
            before_marker_df = until_end_marker(
                streamed_df, self._markers.read_latest()
            ).drop("message_id")
            df = df.filter("origin = 'batch'").union(before_marker_df)
        return df.drop("shard_no")

    def read_in_sequence(self) -> DataFrame:
        """Read all rows with a ``row_seq`` that increases in arrival order: batch rows first, then streamed rows."""
        return _with_row_seq(self.read())


def _with_row_seq(df: DataFrame) -> DataFrame:
    row_seq_expr = (
        f"origin_seq + if(origin = 'stream', {STREAM_ROW_SEQ_START}, 0) AS row_seq"
    )
    return df.selectExpr(row_seq_expr, "*").drop("origin", "origin_seq", "shard_no")


@dataclass(frozen=True)
class PublishedFinalTable(EncodedTradesSink):
    """Sink that writes directly to the published ``encoded_trades`` table, avoiding a copy.

    The output is plain Parquet with a ``row_seq`` column, partitioned by load and month. It is intended for bounded
    runs with few micro-batches and is not compacted.
    """

    @property
    def rows(self) -> LoadFolder:
        return LoadFolder(self.spark, self.path, by_month=True)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return _with_row_seq(df)

    def _append(self, batch_id: int, df: DataFrame) -> None:
        self.rows.store(batch_id, df)

    def read(self) -> DataFrame:
        return self.rows.read()

    def read_in_sequence(self) -> DataFrame:
        return self.read()


@dataclass(frozen=True)
class UpsertTradesSink(MicroBatchJob):
    """Sink that upserts trades into the encoded table by transaction ID, so corrections and retries add no rows.

    The message with the highest ID replaces the entire row, regardless of batch order. Each row has either its
    initial ``row_seq`` or the ``message_id`` that last wrote it.
    """

    vocabulary: Vocabulary

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, ["transaction_id"], version="message_id"
        )

    @property
    def quarantine(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/quarantine")

    def start_with(self, encoded_df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        self.table.start_with(
            nan_to_null(encoded_df).selectExpr("bigint(NULL) AS message_id", "*")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_parse_batch(batch_df)) as parsed_df:
            trades_df = parsed_df.filter("transaction_id IS NOT NULL").selectExpr(
                "message_id", *_TRADE_COLUMNS
            )
            latest_df = get_latest_per_key(
                trades_df, ["transaction_id"], ["message_id"]
            )
            latest_df = latest_df.selectExpr(
                "message_id", "bigint(NULL) AS row_seq", *_TRADE_COLUMNS
            )
            indicators = _get_stored_indicators(
                self.table.snapshots.read_latest(before=batch_id)
            )
            self.table.merge(
                batch_id,
                encode(latest_df, self.vocabulary, unknown=None, columns=indicators),
            )
            rejected_df = parsed_df.filter(
                "kind != 'marker' AND transaction_id IS NULL"
            )
            reason_expr = "if(kind = 'trade', 'no transaction id', kind) AS reason"
            self.quarantine.store(
                batch_id,
                rejected_df.selectExpr(*schemas.TRADE_MESSAGES.names, reason_expr),
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_with_actions(self) -> DataFrame:
        """Read the current rows, with leading ``merge_action`` (the stream's effect on the row) and ``origin_seq``.

        Actions are computed against the initial snapshot, so this requires the table's full history.
        """
        table = self.table
        merged_df = upsert_with_action(
            table.read(before=0), table.winners(table.changes.loads()), table.keys
        )
        origin_seq_expr = "coalesce(message_id, row_seq) AS origin_seq"
        return merged_df.selectExpr(
            "merge_action",
            origin_seq_expr,
            "* EXCEPT (merge_action, message_id, row_seq)",
        )


@dataclass(frozen=True)
class TradeDeduplicationJob(MicroBatchJob):
    """Job that drops duplicate trades caused by producer retries, identified by ``sent_at`` and payload.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict state. Each batch is anti-joined
    against the output table instead, which is compacted by send date every ``compact_after`` micro-batches.
    Duplicates share a ``sent_at``, so a batch reads only the digests for its own dates and the most recent loads,
    however long the stream has run.
    """

    compact_after: int = COMPACTION_THRESHOLD

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.path, period="date(sent_at)")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            batch_df.select("sent_at", "payload")
            .distinct()
            .selectExpr("*", "unhex(sha2(payload, 256)) AS digest")
        )
        if batch_id == 0:
            self._store(incoming_df, batch_id)
            return
        self.table.compact(before=batch_id, least_loads=self.compact_after)
        with cached(incoming_df):
            self._store(
                lookup_join(
                    incoming_df,
                    self.seen_before(incoming_df, batch_id),
                    _DEDUP_KEY_COLUMNS,
                    "left_anti",
                ),
                batch_id,
            )

    def seen_before(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplication keys from earlier batches that could match the incoming messages."""
        grouped_by_day = incoming_df.dropna(subset="sent_at").groupBy(
            F.expr(self.table.period)
        )
        daily_bounds = grouped_by_day.agg(F.min("sent_at"), F.max("sent_at")).collect()
        timestamps = [ts for _, *bounds in daily_bounds for ts in bounds]
        min_sent_at = literal(min(timestamps, default=None))
        max_sent_at = literal(max(timestamps, default=None))
        existing_df = self.table.read(
            before=batch_id, periods=[day for day, _, _ in daily_bounds]
        )
        return existing_df.filter(
            f"sent_at >= {min_sent_at} AND sent_at <= {max_sent_at}"
        ).select(*_DEDUP_KEY_COLUMNS)

    def _store(self, messages_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, select_trades(parse_messages(messages_df)).drop("payload")
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("sent_at", *_TRADE_COLUMNS)


@dataclass(frozen=True)
class TradeEnrichmentJob(MicroBatchJob):
    """Job that joins incoming raw trades to the dimensions and prices in ``tables``. Late trades are never dropped.

    Each micro-batch reuses the batch join, including its size checks and skew handling for hot customer keys.
    """

    tables: RawTables

    @property
    def rows(self) -> LoadFolder:
        return LoadFolder(self.spark, self.path)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.store(
            batch_id, integrate_trades(replace(self.tables, trades=batch_df))
        )

    def read(self) -> DataFrame:
        return self.rows.read()
