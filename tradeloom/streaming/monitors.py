"""Streaming metrics over trade messages. End markers and malformed messages are skipped; late data is never dropped."""

from abc import abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import DataStreamWriter

from tradeloom import schemas
from tradeloom.functions.labels import liquidity_bucket
from tradeloom.operators.filters import Selection
from tradeloom.operators.messages import parse_messages, select_trades
from tradeloom.operators.ordering import top_k
from tradeloom.operators.outliers import compute_group_fences, filter_outside_fences
from tradeloom.operators.vocabulary import Vocabulary, unseen_values
from tradeloom.session import with_isolated_session
from tradeloom.sources.loads import INITIAL_LOAD_ID, KeyedTable, LoadFolder
from tradeloom.sources.scratch import cached
from tradeloom.sources.sizing import SMALL_TABLE_BYTES
from tradeloom.streaming.jobs import MicroBatchJob, StreamJob

# RocksDB keeps state on executor disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningAggregate(StreamJob):
    """Base class for stateful aggregations. Each micro-batch reads and upserts only the groups it changes.

    ``state_stores`` sets the number of state partitions (default: one per core). It cannot change after the first run.
    """

    keys: ClassVar[tuple[str, ...]]
    parsed_columns: ClassVar[tuple[str, ...]]
    state_stores: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def aggregate(self, trades: DataFrame) -> DataFrame:
        """Aggregate trades to one row per distinct combination of ``keys``."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, self.keys)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        partitions = self.state_stores or self.spark.sparkContext.defaultParallelism
        source = with_isolated_session(
            source,
            _STATE_STORE_CONF | {"spark.sql.shuffle.partitions": str(partitions)},
        )
        agg_df = self.aggregate(
            select_trades(parse_messages(source, columns=self.parsed_columns))
        )
        return agg_df.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: self.table.merge(batch_id, df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class LiquidityTiers(RunningAggregate):
    """Count trades per ticker and quantity tier."""

    keys = ("stock_ticker", "tier")
    parsed_columns = ("stock_ticker", "quantity")

    def aggregate(self, trades: DataFrame) -> DataFrame:
        tiers = trades.selectExpr(
            "stock_ticker", f"{liquidity_bucket('quantity')} AS tier"
        )
        return tiers.groupBy(*self.keys).agg(F.expr("count(*) AS trade_count"))


@dataclass(frozen=True)
class HourlyVolume(RunningAggregate):
    """Aggregate trade count, quantity and amount per ticker in one-hour tumbling windows on ``sent_at``.

    There is no watermark, so late messages always count toward their event-time window. The trade-off is one state
    row per ticker and hour, so state grows over time but not with message volume.
    """

    keys = ("window_start", "stock_ticker")
    parsed_columns = ("stock_ticker", "quantity", "total_trade_amount")

    def aggregate(self, trades: DataFrame) -> DataFrame:
        grouped = trades.filter("stock_ticker IS NOT NULL").groupBy(
            F.window("sent_at", "1 hour"), "stock_ticker"
        )
        totals = grouped.agg(
            F.expr("count(*) AS trade_count"),
            F.expr("coalesce(sum(quantity), 0D) AS total_quantity"),
            F.expr("coalesce(sum(total_trade_amount), 0D) AS total_amount"),
        )
        return totals.selectExpr("window.start AS window_start", *totals.columns[1:])


@dataclass(frozen=True)
class UnseenCategories(RunningAggregate):
    """Track counts and first/last message IDs of out-of-vocabulary values to show when the vocabulary needs a refit."""

    vocabulary: Vocabulary
    keys = ("column_name", "unseen_value")
    parsed_columns = ("stock_ticker", "day_name", *schemas.ONE_HOT_COLUMNS)

    def aggregate(self, trades: DataFrame) -> DataFrame:
        agg_exprs = [
            "count(*) AS message_count",
            "min(message_id) AS first_message_id",
            "max(message_id) AS last_message_id",
        ]
        return unseen_values(trades, self.vocabulary, self.parsed_columns, agg_exprs)


@dataclass(frozen=True)
class LiveMonitor(MicroBatchJob):
    """Keep the latest ``size`` trades matching ``selection`` by arrival order, with a running count of all matches."""

    selection: Selection = Selection()
    size: int = 100

    @property
    def screens(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/screens")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["message_id", *schemas.MERGED_TRADES.names]
        with cached(
            self.selection.apply(select_trades(parse_messages(batch))).selectExpr(
                *columns
            )
        ) as filtered:
            candidates, count = filtered, filtered.count()
            previous_snapshot = self.screens.read_latest(before=batch_id)
            if previous_snapshot is not None:
                candidates = filtered.union(previous_snapshot.selectExpr(*columns))
                count += previous_snapshot.selectExpr(
                    "coalesce(max(filtered_count), 0)"
                ).first()[0]
            latest = top_k(candidates, self.size, F.desc("message_id"))
            self.screens.write(
                batch_id,
                latest.selectExpr(
                    "sort_position",
                    "message_id",
                    f"{count}L AS filtered_count",
                    *columns[1:],
                ),
            )

    def read(self) -> DataFrame:
        return self.screens.read(self.screens.loads()[-1:])


@dataclass(frozen=True)
class ActiveCustomers(RunningAggregate):
    """Track customers whose streamed transaction count exceeds ``more_than``, and the message that first exceeded it.

    Per-customer state holds a count and the earliest ``more_than + 1`` messages, so it is bounded and batches may
    arrive out of order. Both are partially aggregated before the shuffle, which limits the cost of skewed keys.
    """

    more_than: int = 10
    keys = ("customer_id",)
    parsed_columns = ("customer_id", "transaction_id")

    def aggregate(self, trades: DataFrame) -> DataFrame:
        # Collect the k smallest values with Spark's internal bounded-heap aggregate, which is not exposed in SQL.
        earliest = InternalFunction.collect_top_k(
            F.struct("message_id", "sent_at"), self.more_than + 1, reverse=True
        )
        grouped = trades.dropna(subset=self.parsed_columns).groupBy(*self.keys)
        counts = grouped.agg(
            F.expr("count(*) AS transaction_count"),
            F.array_max(earliest).alias("crossing"),
        )
        return counts.filter(f"transaction_count > {self.more_than}").selectExpr(
            "customer_id",
            "transaction_count",
            "crossing.message_id AS crossing_message_id",
            "crossing.sent_at AS crossing_sent_at",
        )


@dataclass(frozen=True)
class OutlierAlerts(MicroBatchJob):
    """Flag trades whose quantity is outside their ticker's outlier fences. Streamed data never updates the fences.

    A fence table larger than ``broadcast_bytes`` uses a shuffle join, with each batch's hot tickers split across tasks.
    """

    broadcast_bytes: int = SMALL_TABLE_BYTES

    @property
    def alerts(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/alerts")

    @property
    def fences(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/fences")

    def fit(self, trades: DataFrame) -> None:
        """Compute and save per-ticker outlier fences from the ledger's trades, unless they already exist."""
        if not self.fences.has(INITIAL_LOAD_ID):
            self.fences.write(
                INITIAL_LOAD_ID,
                compute_group_fences(trades, "stock_ticker", "quantity"),
            )

    def find(self, messages: DataFrame) -> DataFrame:
        """Return the outlier alerts for a batch of messages."""
        columns = ["transaction_id", "customer_id", "stock_ticker", "quantity"]
        trades = parse_messages(messages, columns=columns)
        alerts = filter_outside_fences(
            trades, self.fences.read(), "stock_ticker", "quantity", self.broadcast_bytes
        )
        return alerts.selectExpr("message_id", *columns, "lower_fence", "upper_fence")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.store(batch_id, self.find(batch))

    def read(self) -> DataFrame:
        return self.alerts.read()
