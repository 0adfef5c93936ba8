"""Ingest delivered trade files into the ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.functions.missing import nan_to_null
from tradeloom.operators.trade_lines import (
    select_valid_lines,
    rejected_lines,
    validate_lines,
)
from tradeloom.operators.upserts import get_latest_per_key, upsert_with_action
from tradeloom.sources.loads import KeyedTable, LoadFolder
from tradeloom.sources.scratch import cached
from tradeloom.sources.stores import TableStore, publish


def ingest_lines(lines: DataFrame, output: TableStore) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``accepted_trades`` with the lines that match the trade schema, and ``rejected_lines`` with the rest."""
    with cached(validate_lines(lines)) as validated:
        accepted = publish(output, "accepted_trades", select_valid_lines(validated))
        return accepted, publish(output, "rejected_lines", rejected_lines(validated))


def deduplicate_trades(validated: DataFrame) -> DataFrame:
    """Return the last valid line for each transaction id, projected to the trade schema."""
    return get_latest_per_key(
        select_valid_lines(validated), ["transaction_id"], ["line_id"]
    ).selectExpr(*schemas.TRADES.names)


@dataclass(frozen=True)
class Ledger:
    """A table of trades into which deliveries are upserted by transaction id.

    A merge writes only the incoming rows, so its cost doesn't depend on the size of the ledger.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, ["transaction_id"])

    @property
    def quarantine(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/quarantine")

    def start_with(self, trades: DataFrame) -> None:
        """Write the initial trades, unless the ledger is already initialized."""
        self.table.start_with(nan_to_null(trades))

    def merge(self, lines: DataFrame) -> int:
        """Upsert a delivery and return its load id. The last valid line per transaction id replaces the whole row.

        A merge takes effect only on completion, so an interrupted merge can safely be retried.
        """
        load_id = self.table.next_load()
        with cached(validate_lines(lines)) as validated:
            self.quarantine.store(load_id, rejected_lines(validated))
            self.table.merge(load_id, deduplicate_trades(validated))
        return load_id

    def read(self) -> DataFrame:
        """Return the current snapshot of the trades."""
        return self.table.read()

    def read_after(self, load_id: int) -> DataFrame:
        """Return the snapshot as of the given load, with that load's effect on each row in ``merge_action``."""
        return upsert_with_action(
            self.table.read(before=load_id),
            self.table.winners([load_id]),
            self.table.keys,
        )
