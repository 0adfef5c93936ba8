"""Extend the saved lookups with new tickers and categories, preserving the codes of already encoded rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.functions.sql_text import with_expressions
from tradeloom.operators.encoding import indicator_columns
from tradeloom.operators.lookups import (
    extend_vocabulary,
    load_vocabulary,
    save_vocabulary,
)
from tradeloom.operators.messages import parse_messages, select_trades
from tradeloom.operators.vocabulary import Vocabulary, unseen_values
from tradeloom.plans.encoding import final_table_path
from tradeloom.sources import files
from tradeloom.sources.scratch import materialize
from tradeloom.sources.sizing import spread
from tradeloom.sources.stores import FolderStore
from tradeloom.streaming.consumers import EncodedTradesSink
from tradeloom.streaming.topics import Topic

# Columns whose new values come from the stream. Tickers only get a code if they appear in the stocks table.
_STREAM_CATEGORY_COLUMNS = ("day_name", *schemas.ONE_HOT_COLUMNS)


@dataclass(frozen=True)
class VersionedTable:
    """The final table of ``source`` and its lookups, stored as numbered versions in ``output``.

    A version is committed only after both are written, so they stay consistent if the job is interrupted. Streamed
    rows store only codes, so a new version re-encodes the topic. If there are no new values, the latest version is
    updated incrementally.
    """

    source: FolderStore
    output: FolderStore

    def current(self) -> FolderStore | None:
        """Return the store of the latest committed version, or None if there is none."""
        version = self._editions()
        return self.output.subfolder(f"edition_{version}") if version else None

    def extend(self, stocks: DataFrame, topic: Topic) -> EncodedTradesSink:
        """Add unseen tickers from ``stocks`` and unseen categories from ``topic`` to the lookups, then update the table."""
        spark = self.source.spark
        current_store = self.current()
        batch_df = self.source.read("encoded_trades")
        saved_vocab = (
            load_vocabulary(current_store)
            if current_store
            else load_vocabulary(self.source).stored_as(batch_df.columns)
        )
        streamed = select_trades(
            parse_messages(spread(topic.read()), columns=_STREAM_CATEGORY_COLUMNS)
        )
        unseen = unseen_values(streamed, saved_vocab, _STREAM_CATEGORY_COLUMNS).union(
            unseen_values(stocks, saved_vocab, ["stock_ticker"])
        )
        unseen = materialize(unseen.distinct(), "unseen-values")
        if current_store and unseen.isEmpty():
            return EncodedTradesSink(
                spark, final_table_path(current_store), saved_vocab
            ).catch_up(topic.stream())

        version = self._editions() + 1
        version_store = self.output.subfolder(f"edition_{version}")
        vocabulary = extend_vocabulary(saved_vocab, unseen, indicator_columns(batch_df))
        save_vocabulary(spark, version_store.as_csv(), vocabulary)
        sink = EncodedTradesSink(spark, final_table_path(version_store), vocabulary)
        sink.start_afresh(_add_missing_indicators(batch_df, vocabulary))
        sink.catch_up(topic.stream())
        files.write_text(spark, f"{self.output.root}/complete_editions/{version}")
        return sink

    def _editions(self) -> int:
        return max(
            map(
                int,
                files.list_names(
                    self.output.spark, f"{self.output.root}/complete_editions"
                ),
            ),
            default=0,
        )


def _add_missing_indicators(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    existing_columns = {name.lower() for name in encoded.columns}
    missing_columns = [
        name
        for name in vocabulary.indicator_columns
        if name.lower() not in existing_columns
    ]
    return with_expressions(encoded, dict.fromkeys(missing_columns, "false"))
