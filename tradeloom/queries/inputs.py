"""Shared helpers for loading query inputs from a data folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators.integration import integrate_trades
from tradeloom.operators.lookups import load_vocabulary
from tradeloom.operators.vocabulary import Vocabulary
from tradeloom.sources.deliveries import read_file_lines
from tradeloom.sources.months import DateRange
from tradeloom.sources.sizing import spread
from tradeloom.sources.stores import FolderStore
from tradeloom.sources.tables import load_raw_tables, load_table
from tradeloom.streaming.topics import FolderTopic


def load_merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five raw input tables without cleaning them or writing the result."""
    tables = load_raw_tables(spark, data_dir)
    return integrate_trades(replace(tables, trades=spread(tables.trades)))


def load_standard_encoded(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Load the encoded trades without ``row_seq`` or industry columns, using an explicit schema to skip inference."""
    columns = [name for name in schemas.ENCODED_TRADES.names if name != "row_seq"]
    return FolderStore(spark, data_dir).read(
        "encoded_trades", schemas.build_encoded_schema(*columns), date_range
    )


def load_full_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of the encoded trades, adding any missing standard indicators as null columns."""
    encoded_df = load_table(spark, data_dir, "encoded_trades")
    missing_cols = set(schemas.STANDARD_INDICATORS) - {
        name.lower() for name in encoded_df.columns
    }
    return encoded_df.selectExpr(
        "*", *(f"boolean(NULL) AS {name}" for name in sorted(missing_cols))
    )


def load_saved_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary saved with the encoded trades."""
    return load_vocabulary(FolderStore(spark, data_dir))


def open_message_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``trade_messages`` folder as a topic."""
    return FolderTopic(spark, FolderStore(spark, data_dir).path("trade_messages"))


def load_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``trade_file_lines`` table, falling back to the raw lines of the files in ``trade_files``."""
    store = FolderStore(spark, data_dir)
    if store.exists("trade_file_lines"):
        return spread(store.read("trade_file_lines"))
    return read_file_lines(spark, f"{data_dir}/trade_files")
