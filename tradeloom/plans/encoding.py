"""The second stage of the daily job: hold out rows for the stream, and encode the rest."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.operators import integration
from tradeloom.operators.encoding import encode
from tradeloom.operators.lookups import (
    expand_label_lookup,
    build_label_lookup,
    aggregate_indicators,
    save_vocabulary,
)
from tradeloom.operators.sampling import SEED, STREAM_FRACTION, split_exact
from tradeloom.operators.vocabulary import (
    FLAG_VALUES,
    Vocabulary,
    build_label_items,
    build_ordinal_labels,
    build_first_seen_vocab,
    build_sorted_vocab,
)
from tradeloom.session import run_concurrently
from tradeloom.sources import files
from tradeloom.sources.scratch import materialize, scratch_scope
from tradeloom.sources.stores import FolderStore, publish
from tradeloom.streaming.consumers import EncodedTradesSink

log = logging.getLogger(__name__)


def split_batch_stream(
    merged: DataFrame,
    output: FolderStore,
    fraction: float = STREAM_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Write the ``stream_rows`` and ``batch_rows`` splits, plus the batch split's day name and ticker vocabularies."""
    spark, csv_store = output.spark, output.as_csv()

    def write_split(name: str, df: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        return (
            publish(output, name, df.observe(observation, F.count("*").alias("rows"))),
            observation.get["rows"],
        )

    with scratch_scope(spark):
        held_out, remaining = split_exact(merged, fraction, seed)
        (stream, n_stream), (batch, n_batch) = run_concurrently(
            spark,
            [
                lambda: write_split("stream_rows", held_out),
                lambda: write_split("batch_rows", remaining),
            ],
        )
        run_concurrently(
            spark,
            [
                lambda: csv_store.replace(
                    "batch_day_names",
                    build_first_seen_vocab(batch, "day_name", "transaction_id"),
                ),
                lambda: csv_store.replace(
                    "batch_tickers", build_sorted_vocab(batch, "stock_ticker")
                ),
            ],
        )
    log.info(
        "of %d merged rows, %d go to the stream and %d to the batch",
        n_stream + n_batch,
        n_stream,
        n_batch,
    )
    return stream, batch


def final_table_path(output: FolderStore) -> str:
    """Return the path of the table in ``output`` that the stream appends to."""
    return f"{output.root}/final_table"


def encode_batch(
    df: DataFrame, vocabulary: Vocabulary, output: FolderStore
) -> DataFrame:
    """Save the vocabulary and reinitialize the final table with the encoded rows.

    The encoded batch is the final table's initial load, so its rows are written only once.
    """
    spark = output.spark
    sink = EncodedTradesSink(spark, final_table_path(output), vocabulary)
    run_concurrently(
        spark,
        [
            lambda: sink.start_afresh(encode(df, vocabulary)),
            lambda: save_vocabulary(spark, output.as_csv(), vocabulary),
        ],
    )
    return sink.read().drop("origin", "origin_seq")


def fit_observed_labels(
    trades: DataFrame, dates: DataFrame, output: FolderStore
) -> DataFrame:
    """Fit and save a label lookup from the trades: sorted tickers, days in order of first appearance, and both flags.

    Returns one row per label. Raises ``ValueError`` if refitting would relabel rows already encoded in ``output``.
    """
    spark = output.spark
    first_trades = (
        trades.groupBy("trade_date")
        .min("transaction_id")
        .toDF("trade_date", "transaction_id")
    )
    days = first_trades.join(integration.select_date_attributes(dates), "trade_date")
    tickers, day_names = run_concurrently(
        spark,
        [
            lambda: build_sorted_vocab(trades, "stock_ticker"),
            lambda: build_first_seen_vocab(days, "day_name", "transaction_id"),
        ],
    )
    vocabs = {"stock_ticker": tickers, "day_name": day_names}
    labels = {
        column: codes.selectExpr("code AS item_position", "*")
        for column, codes in vocabs.items()
    }
    labels |= build_ordinal_labels(dict.fromkeys(schemas.FLAG_COLUMNS, FLAG_VALUES))
    items = build_label_items(spark, labels).drop("item_position")
    _check_no_relabelling(output, "saved_label_lookup", items, expand_label_lookup)
    output.as_csv().replace("saved_label_lookup", build_label_lookup(spark, labels))
    return items.withColumnRenamed("source_column", "label_column")


def fit_observed_indicators(categories: DataFrame, output: FolderStore) -> DataFrame:
    """Save the one-hot lookup for the observed categories and return it with each group's indicator count.

    Raises ``ValueError`` if the refitted lookup would not match the indicator columns already encoded in ``output``.
    """
    names = categories.selectExpr(
        "source_column", "concat(source_column, '_', original_value) AS listed_name"
    )
    lookup = materialize(aggregate_indicators(names), "indicator-lookup")
    _check_no_relabelling(
        output, "saved_one_hot_lookup", lookup.drop("indicator_count"), lambda df: df
    )
    output.as_csv().replace("saved_one_hot_lookup", lookup.drop("indicator_count"))
    return lookup


def _check_no_relabelling(
    output: FolderStore,
    name: str,
    new_entries: DataFrame,
    parse_entries: Callable[[DataFrame], DataFrame],
) -> None:
    if (saved_path := output.locate(name)) is None:
        return
    if not saved_path.endswith(".csv"):
        raise ValueError(
            f"{saved_path} would hide a refitted lookup; choose another output folder"
        )
    in_use = output.exists("encoded_trades") or files.exists(
        output.spark, final_table_path(output)
    )
    if (
        in_use
        and not parse_entries(output.read(name))
        .select(*new_entries.columns)
        .subtract(new_entries)
        .isEmpty()
    ):
        raise ValueError(
            f"refitting {name} would relabel the rows encoded in {output.root}; extend it instead"
        )
