"""Trace transactions through the stored stages of a completed daily run, without rerunning or modifying it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.labels import decode_one_hot, standard_decoding
from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import (
    case_when,
    literal,
    format_literals,
    with_expressions,
)
from tradeloom.operators.encoding import UNKNOWN_CODE, label_decode
from tradeloom.operators.joins import sparse_lookup_join
from tradeloom.operators.messages import parse_messages, select_trades
from tradeloom.operators.vocabulary import Vocabulary
from tradeloom.plans.daily import DailyRun
from tradeloom.sources.scratch import materialize

_CODE_COLUMNS = {"stock_ticker": "ticker_code", "day_name": "day_code"}
_TRACE_SCHEMA = schemas.table(
    **schemas.select_column_types(
        schemas.MERGED_TRADES,
        "transaction_id",
        "trade_date",
        "customer_id",
        "stock_ticker",
    ),
    ticker_code=schemas.INT,
    **schemas.select_column_types(
        schemas.MERGED_TRADES,
        "transaction_type",
        "quantity",
        "average_trade_size",
        "customer_account_type",
        "day_name",
    ),
    day_code=schemas.INT,
    **schemas.select_column_types(
        schemas.MERGED_TRADES,
        "is_weekend",
        "is_holiday",
        "stock_liquidity_tier",
        "stock_sector",
    ),
    **schemas.select_column_types(
        schemas.MERGED_TRADES, "stock_price", "total_trade_amount"
    ),
)


def trace_transactions(run: DailyRun, ids: Sequence[int] = ()) -> DataFrame:
    """Return the ``raw``, ``merged`` and ``final`` rows for ``ids``, or for all transactions if ``ids`` is empty.

    Columns missing from a stage are null. ``stage_rows`` is the id's row count in that stage, and ``streamed_rows``
    is its message count. The id filter is pushed down to the scans.
    """
    if run.finished_run_id() is None:
        raise FileNotFoundError(f"{run.output.root} holds no finished daily run")
    id_filter = f"transaction_id IN ({format_literals(ids)})" if ids else "true"
    stages = {
        "raw": run.source.read("trades"),
        "merged": run.output.read("merged_trades"),
        "final": _decode_trades(run.output.read("encoded_trades"), run.vocabulary()),
    }
    trace_df = reduce(
        DataFrame.union,
        (_to_trace_rows(name, df.filter(id_filter)) for name, df in stages.items()),
    )
    streamed = select_trades(
        parse_messages(run.messages(), columns=["transaction_id"])
    ).filter(id_filter)
    occurrences = trace_df.select("stage", "transaction_id").union(
        streamed.selectExpr("'streamed'", "transaction_id")
    )
    count_exprs = (
        F.expr(f"count_if(stage = {literal(name)}) AS {name}_rows")
        for name in (*stages, "streamed")
    )
    # Only duplicated or streamed ids need a lookup. The rest default to one stage row and no streamed rows.
    duplicated_or_streamed = " OR ".join(
        [*(f"{name}_rows > 1" for name in stages), "streamed_rows > 0"]
    )
    counts = materialize(
        occurrences.groupBy("transaction_id")
        .agg(*count_exprs)
        .filter(duplicated_or_streamed),
        "rows-per-transaction",
    )
    stage_count_expr = case_when(
        ((f"stage = {literal(name)}", f"{name}_rows") for name in stages), "NULL"
    )
    return sparse_lookup_join(
        trace_df, counts, ["transaction_id"], null_safe=True
    ).selectExpr(
        *trace_df.columns,
        f"coalesce({stage_count_expr}, 1) AS stage_rows",
        "coalesce(streamed_rows, 0) AS streamed_rows",
    )


def _decode_trades(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    decoded = label_decode(
        with_expressions(encoded, {code: name for name, code in _CODE_COLUMNS.items()}),
        vocabulary.labels,
    )
    labels = {
        name: f"if({code} = {UNKNOWN_CODE}, NULL, {name})"
        for name, code in _CODE_COLUMNS.items()
    }
    categories = {
        group: decode_one_hot(standard_decoding(group).choices, None)
        for group in schemas.STANDARD_CATEGORIES
    }
    return with_expressions(decoded, labels | categories)


def _to_trace_rows(stage: str, df: DataFrame) -> DataFrame:
    cast_exprs = (
        f"CAST({c.name if c.name in df.columns else 'NULL'} AS {c.dataType.simpleString()})"
        for c in _TRACE_SCHEMA
    )
    return nan_to_null(
        df.selectExpr(literal(stage), *cast_exprs).toDF("stage", *_TRACE_SCHEMA.names)
    )
