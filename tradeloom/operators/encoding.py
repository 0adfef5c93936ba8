"""Label and one-hot encoding and decoding of categorical columns.

All transformations are stateless, so they work on both batch and streaming DataFrames.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.labels import OneHotDecoding, decode_one_hot
from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import (
    literal,
    format_literals,
    quote,
    with_expressions,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.vocabulary import (
    MAX_INLINE_LABELS,
    Indicator,
    Label,
    Labels,
    Vocabulary,
    build_label_items,
)
from tradeloom.sources.sizing import SMALL_TABLE_BYTES

# Code the batch encoder assigns to null and out-of-vocabulary values.
UNKNOWN_CODE = -1


class _LabelField(NamedTuple):
    """A label's code or value field: its SQL type, a getter for ``Label``, and a SQL expression for label tables."""

    kind: str
    of_label: Callable[[Label], object]
    of_row: str


_CODE = _LabelField("INT", lambda label: label.code, "code")
_TEXT = _LabelField("STRING", lambda label: label.value, "original_value")
_FLAG = _LabelField(
    "BOOLEAN",
    lambda label: {"true": True, "false": False}.get(label.value.lower()),
    "try_element_at(map('true', true, 'false', false), lower(original_value))",
)


def _map_labels(
    df: DataFrame,
    column: str,
    items: Labels,
    key_field: _LabelField,
    wanted: _LabelField,
) -> tuple[DataFrame, str]:
    """Return a DataFrame and a SQL expression on it giving the first matching label's ``wanted`` field, or null."""
    if not isinstance(items, DataFrame) and len(items) <= MAX_INLINE_LABELS:
        mapping = {
            key_field.of_label(item): wanted.of_label(item) for item in reversed(items)
        }
        entries = format_literals(
            item for pair in mapping.items() if pair[0] is not None for item in pair
        )
        lookup_expr = (
            f"try_element_at(map({entries}), {quote(column)})" if entries else "NULL"
        )
        return df, f"CAST({lookup_expr} AS {wanted.kind})"
    lookup_expr = f"_found_{column}"
    grouped_labels = build_label_items(df.sparkSession, {column: items}).groupBy(
        F.expr(key_field.of_row).alias(column)
    )
    lookup_df = grouped_labels.agg(
        F.expr(f"min_by({wanted.of_row}, item_position)").alias(lookup_expr)
    )
    joined_df = lookup_join(df, lookup_df, [column], broadcast_bytes=SMALL_TABLE_BYTES)
    return joined_df.selectExpr(*map(quote, [*df.columns, lookup_expr])), lookup_expr


def label_encode(
    df: DataFrame, labels: Mapping[str, Labels], unknown: int | None = UNKNOWN_CODE
) -> DataFrame:
    """Replace each value with its first matching label code. Null and out-of-vocabulary values become ``unknown``."""
    code_exprs = {}
    for column, items in labels.items():
        is_flag = df.schema[column].dataType == schemas.BOOLEAN
        df, code_expr = _map_labels(
            df, column, items, _FLAG if is_flag else _TEXT, _CODE
        )
        code_exprs[column] = f"coalesce({code_expr}, {literal(unknown)})"
    return with_expressions(
        df, code_exprs, drop=[f"_found_{column}" for column in labels]
    )


def label_decode(df: DataFrame, labels: Mapping[str, Labels]) -> DataFrame:
    """Replace label codes with their values. Unknown codes pass through as strings, or become null in flag columns."""
    value_exprs = {}
    for column, items in labels.items():
        if column in schemas.FLAG_COLUMNS:
            df, value_exprs[column] = _map_labels(df, column, items, _CODE, _FLAG)
        else:
            df, value_expr = _map_labels(df, column, items, _CODE, _TEXT)
            value_exprs[column] = f"coalesce({value_expr}, string({quote(column)}))"
    return with_expressions(
        df, value_exprs, drop=[f"_found_{column}" for column in labels]
    )


def get_candidate_codes(items: Labels, values: Collection[str]) -> list[int]:
    """Return the codes that :func:`label_decode` could map to any of ``values``."""
    if isinstance(items, DataFrame):
        items = (
            items.filter(F.col("original_value").isin(*values))
            .select("original_value", "code")
            .collect()
        )
    passthrough_codes = [
        int(value) for value in values if re.fullmatch(r"-?[0-9]{1,10}", value)
    ]
    return sorted(
        {*(code for value, code in items if value in values), *passthrough_codes}
    )


def one_hot_encode(
    df: DataFrame,
    indicators: Mapping[str, Sequence[Indicator]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each categorical column with boolean indicator columns, appended at the end.

    Null and out-of-vocabulary values are false in every indicator and add no new column. ``columns`` pins the
    indicator columns to those of an existing table; a column that no value maps to is always false.
    """
    predicates_by_column: dict[str, list[str]] = {}
    for group, items in indicators.items():
        for item in items:
            predicates = predicates_by_column.setdefault(item.column, [])
            if item.name.startswith(f"{group}_"):
                predicates.append(
                    f"{quote(group)} <=> {literal(item.name.removeprefix(f'{group}_'))}"
                )
    indicator_exprs = {
        name: " OR ".join(predicates_by_column.get(name, ())) or "false"
        for name in (predicates_by_column if columns is None else columns)
    }
    return with_expressions(df, indicator_exprs, drop=indicators)


def one_hot_decode(
    df: DataFrame,
    indicators: Mapping[str, Sequence[Indicator]],
    default: str | None = None,
) -> DataFrame:
    """Replace each group's indicators with the value of the first true one. Null and missing indicators are false.

    If none is true, fall back to ``default``, or to the group's first value (like argmax) when no default is given.
    """
    decodings = resolve_decodings(df, indicators, default)
    columns_to_drop = [
        column for decoding in decodings.values() for column, _ in decoding.choices
    ]
    return with_expressions(
        df,
        {group: decode_one_hot(*decoding) for group, decoding in decodings.items()},
        drop=columns_to_drop,
    )


def resolve_decodings(
    df: DataFrame,
    indicators: Mapping[str, Sequence[Indicator]],
    default: str | None = None,
) -> dict[str, OneHotDecoding]:
    """Resolve each group's indicator columns in ``df`` and its fallback value, as used by :func:`one_hot_decode`."""
    column_lookup = {name.lower(): name for name in df.columns}
    decodings = {}
    for group, items in indicators.items():
        choices = [
            (
                column_lookup.get(item.column.lower()),
                item.name.removeprefix(f"{group}_"),
            )
            for item in items
        ]
        fallback = choices[0][1] if choices and default is None else default
        decodings[group] = OneHotDecoding(
            [choice for choice in choices if choice[0]], fallback
        )
    return decodings


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    unknown: int | None = UNKNOWN_CODE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Encode merged trades with :func:`label_encode` and :func:`one_hot_encode`."""
    indicators = vocabulary.stored_as(columns or ()).indicators
    return one_hot_encode(
        label_encode(df, vocabulary.labels, unknown), indicators, columns
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, default: str | None = None
) -> DataFrame:
    """Decode trades into the 16 merged trade columns, preceded by any row identifier columns."""
    indicators = vocabulary.stored_as(encoded_df.columns).indicators
    decoded_df = one_hot_decode(
        label_decode(nan_to_null(encoded_df), vocabulary.labels), indicators, default
    )
    trade_columns = {*schemas.MERGED_TRADES.names, *indicator_columns(decoded_df)}
    passthrough_columns = [
        quote(name) for name in decoded_df.columns if name not in trade_columns
    ]
    return decoded_df.selectExpr(*passthrough_columns, *schemas.MERGED_TRADES.names)


def indicator_columns(encoded_df: DataFrame) -> list[str]:
    """Return the indicator column names of an encoded DataFrame, in schema order."""
    prefixes = tuple(f"{group}_" for group in schemas.ONE_HOT_COLUMNS)
    return [
        c.name
        for c in encoded_df.schema
        if c.dataType == schemas.BOOLEAN and c.name.lower().startswith(prefixes)
    ]
