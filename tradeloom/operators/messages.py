"""Serialize and parse trades as JSON messages. Both are plain projections, so they work in batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tradeloom import schemas
from tradeloom.functions.parsing import parse_as
from tradeloom.functions.sql_text import (
    case_when,
    with_pushdown_barrier,
    literal,
    format_literals,
    quote,
    with_expressions,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.sizing import SMALL_TABLE_BYTES

# End-of-stream marker for a run on a shard: the JSON string "EOS".
END_MARKER = '"EOS"'

# The marker may be Unicode-escaped. The cheap contains() checks are pushed down and skip the regex for most payloads.
_END_MARKER_PATTERN = (
    r'^[ \t\r\n]*"(?:E|\\u0045)(?:O|\\u004[fF])(?:S|\\u0053)"[ \t\r\n]*\z'
)
IS_END_MARKER = rf"(contains(payload, 'EOS') OR contains(payload, r'\u00')) AND payload RLIKE {literal(_END_MARKER_PATTERN)}"

# Spark's parser accepts INF and Infinity as well as NaN. Valid JSON never has an uppercase I outside a string.
_UNQUOTED_I_PATTERN = r'(?s)^(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
_HAS_INFINITY = f"(contains(payload, 'INF') OR contains(payload, 'Inf')) AND payload RLIKE {literal(_UNQUOTED_I_PATTERN)}"

_JSON_OPENERS = ('"', "[", "{")


def _quote_json_key(column: str) -> str:
    return quote(schemas.EXTERNAL_NAMES.get(column, column))


def json_payload_expr(schema: StructType = schemas.MERGED_TRADES) -> str:
    """Build SQL that serializes a row to JSON. All keys are written; missing and non-finite values become null."""
    field_exprs = []
    for field in schema:
        value = quote(field.name)
        if field.dataType == schemas.DOUBLE:
            value = f"if(abs({value}) < double('inf'), {value}, NULL)"
        field_exprs.append(f"{value} AS {_quote_json_key(field.name)}")
    return (
        f"to_json(struct({', '.join(field_exprs)}), map('ignoreNullFields', 'false'))"
    )


def parse_messages(
    messages: DataFrame, strict: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add each message's ``kind`` (``trade``, ``marker`` or ``malformed``) and, for a trade, its typed values.

    Producers use inconsistent types, so values are coerced to the column type whether quoted or not: ``77.0`` is a
    valid ID, and ``"True"`` and ``1`` are valid booleans. Invalid values and unquoted ``NaN`` become null. With
    ``strict``, a malformed message fails the job. Pass ``columns`` to parse only the required fields.
    """
    fields = [
        schemas.MERGED_TRADES[name] for name in columns or schemas.MERGED_TRADES.names
    ]
    fields_ddl = ", ".join(f"{_quote_json_key(field.name)}: STRING" for field in fields)
    envelope_schema = f"items ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, damage STRING"
    # from_json ignores trailing content, so wrap the payload in an array between two sentinels. They hold the payload's
    # hash, which it can't contain itself, so it can't bypass validation by closing or reopening the array.
    hashed = with_pushdown_barrier(messages, {"seal": "hex(xxhash64(payload))"})
    envelope = """concat('{"items":[{"_seal":"', seal, '"},', payload, ',{"_seal":"', seal, '"}]}')"""
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"
    parsed = with_pushdown_barrier(
        hashed,
        {"opened": f"from_json({envelope}, {literal(envelope_schema)}, {options})"},
    )
    sentinels_match = "size(opened.items) = 3 AND get(opened.items, 0)._seal = seal AND get(opened.items, 2)._seal = seal"
    is_valid = f"opened.damage IS NULL AND {sentinels_match} AND NOT ({_HAS_INFINITY})"
    validated = with_pushdown_barrier(
        parsed, {"trade": f"if({is_valid}, get(opened.items, 1), NULL)"}
    )

    on_malformed = (
        "raise_error(concat('malformed message: ', coalesce(payload, 'null')))"
        if strict
        else "'malformed'"
    )
    kind_expr = case_when(
        [("trade IS NOT NULL", "'trade'"), (IS_END_MARKER, "'marker'")], on_malformed
    )
    if strict:
        # Apply the check as a filter so that it runs even if the caller never selects the kind column.
        validated = validated.filter(f"length({kind_expr}) > 0")
    extracted = with_pushdown_barrier(
        validated,
        {"kind": kind_expr}
        | {field.name: _scalar_text_expr(field) for field in fields},
    )
    cast_exprs = {
        field.name: parse_as(field.name, field.dataType.simpleString())
        for field in fields
    }
    return with_expressions(extracted, cast_exprs, drop=["seal", "opened", "trade"])


def _scalar_text_expr(field: StructField) -> str:
    """Build SQL that extracts a JSON field as a string, or null if it is not a scalar.

    Parsing as a string is fastest, but is ambiguous in two rare cases, where only this field is reparsed.
    """
    key = _quote_json_key(field.name)
    text = f"trade.{key}"

    def reparse_as(type_name: str) -> str:
        return f"from_json(payload, {literal(f'{key} {type_name}')}).{key}"

    if field.dataType == schemas.BIGINT:
        # Numbers with a decimal point are read as doubles. A large ID may lose precision, as in 9.007199254740992E15,
        # and a small one may look like an integer only because a long run of zeros or nines was rounded away.
        exact_digits = (
            rf"regexp_replace(string({reparse_as('DECIMAL(38, 18)')}), r'\.0+\z', '')"
        )
        has_exponent = rf"contains({text}, 'E') AND {text} RLIKE r'^-?\d\.\d+E\d+\z'"
        has_digit_run = "contains(payload, '00000000') OR contains(payload, '99999999')"
        is_rounded = f"endswith({text}, '.0') AND ({has_digit_run}) AND {reparse_as('DECIMAL(38, 30)')} % 1 != 0"
        return case_when([(has_exponent, exact_digits), (is_rounded, "NULL")], text)
    if field.dataType == schemas.STRING:
        # NaN, arrays and objects are returned as JSON text, which a real string might resemble. NaN is quoted, and a
        # real string can only contain escaped quotes, so this most frequent case rarely needs reparsing.
        is_nan = rf"""{text} = '"NaN"' AND NOT contains(payload, '\\')"""
        is_plain = f"substring({text}, 1, 1) NOT IN ({format_literals(_JSON_OPENERS)})"
        is_string = f"schema_of_variant({reparse_as('VARIANT')}) = 'STRING'"
        return case_when(
            [
                (is_plain, text),
                (f"{text} IS NULL OR {is_nan}", "NULL"),
                (is_string, text),
            ],
            "NULL",
        )
    return text


def select_trades(parsed: DataFrame) -> DataFrame:
    """Filter parsed messages to trades."""
    return parsed.filter("kind = 'trade'").drop("kind")


def find_first_end_markers(messages: DataFrame) -> DataFrame:
    """Return the ``marker_id`` of the first end marker in each shard that has one."""
    return (
        messages.filter(IS_END_MARKER)
        .groupBy("shard_no")
        .min("message_id")
        .toDF("shard_no", "marker_id")
    )


def flag_before_marker(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``before_marker``, which is true if a message precedes its shard's first end marker or there is none.

    Materialize ``markers`` (one row per shard) first, so that its size is known and it is broadcast.
    """
    joined = lookup_join(
        messages, markers, ["shard_no"], broadcast_bytes=SMALL_TABLE_BYTES
    )
    return joined.selectExpr(
        *map(quote, messages.columns),
        "coalesce(message_id < marker_id, true) AS before_marker",
    )


def until_end_marker(messages: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the messages that precede their shard's first end marker."""
    return (
        flag_before_marker(messages, markers)
        .filter("before_marker")
        .drop("before_marker")
    )
