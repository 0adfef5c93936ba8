"""Fuzz tests comparing the Spark parsers with pure Python reference implementations on synthetic input."""

import ast
import csv
import datetime
import json
import math
import random
import re
from decimal import Decimal

from tests.helpers import create_df, collect_rows
from tradeloom import schemas
from tradeloom.operators.lookups import expand_label_lookup
from tradeloom.operators.messages import parse_messages
from tradeloom.operators.trade_lines import validate_lines


def generate_corrupted_texts(text, replacements, count, seed):
    """Return ``count`` copies of ``text``, each with one or two random spans replaced from ``replacements``."""
    rng, variants = random.Random(seed), []
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(replacements)
                + variant[pos + rng.choice([0, 0, 1, 1, 4, 400]) :]
            )
        variants.append(variant)
    return variants


def parse_value(text, dtype):
    """Parse ``text`` as the given Spark SQL type, returning None if it is invalid."""
    if dtype == "bigint" and re.fullmatch(r"[+-]?[0-9]+(\.0)?", text):
        return (
            number
            if -(2**63) <= (number := int(text.removesuffix(".0"))) < 2**63
            else None
        )
    if dtype == "double" and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    if dtype == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return datetime.date.fromisoformat(text)
        except ValueError:
            return None
    if dtype == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}.get(text.lower())
    return text if dtype == "string" else None


def reference_parse_message(payload):
    null_values = [None] * len(schemas.MERGED_TRADES)
    try:
        message = json.loads(
            payload, parse_float=Decimal, parse_constant=lambda _: None
        )
    except ValueError:
        return "malformed", *null_values
    if not isinstance(message, dict):
        return "marker" if message == "EOS" else "malformed", *null_values
    values = []
    for column in schemas.MERGED_TRADES:
        value = message.get(schemas.EXTERNAL_NAMES.get(column.name, column.name))
        if (
            isinstance(value, Decimal)
            and column.dataType == schemas.BIGINT
            and abs(value) < 2**64
            and value % 1 == 0
        ):
            value = int(value)
        text = json.dumps(value) if isinstance(value, bool) else str(value)
        is_scalar = isinstance(value, str | int | Decimal)
        values.append(
            parse_value(text, column.dataType.simpleString()) if is_scalar else None
        )
    return "trade", *values


def test_parse_messages_matches_reference(spark):
    payload = (
        '{"transaction_id": 9007199254740993.0, "timestamp": "2024-02-29", "customer_id": 77, "stock_ticker": "A",'
        ' "quantity": "620", "average_trade_size": NaN, "day_name": NaN, "is_weekend": false, "is_holiday": "1",'
        ' "stock_sector": ["x"], "remark": {"a": [1, "b"]}, "stock_industry": "Caf\\u00e9", "stock_price": 11.25}'
    )
    replacements = [
        "",
        "",
        *"{}[]\",:\\ \t\n-+.0eE/'é",
        "null",
        "NaN",
        "true",
        '"x"',
        "\\n",
        "//",
        "\x00",
    ]
    payloads = generate_corrupted_texts(payload, replacements, 20_000, seed=1)
    actual = collect_rows(
        parse_messages(
            create_df(spark, "payload string", [(text,) for text in payloads])
        )
    )
    assert [
        (row, expected)
        for row in actual
        if row[1:] != (expected := reference_parse_message(row[0]))
    ][:5] == []


def reference_validate_line(line):
    null_values = [None] * len(schemas.TRADES)
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return "bad_shape", *null_values
    unquoted_fields = re.sub(r'(^|,)"([^"]|"")*"(?=,|$)', ",", line).split(",")
    if len(fields) != len(schemas.TRADES) or any(
        field.count('"') % 2 for field in unquoted_fields
    ):
        return "bad_shape", *null_values
    dtypes = [column.dataType.simpleString() for column in schemas.TRADES]
    non_null = [
        field != "" and (field, dtype) != ("NaN", "double")
        for field, dtype in zip(fields, dtypes)
    ]
    values = [
        parse_value(field, dtype) if present else None
        for field, dtype, present in zip(fields, dtypes, non_null)
    ]
    is_valid = non_null[0] and all(
        value is not None for value, present in zip(values, non_null) if present
    )
    return ("ok", *values) if is_valid else ("bad_value", *null_values)


def test_validate_lines_matches_reference(spark):
    line = '922337203685477580,2024-02-29,"77.0","a,""b""",BUY,,NaN,1.5e3'
    texts = [
        text
        for text in generate_corrupted_texts(
            line, ["", *',"" \\-+.09eE#é', '""', "NaN"], 20_000, seed=2
        )
        if text
    ]
    lines_df = create_df(
        spark,
        schemas.TRADE_FILE_LINES,
        [(n, "f.csv", 2, text) for n, text in enumerate(texts)],
    )
    actual = collect_rows(
        validate_lines(lines_df).select("line_id", "status", *schemas.TRADES.names)
    )
    assert len(actual) == len(texts)
    assert [
        (texts[row[0]], row)
        for row in actual
        if row[1:] != reference_validate_line(texts[row[0]])
    ][:5] == []


def test_expand_label_lookup_matches_literal_eval(spark):
    rng = random.Random(3)
    alphabet = "ab ,[]'\"\\né\n\t\x01\u200b"
    literals = [
        repr(["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)])
        for _ in range(2_000)
    ]
    lookup_df = create_df(
        spark,
        schemas.SAVED_LABEL_LOOKUP,
        [(text, text, "[0, 1, 2]") for text in literals],
    )
    expected = [
        (text, i, value, i)
        for text in literals
        for i, value in enumerate(ast.literal_eval(text))
    ]
    assert collect_rows(expand_label_lookup(lookup_df)) == expected
