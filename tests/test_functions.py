import datetime

import pytest

from tests.helpers import NAN, column, day, create_df, collect_rows, collect_values
from tradeloom.functions import labels, parsing
from tradeloom.functions.missing import nan_to_null
from tradeloom.functions.sql_text import literal, quote, with_expressions

CASES = [
    (
        labels.format_ticker,
        "int",
        {
            0: "STK001",
            19: "STK020",
            999: "STK1000",
            2**31 - 1: "STK2147483648",
            -1: None,
        },
    ),
    (
        labels.format_ticker_text,
        "string",
        {"0": "STK001", "2.0": "STK003", "-1": None, "ABC": "ABC", None: None},
    ),
    (
        labels.is_truthy,
        "string",
        {"TRUE": True, "true": True, "1": True, "1.0": True, "yes": False, None: False},
    ),
    (labels.is_truthy, "int", {1: True, 0: False, -1: False, 2: False, None: False}),
    (labels.is_truthy, "boolean", {True: True, False: False, None: False}),
    (
        labels.weekday_name,
        "int",
        {0: "Monday", 6: "Sunday", 7: None, -1: None, None: None},
    ),
    (
        labels.weekday_name,
        "string",
        {"1.0": "Tuesday", "4": "Friday", "1.5": None, "x": None},
    ),
    (
        labels.day_type,
        "int",
        {1: "Holiday", 0: "Regular Day", -1: "Regular Day", None: "Regular Day"},
    ),
    (
        labels.liquidity_bucket,
        "double",
        {
            1000.0: "Low",
            1001.0: "Medium",
            5000.0: "Medium",
            5001.0: "High",
            -9.0: "Low",
            NAN: "Low",
            None: "Low",
        },
    ),
    (
        parsing.to_integer,
        "string",
        {"+07": 7, "-5": -5, "5.0": None, " 5": None, "5\n": None, str(2**63): None},
    ),
    (
        parsing.to_bigint,
        "string",
        {
            "77.0": 77,
            f"{2**63 - 1}.0": 2**63 - 1,
            "7.5": None,
            "1,250": None,
            "７": None,
        },
    ),
    (
        parsing.to_double,
        "string",
        {"1e3": 1000.0, "-.5": -0.5, "5.": 5.0, "5d": None, "1e999": None, "NaN": None},
    ),
    (
        parsing.to_date,
        "string",
        {
            "2024-02-29": day("2024-02-29"),
            "2024-11-31": None,
            "2024-1-1": None,
            "2024": None,
        },
    ),
    (
        parsing.to_boolean,
        "string",
        {"True": True, "FALSE": False, "1": True, "0": False, "yes": None, None: None},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    CASES,
    ids=[f"{f.__name__}-{kind}" for f, kind, _ in CASES],
)
def test_scalar_function(spark, function, kind, expected):
    assert collect_values(column(spark, kind, expected), function("x")) == list(
        expected.values()
    )


def test_ticker_code_is_inverse_of_format_ticker():
    tickers = ["STK001", "STK1000", "STK000", "STK0001", "stk001", "STK01"]
    assert [labels.ticker_code(ticker) for ticker in tickers] == [
        0,
        999,
        None,
        None,
        None,
        None,
    ]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "𝔈",
        "",
        None,
        True,
        -(2**63),
        0.1,
        float("-inf"),
    ]
    values += [day("2024-02-29"), datetime.datetime(2024, 3, 10, 2, 30, 0, 5)]
    columns = [f"{literal(value)} AS c{i}" for i, value in enumerate(values)]
    assert collect_rows(spark.range(1).selectExpr(*columns)) == [tuple(values)]


def test_with_expressions_preserves_column_order_and_handles_special_characters(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF(
        "Oil & Gas", "dot.`ted`", "c"
    )
    actual_df = with_expressions(
        df, {"Oil & Gas": f"{quote('dot.`ted`')} * 10", "new": "c"}, drop=["c"]
    )
    assert (actual_df.columns, collect_rows(actual_df)) == (
        ["Oil & Gas", "dot.`ted`", "new"],
        [(20, 2, 3)],
    )


def test_nan_to_null_converts_doubles_and_preserves_strings(spark):
    assert collect_rows(
        nan_to_null(create_df(spark, "x double, t string", [(NAN, "NaN")]))
    ) == [(None, "NaN")]


def test_coerce_types(spark):
    df = create_df(
        spark,
        "id bigint, d string, q string",
        [(7, "2024-03-01", "2.5"), (None, "March", "n/a")],
    )
    coerced_df = parsing.coerce_types(df, {"id": "string", "d": "date", "q": "double"})
    assert collect_rows(coerced_df) == [
        ("7", day("2024-03-01"), 2.5),
        (None, None, None),
    ]
