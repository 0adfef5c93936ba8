"""Strict parsing of strings into typed values. Invalid input yields null.

Spark's built-in casts are too lenient for validation: they trim whitespace and accept ``5d`` as a double, ``2024``
as a date and ``yes`` as true. Each function here validates the format first.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradeloom.functions.sql_text import quote, with_expressions

_INTEGER_PATTERN = r"r'^[+-]?[0-9]+\z'"
_WHOLE_NUMBER_PATTERN = r"r'^[+-]?[0-9]+(\.0)?\z'"
_DECIMAL_PATTERN = r"r'^[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
_ISO_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def to_integer(text: str) -> str:
    """Parse digits with an optional sign as a 64-bit integer."""
    return f"try_cast(if({text} RLIKE {_INTEGER_PATTERN}, {text}, NULL) AS BIGINT)"


def to_bigint(text: str) -> str:
    """Parse like :func:`to_integer`, but also accept ``77.0``, as exported by tools that store ids as floats."""
    return f"try_cast(if({text} RLIKE {_WHOLE_NUMBER_PATTERN}, substring_index({text}, '.', 1), NULL) AS BIGINT)"


def to_double(text: str) -> str:
    """Parse a finite number in decimal or scientific notation."""
    number = f"try_cast(if({text} RLIKE {_DECIMAL_PATTERN}, {text}, NULL) AS DOUBLE)"
    return f"if({number} > double('-inf') AND {number} < double('inf'), {number}, NULL)"


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return f"try_cast(if({text} RLIKE {_ISO_DATE_PATTERN}, {text}, NULL) AS DATE)"


def to_boolean(text: str) -> str:
    """Parse ``true``, ``false``, 1 or 0 as a boolean, ignoring case."""
    return f"CASE WHEN lower({text}) IN ('false', '0') THEN false WHEN lower({text}) IN ('true', '1') THEN true END"


_PARSERS = {
    "bigint": to_bigint,
    "double": to_double,
    "date": to_date,
    "boolean": to_boolean,
    "string": str,
}


def parse_as(text: str, type_name: str) -> str:
    """Parse the text as a ``bigint``, ``double``, ``date``, ``boolean`` or ``string``."""
    return _PARSERS[type_name](text)


def coerce_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to string and parse them as their target types. Invalid values become null."""
    return with_expressions(
        df,
        {
            name: parse_as(f"string({quote(name)})", type_name)
            for name, type_name in column_types.items()
        },
    )
