"""Human-readable labels for the codes, flags and indicators of the encoded table."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from tradeloom.functions.parsing import to_bigint
from tradeloom.functions.sql_text import case_when, literal, quote
from tradeloom.schemas import DAY_NAMES, STANDARD_CATEGORIES, TICKER_PREFIX

# Quantity tiers and the inclusive upper bounds of Low and Medium.
TIERS = ("Low", "Medium", "High")
TIER_LIMITS = (1000, 5000)


def format_ticker(code: str, offset: int = 1) -> str:
    """Format code 0 as ``STK001`` and 999 as ``STK1000``. Null and negative codes (unknown tickers) yield null."""
    number = f"(bigint({code}) + {offset})"
    digits = f"if({number} < 1000, lpad(string({number}), 3, '0'), string({number}))"
    return f"if({code} >= 0, concat('{TICKER_PREFIX}', {digits}), NULL)"


def format_ticker_text(text: str) -> str:
    """Apply :func:`format_ticker` to a code stored as a string. Unparseable strings pass through unchanged."""
    code = to_bigint(text)
    return f"if({code} IS NULL, {text}, {format_ticker(code)})"


def ticker_code(ticker: str) -> int | None:
    """Return the code that :func:`format_ticker` maps to ``ticker``, or None if there is no such code."""
    match = re.fullmatch(rf"{TICKER_PREFIX}([0-9]{{3}}|[1-9][0-9]{{3,9}})", ticker)
    return int(match[1]) - 1 if match and int(match[1]) > 0 else None


def is_truthy(value: str) -> str:
    """Test a number, boolean or string for 1 or ``true`` (case-insensitive). Other values and null yield false."""
    return f"coalesce(array_contains(array('true', '1', '1.0'), lower(string({value}))), false)"


def weekday_name(code: str) -> str:
    """Map numeric or string codes 0-6 to Monday through Sunday. Other values yield null."""
    return case_when(
        (
            (f"try_cast({code} AS DOUBLE) = {i}", literal(day))
            for i, day in enumerate(DAY_NAMES)
        ),
        "NULL",
    )


def liquidity_bucket(quantity: str, limits: tuple[float, float] = TIER_LIMITS) -> str:
    """Bucket a trade quantity into a liquidity tier. Null and NaN map to Low."""
    low, medium, high = map(literal, TIERS)
    return case_when(
        [
            (f"isnan({quantity})", low),
            (f"{quantity} > {limits[1]}", high),
            (f"{quantity} > {limits[0]}", medium),
        ],
        low,
    )


def day_type(is_holiday: str) -> str:
    """Label a day ``Holiday`` if the flag is set, otherwise ``Regular Day``."""
    return f"if({is_truthy(is_holiday)}, 'Holiday', 'Regular Day')"


class OneHotDecoding(NamedTuple):
    """Decoding rules for a one-hot group: (indicator column, value) pairs and a fallback if no indicator is true."""

    choices: Sequence[tuple[str, str]]
    fallback: str | None


def decode_one_hot(choices: Iterable[tuple[str, str]], default: str | None) -> str:
    """Decode a one-hot group, given as (indicator column, value) pairs. Null indicators are treated as false."""
    return case_when(
        ((quote(column), literal(value)) for column, value in choices),
        f"string({literal(default)})",
    )


def standard_decoding(group: str, default: str = "Unknown") -> OneHotDecoding:
    """Return the decoding rules for the standard side, account type or sector indicators."""
    return OneHotDecoding(
        [(f"{group}_{value}".lower(), value) for value in STANDARD_CATEGORIES[group]],
        default,
    )


def decode_standard_category(group: str, default: str = "Unknown") -> str:
    """Decode the side, account type or sector from a row's standard indicators."""
    return decode_one_hot(*standard_decoding(group, default))


def indicator_bits(columns: Iterable[str]) -> str:
    """Concatenate the indicators into a bit string, using 1 for true and 0 otherwise."""
    return (
        "concat("
        + ", ".join(["''", *(f"if({quote(column)}, '1', '0')" for column in columns)])
        + ")"
    )
