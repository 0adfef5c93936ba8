"""Helpers for safely building Spark SQL expressions.

Most projections in this project are generated per column or per category. Passing each one as a SQL string takes a
single JVM call, whereas building the same expression from Column operators takes hundreds.
"""

import datetime
import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Also escape dollar signs, because Spark substitutes ${...} variables before parsing.
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match.group()):04x}", value)
            + "'"
        )
    raise TypeError(f"no SQL literal for {value!r}")


def format_literals(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE expression from (condition, value) pairs, or return ``otherwise`` if there are none."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def row_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of the given columns."""
    return values_hash([quote(name) for name in columns], seed)


def values_hash(values: Collection[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of the expressions, including null flags because Spark's hashes skip nulls."""
    return f"xxhash64({', '.join([str(seed), *values, *(f'isnull({value})' for value in values)])})"


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace columns in place, append new ones, and exclude ``drop``."""
    dropped = set(drop)
    passthrough = {name: quote(name) for name in df.columns if name not in dropped}
    computed = {
        name: f"{expression} AS {quote(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*(passthrough | computed).values())


def with_pushdown_barrier(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append expensive columns behind a predicate pushdown barrier.

    Catalyst inlines a projected expression into every filter that references it. It can't do so through a generator,
    so wrapping the expressions in a single-row generator ensures they are evaluated only once.
    """
    fields = ", ".join(
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
