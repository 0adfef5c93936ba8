"""Fitted encoder state: label-to-code mappings and one-hot indicator columns.

The batch encoder, stream consumer and decoder share one vocabulary to keep their codes consistent.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.sql_text import literal
from tradeloom.operators.integration import (
    select_customer_attributes,
    select_stock_attributes,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import add_row_numbers
from tradeloom.sources.csv_files import make_unique_name
from tradeloom.sources.sizing import SMALL_TABLE_BYTES
from tradeloom.sources.small import create_local_df

# Maximum number of labels per column to inline in expressions. Larger label sets use a lookup join.
MAX_INLINE_LABELS = 64

LABEL_ITEMS = schemas.table(
    source_column=schemas.STRING,
    item_position=schemas.INT,
    original_value=schemas.STRING,
    code=schemas.INT,
)

FLAG_VALUES = ("False", "True")

# Label orderings that define the batch encoder's codes. Weekend days have no code.
STANDARD_ORDERS = {
    "stock_ticker": schemas.TICKERS,
    "day_name": schemas.DAY_NAMES[:5],
    "is_weekend": FLAG_VALUES,
    "is_holiday": FLAG_VALUES,
}


class Label(NamedTuple):
    """A categorical value and its code. Boolean flags use the strings ``False`` and ``True``."""

    value: str
    code: int


# One column's labels: a list, or a DataFrame of any size with ``item_position``, ``original_value`` and ``code``.
Labels = Sequence[Label] | DataFrame


class Indicator(NamedTuple):
    """A one-hot indicator's lookup name, ``<group>_<value>``, and its physical column name."""

    name: str
    column: str


@dataclass(frozen=True)
class Vocabulary:
    """Labels per label-encoded column and indicators per one-hot group, both in tie-breaking order."""

    labels: Mapping[str, Labels]
    indicators: Mapping[str, Sequence[Indicator]]

    @property
    def indicator_columns(self) -> list[str]:
        return list(
            dict.fromkeys(
                item.column for group in self.indicators.values() for item in group
            )
        )

    def stored_as(self, columns: Iterable[str]) -> "Vocabulary":
        """Resolve indicators against ``columns``, which may use lookup names instead of normalized names."""
        by_name = {column.lower(): column for column in columns}

        def resolve(item: Indicator) -> Indicator:
            return item._replace(
                column=by_name.get(item.column.lower())
                or by_name.get(item.name.lower(), item.column)
            )

        return replace(
            self,
            indicators={
                group: list(map(resolve, items))
                for group, items in self.indicators.items()
            },
        )


def normalize_indicator_name(name: str) -> str:
    """Return an indicator's default column name: lowercase, with non-alphanumeric runs replaced by one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower())


def build_ordinal_labels(orders: Mapping[str, Sequence[str]]) -> dict[str, list[Label]]:
    """Assign each value its zero-based index as its code."""
    return {
        column: [Label(value, code) for code, value in enumerate(values)]
        for column, values in orders.items()
    }


def build_label_items(spark: SparkSession, labels: Mapping[str, Labels]) -> DataFrame:
    """Union the labels of all columns into one DataFrame with the ``LABEL_ITEMS`` schema."""
    tables = {
        column: items
        for column, items in labels.items()
        if isinstance(items, DataFrame)
    }
    rows = [
        (name, idx, *label)
        for name in labels
        if name not in tables
        for idx, label in enumerate(labels[name])
    ]
    result = create_local_df(spark, rows, LABEL_ITEMS)
    for column, items in tables.items():
        result = result.union(items.selectExpr(literal(column), *LABEL_ITEMS.names[1:]))
    return result


def unseen_values(
    df: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str],
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return ``column_name`` and ``unseen_value`` for each out-of-vocabulary value in a batch or streaming DataFrame.

    ``agg_exprs`` are SQL aggregates over the other columns. Values are aggregated before the join to avoid key skew.
    """
    categories = {
        group: [
            item.name.removeprefix(f"{group}_")
            for item in items
            if item.name.startswith(f"{group}_")
        ]
        for group, items in vocabulary.indicators.items()
    }
    known = build_label_items(
        df.sparkSession, {**vocabulary.labels, **build_ordinal_labels(categories)}
    )
    known = known.selectExpr(
        "source_column AS column_name", "original_value AS unseen_value"
    )
    id_columns = [name for name in df.columns if name not in columns]
    values = df.unpivot(id_columns, list(columns), *known.columns).filter(
        "unseen_value IS NOT NULL"
    )
    values = (
        values.groupBy(known.columns)
        .agg(F.expr("count(*) AS _rows"), *map(F.expr, agg_exprs))
        .drop("_rows")
    )
    return lookup_join(
        values, known, known.columns, "left_anti", broadcast_bytes=SMALL_TABLE_BYTES
    )


def get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of the given string columns as ``source_column`` and ``original_value``."""
    combinations = df.select(*columns).distinct()
    values = combinations.unpivot([], list(columns), "source_column", "original_value")
    return values.filter("original_value IS NOT NULL").distinct()


def get_traded_categories(
    trades: DataFrame, customers: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the merged table's categories without building it, using semi joins on the trades' distinct keys."""

    def get_dimension_categories(dimension: DataFrame, join_key: str) -> DataFrame:
        deduplicated = dimension.filter(f"{join_key} IS NOT NULL").distinct()
        matched = deduplicated.join(
            trades.select(join_key).distinct(), join_key, "left_semi"
        )
        return get_distinct_categories(
            matched,
            [name for name in matched.columns if name in schemas.ONE_HOT_COLUMNS],
        )

    return (
        get_distinct_categories(trades, ["transaction_type"])
        .union(
            get_dimension_categories(
                select_customer_attributes(customers), "customer_id"
            )
        )
        .union(
            get_dimension_categories(select_stock_attributes(stocks), "stock_ticker")
        )
    )


def build_indicators(
    categories: DataFrame,
    groups: Sequence[str] = schemas.ONE_HOT_COLUMNS,
    always: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, list[Indicator]]:
    """Build an indicator for each observed value and each value in ``always``, sorted by value within each group.

    Column names are case-insensitive, so variants such as ``buy`` alongside ``BUY`` get a numeric suffix. The
    unsuffixed name is reserved for the standard spelling, which reports depend on. Collecting the values to the driver
    takes no more memory than the encoded table's schema, since each value becomes a column.
    """
    values = {group: set((always or {}).get(group, ())) for group in groups}
    for group, value in categories.collect():
        values[group].add(value)

    reserved = {
        f"{group}_{value}"
        for group, known in schemas.STANDARD_CATEGORIES.items()
        for value in known
    }
    used = {name.lower() for name in reserved}
    indicators: dict[str, list[Indicator]] = {group: [] for group in groups}
    for group in groups:
        for value in sorted(values[group]):
            name = f"{group}_{value}"
            column = (
                name
                if name in reserved
                else make_unique_name(re.sub(r"[\x00-\x1f`$.\"]| $", "_", name), used)
            )
            used.add(column.lower())
            indicators[group].append(Indicator(name, column))
    return indicators


def fit_vocabulary(
    df: DataFrame,
    orders: Mapping[str, Sequence[str]] = STANDARD_ORDERS,
    groups: Sequence[str] = schemas.ONE_HOT_COLUMNS,
    always: Mapping[str, Sequence[str]] | None = None,
) -> Vocabulary:
    """Fit a vocabulary in one scan, with label codes from ``orders`` and an indicator for each category in ``df``."""
    return Vocabulary(
        build_ordinal_labels(orders),
        build_indicators(get_distinct_categories(df, groups), groups, always),
    )


def build_sorted_vocab(df: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct non-null values in code-point order, returning ``original_value`` and ``code``."""
    values = (
        df.selectExpr(f"{column} AS original_value")
        .filter("original_value IS NOT NULL")
        .distinct()
    )
    return _with_codes(values, ["original_value"])


def build_first_seen_vocab(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Index a column's distinct non-null values in order of first appearance (minimum ``order_by``)."""
    grouped = df.filter(f"{column} IS NOT NULL").groupBy(
        F.col(column).alias("original_value")
    )
    return _with_codes(
        grouped.agg(F.min(order_by).alias("first_seen")),
        ["first_seen", "original_value"],
    )


def _with_codes(values: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return add_row_numbers(values, order_by).selectExpr(
        "original_value", "int(sort_position - 1) AS code"
    )
