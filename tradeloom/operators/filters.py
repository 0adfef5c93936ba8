"""User-selected dashboard filters."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.functions.labels import OneHotDecoding
from tradeloom.functions.sql_text import literal, format_literals, quote
from tradeloom.sources.months import DateRange


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filters. A row must match every active filter, and nulls never match.

    An empty list disables that filter. The date range is inclusive; setting only one date selects that single day.
    """

    tickers: Sequence[str] = ()
    sectors: Sequence[str] = ()
    account_types: Sequence[str] = ()
    start: datetime.date | None = None
    end: datetime.date | None = None

    @property
    def days(self) -> DateRange | None:
        """The inclusive date range, or None if no date filter is set."""
        return (
            (self.start or self.end, self.end or self.start)
            if self.start or self.end
            else None
        )

    def condition(self, columns: Iterable[str]) -> str:
        """Build a SQL predicate for the selection, ignoring filters on columns that are not in ``columns``."""
        allowed_values = {
            "stock_ticker": self.tickers,
            "stock_sector": self.sectors,
            "customer_account_type": self.account_types,
        }
        predicates = {
            column: f"{column} IN ({format_literals(values)})"
            for column, values in allowed_values.items()
            if values
        }
        if self.days:
            start, end = map(literal, self.days)
            date_expr = "try_cast(trade_date AS DATE)"
            predicates["trade_date"] = (
                f"{date_expr} >= {start} AND {date_expr} <= {end}"
            )
        return (
            " AND ".join(
                predicates[column] for column in columns if column in predicates
            )
            or "true"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the filters to a decoded batch or streaming DataFrame."""
        return df.filter(self.condition(df.columns))

    def narrow(
        self,
        encoded_df: DataFrame,
        ticker_codes: Sequence[int] | None,
        decodings: Mapping[str, OneHotDecoding],
    ) -> DataFrame:
        """Pre-filter encoded trades, dropping those that cannot match once decoded.

        Unlike predicates on decoded values, these can be pushed down to the scan. ``ticker_codes`` holds the codes of
        the selected tickers, or None to skip the ticker filter.
        """
        predicates = (
            []
            if ticker_codes is None or not self.tickers
            else [f"stock_ticker IN ({format_literals(ticker_codes or [None])})"]
        )
        for group, allowed_values in (
            ("stock_sector", self.sectors),
            ("customer_account_type", self.account_types),
        ):
            if allowed_values:
                choices, fallback = decodings[group]
                group_predicates = [
                    quote(column)
                    for column, value in choices
                    if value in allowed_values
                ]
                if fallback in allowed_values:
                    exclusions = (
                        f"{quote(column)} IS NOT TRUE"
                        for column, value in choices
                        if value not in allowed_values
                    )
                    group_predicates.append(" AND ".join(exclusions) or "true")
                predicates.append(f"({' OR '.join(group_predicates) or 'false'})")
        return encoded_df.filter(" AND ".join(predicates)) if predicates else encoded_df


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where each named column equals the given value. The comparison is null-safe, so None matches nulls."""
    return df.filter(
        " AND ".join(
            f"{quote(name)} <=> {literal(value)}" for name, value in values.items()
        )
        or "true"
    )


def count_selections(df: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Count the rows matching each named selection in a single scan."""
    entries = ", ".join(
        f"{literal(name)}, count_if({s.condition(df.columns)})"
        for name, s in selections.items()
    )
    return df.selectExpr(f"map({entries}) AS counts").selectExpr(
        "explode(counts) AS (selection_name, row_count)"
    )
