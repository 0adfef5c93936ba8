"""Rule-based translation of natural-language questions about trades into SQL.

A question is parsed into a measure, any dimensions and filters, and an optional ranking. Questions with unrecognised
words are rejected, to avoid generating a query that answers a different question.
"""

import calendar
import datetime
import re
from collections.abc import Mapping

from tradeloom import schemas
from tradeloom.functions.labels import (
    day_type,
    format_ticker,
    standard_decoding,
    ticker_code,
    weekday_name,
)
from tradeloom.functions.sql_text import case_when, literal, format_literals

_COUNT_EXPR = "count(*) AS trade_count"
_VOLUME_EXPR = "sum(quantity) AS total_volume"
_TICKER_EXPR = f"{format_ticker('stock_ticker')} AS ticker"
_MEAN_PATTERN = "(?:average|mean|typical)"
_COUNT_PATTERN = "(?:how many|number of)(?: different| distinct)?"


def _decode_category(group: str) -> str:
    """Return SQL that decodes a one-hot group from the 0/1 indicator columns exposed to analysts."""
    choices, fallback = standard_decoding(group)
    return case_when(
        ((f"{column} = 1", literal(value)) for column, value in choices),
        literal(fallback),
    )


_MEASURES = {
    rf"{_MEAN_PATTERN} (?:traded? |stock )?prices?": "avg(stock_price) AS average_price",
    rf"{_MEAN_PATTERN} (?:traded? )?(?:amount|value)s?": "avg(total_trade_amount) AS average_amount",
    rf"{_MEAN_PATTERN} (?:quantity|(?:trade |lot )?sizes?)|lots|trade sizes?": "avg(quantity) AS average_quantity",
    rf"{_COUNT_PATTERN} (?:customers|clients)": "count(DISTINCT customer_id) AS customer_count",
    rf"{_COUNT_PATTERN} (?:tickers|stocks)": "count(DISTINCT if(stock_ticker >= 0, stock_ticker, NULL)) AS ticker_count",
    r"(?:how much )?money|amounts?|value|turnover": "sum(total_trade_amount) AS total_amount",
    r"(?:how many |number of )?shares|volume|quantity": _VOLUME_EXPR,
    r"(?:how many|number of|count(?: of| the| all)?) (?:trades|transactions|rows)|(?:trade|transaction) count": _COUNT_EXPR,
}
_DIMENSIONS = {
    r"weekday|days? of (?:the )?week": f"{weekday_name('day_name')} AS weekday",
    r"tickers?|(?<=which )stocks?|(?:(?<=by )|(?<=per )|(?<=each ))stock": _TICKER_EXPR,
    r"customers?|clients?": "customer_id AS customer_id",
    r"sectors?": f"{_decode_category('stock_sector')} AS sector",
    r"account types?": f"{_decode_category('customer_account_type')} AS account_type",
    r"sides?|transaction types?": f"{_decode_category('transaction_type')} AS side",
    r"liquidity tiers?": "stock_liquidity_tier AS liquidity_tier",
    r"months?|monthly": "trunc(trade_date, 'month') AS trade_month",
    r"years?|yearly": "year(trade_date) AS trade_year",
}
# Matches within the same mapping are combined with OR: "Energy and Finance" means trades in either sector.
_FILTERS = (
    {
        rf"{name.lower()}(?: sector)?": f"stock_sector_{name.lower()} = 1"
        for name in schemas.SECTORS
    },
    {
        r"institutions|institutional(?: accounts| investors)?": "customer_account_type_institutional = 1",
        r"retail(?: accounts| investors)?": "customer_account_type_retail = 1",
    },
    {
        r"buys?|buying|bought|purchases": "transaction_type_buy = 1",
        r"sells?|selling|sold|sales": "transaction_type_sell = 1",
    },
    {
        rf"{day.lower()}s?": f"day_name = {code}"
        for code, day in enumerate(schemas.DAY_NAMES)
    },
)
# Values are (filter, dimension). A day type is a dimension in comparisons and a filter otherwise.
_DAY_TYPES = {
    r"is_holiday (?:set to )?true|holidays?": (
        "is_holiday = 1",
        f"{day_type('is_holiday')} AS day_type",
    ),
    r"is_weekend (?:set to )?true|weekends?": (
        "is_weekend = 1",
        "if(is_weekend = 1, 'Weekend', 'Weekday') AS days",
    ),
}
_FIRST_MONTH_OF_SEASON = {
    "spring": 3,
    "summer": 6,
    "autumn": 9,
    "fall": 9,
    "winter": 12,
}
_NUMBER_WORDS = "one two three four five six seven eight nine ten".split()
# Unsupported combinations of known words: the size of individual trades, or two day types at once.
_UNSUPPORTED_PATTERN = (
    r"\b(?:larg|bigg|small|high|low)e(?:st|r) (?:\w+ ){0,2}?(?:trade|transaction)s?\b"
    r"(?<! of trades)(?<! of transactions)(?! (?:amount|count|price|size|value|volume))"
    r"|\b(?:weekend|holiday) (?:and )?(?:an? )?(?:weekend|holiday)"
)
_STOP_WORDS = set(
    "a all an and are by did do does during each fell for give had has have in is list made me of on our overall per "
    "rows show stocks the there total trade traded trades trading transactions was were what which with".split()
)


class _QuestionParser:
    """Consumes recognised phrases from a question, leaving the unparsed text in ``rest``."""

    def __init__(self, text: str):
        self.rest = " ".join(re.findall(r"\w+|[<>=%$]", text.lower()))

    def take(self, pattern: str) -> list:
        """Consume all whole-word matches of ``pattern`` and return the ``re.findall`` result."""
        regex = re.compile(rf"\b(?:{pattern})\b")
        matches = regex.findall(self.rest)
        self.rest = " ".join(regex.sub("", self.rest).split())
        return matches

    def meanings(self, phrases: Mapping[str, object]) -> list:
        return [value for pattern, value in phrases.items() if self.take(pattern)]


def _parse_periods(parser: _QuestionParser, today: datetime.date) -> list[str]:
    periods = [f"trade_date = {literal(today)}" for _ in parser.take("today")]
    periods += [
        f"year(trade_date) = {today.year - (word == 'last')}"
        for word in parser.take("(this|last) year")
    ]
    for season in parser.take(f"last ({'|'.join(_FIRST_MONTH_OF_SEASON)})"):
        month = _FIRST_MONTH_OF_SEASON[season]
        start = literal(
            datetime.date((12 * today.year + today.month - month - 3) // 12, month, 1)
        )
        periods.append(f"trade_date >= {start} AND trade_date < add_months({start}, 3)")
    months = [name.lower() for name in calendar.month_name]
    for month, year in parser.take(rf"(?:({'|'.join(months[1:])}) )?((?:19|20)\d\d)"):
        month_filter = (
            f" AND month(trade_date) = {months.index(month)}" if month else ""
        )
        periods.append(
            f"trade_date >= DATE '{year}-01-01' AND trade_date <= DATE '{year}-12-31'{month_filter}"
        )
    return periods


def phrases_to_sql(text: str, table: str, today: datetime.date) -> str | None:
    """Return SQL for a question such as "Which sector had the most buying in 2023?", or None if it is unsupported."""
    parser = _QuestionParser(text)
    # Counting a side, as in "how many buys", means counting trades.
    parser.rest = re.sub(r"\b(buys|sells|purchases|sales)\b", r"\1 trades", parser.rest)
    if re.search(_UNSUPPORTED_PATTERN, parser.rest):
        return None
    is_singular = not re.search(
        r"\b(tickers|stocks|customers|clients|sectors|months|years)\b", parser.rest
    )
    filter_groups = [
        _parse_periods(parser, today),
        *(parser.meanings(phrases) for phrases in _FILTERS),
    ]
    if tickers := parser.take(r"stk\d+"):
        filter_groups.append(
            [
                f"stock_ticker IN ({format_literals(ticker_code(name.upper()) for name in tickers)})"
            ]
        )
    measures, dimensions = parser.meanings(_MEASURES), parser.meanings(_DIMENSIONS)
    day_types = parser.meanings(_DAY_TYPES)
    if day_types and parser.take("larger|smaller|higher|lower|more|less|fewer"):
        dimensions += [dimension for _, dimension in day_types]
    else:
        filter_groups.append([condition for condition, _ in day_types])

    busiest = parser.take("busiest|most active")
    by_count = busiest or parser.take("trades|transactions|rows")
    descending = parser.take("top|most|largest|biggest|highest") or busiest
    ascending = parser.take("bottom|least|smallest|lowest")
    limits = (
        parser.take(rf"\d+|{'|'.join(_NUMBER_WORDS)}")
        if descending or ascending
        else []
    )
    is_ranked = bool(descending or ascending)
    if is_ranked and not dimensions and parser.take("stocks?"):
        dimensions = [_TICKER_EXPR]
    if (
        set(parser.rest.split()) - _STOP_WORDS
        or not (measures or dimensions)
        or len(limits) > 1
    ):
        return None
    # A ranking needs exactly one dimension and one sort direction. Two dimensions could mean a top-N per group.
    if is_ranked and (len(dimensions) != 1 or (descending and ascending)):
        return None
    # "Customers who bought and sold" means customers who did both, which a row-level filter can't express.
    counts_entities = any("DISTINCT" in measure for measure in measures) or not (
        measures or is_ranked or by_count
    )
    if (
        counts_entities
        and "and" in parser.rest.split()
        and (len(tickers) > 1 or max(map(len, filter_groups)) > 1)
    ):
        return None

    measures = measures or [_COUNT_EXPR if by_count else _VOLUME_EXPR]
    sql = f"SELECT {', '.join(dimensions + measures)} FROM {table}"
    if conditions := [
        f"({' OR '.join(predicates)})" for predicates in filter_groups if predicates
    ]:
        sql += f" WHERE {' AND '.join(conditions)}"
    if dimensions:
        aliases = [dimension.rpartition(" AS ")[2] for dimension in dimensions]
        rank_order = (
            [f"{len(dimensions) + 1} {'DESC' if descending else 'ASC'} NULLS LAST"]
            if is_ranked
            else []
        )
        sql = f"SELECT * FROM ({sql} GROUP BY ALL) WHERE {' AND '.join(f'{alias} IS NOT NULL' for alias in aliases)}"
        sql += f" ORDER BY {', '.join(rank_order + aliases)}"
    if is_ranked:
        limit = limits[0] if limits else "one" if is_singular else "ten"
        sql += f" LIMIT {limit if limit.isdigit() else _NUMBER_WORDS.index(limit) + 1}"
    return sql
