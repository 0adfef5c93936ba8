import datetime
import random
from collections import defaultdict
from decimal import Decimal

from tests.helpers import NAN, assert_same_rows, day, create_df
from tradeloom import schemas
from tradeloom.operators import portfolio


def trades(spark, rows):
    """Create a trades DataFrame from (date, customer, ticker, side, quantity) tuples."""
    return create_df(spark, schemas.TRADES, [(1, *row, None, None) for row in rows])


def create_prices_df(spark, prices):
    return create_df(
        spark,
        "price_date date, a double",
        [(day(date_str), price) for date_str, price in prices.items()],
    )


def test_as_of_join_uses_last_available_price_without_lookahead(spark):
    prices_df = create_prices_df(
        spark,
        {"2024-01-05": 2.0, "2024-01-08": NAN, "2024-01-09": 0.0, "2024-01-10": None},
    )
    dates = [
        day("2024-01-04"),
        day("2024-01-05"),
        day("2024-01-08"),
        day("2024-02-08"),
        None,
    ]
    rows = [(d, 1, "A", "BUY", 10) for d in dates] + [(dates[1], 1, "a", "BUY", 10)]
    priced_df = portfolio.value_trades_as_of(trades(spark, rows), prices_df).select(
        "price_age_days", "total_trade_amount"
    )
    assert_same_rows(priced_df, [(0, 20.0), (3, 20.0), (30, 0.0), *[(None, None)] * 3])


def test_holdings_are_valued_in_quarters_without_trades_until_closed(spark):
    prices_df = create_prices_df(
        spark, {"2024-01-05": 2.0, "2024-08-01": 3.0, "2024-12-31": None}
    )
    rows = [
        (day("2023-06-01"), 1, "A", "BUY", 10),
        (day("2024-12-31"), 1, "A", "SELL", 10),
        (day("2024-05-01"), 2, "A", "SELL", 4),
        (day("2024-10-01"), 2, "UNLISTED", "BUY", 1),
        (day("2025-01-01"), 3, "A", "BUY", 1),
    ]
    expected = [
        (1, day("2024-03-31"), 1, 0, 20.0, 0.0),
        (1, day("2024-09-30"), 1, 0, 30.0, 0.0),
        (2, day("2024-09-30"), 1, 0, 0.0, 12.0),
        (2, day("2024-12-31"), 2, 1, 0.0, 12.0),
    ]
    assert_same_rows(
        portfolio.compute_quarter_end_values(trades(spark, rows), prices_df), expected
    )


def test_realized_gains_match_per_share_fifo_reference(spark):
    rng = random.Random(6)
    prices = {
        day("2023-12-25")
        + datetime.timedelta(n): Decimal(rng.randint(0, 99_999)) / 10_000
        for n in range(15)
    }
    dates = [*prices, day("2024-06-01"), None]
    customers = [1, 1, 2, 3, 4, None]
    rows = [
        (
            rng.choice(dates),
            rng.choice(customers),
            "A",
            rng.choice(["BUY", "SELL", "buy"]),
            rng.randint(-1, 4),
        )
        for _ in range(400)
    ]
    share_dates = defaultdict(list)
    for trade_date, customer, _, side, quantity in rows:
        if trade_date in prices and customer:
            share_dates[customer, side] += [trade_date] * quantity
    matches = defaultdict(list)
    for customer in range(1, 5):
        for buy_date, sell_date in zip(
            sorted(share_dates[customer, "BUY"]), sorted(share_dates[customer, "SELL"])
        ):
            cost = prices[buy_date]
            proceeds = prices[sell_date]
            matches[customer, "A", max(buy_date, sell_date).year].append(
                (1, cost, proceeds, proceeds - cost)
            )

    prices_df = create_prices_df(
        spark, {str(price_date): float(price) for price_date, price in prices.items()}
    )
    expected = [(*key, *map(sum, zip(*pairs))) for key, pairs in matches.items()]
    assert_same_rows(
        portfolio.compute_realized_gains(trades(spark, rows), prices_df), expected
    )
