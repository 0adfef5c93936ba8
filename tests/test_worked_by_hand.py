"""Test chart and audit queries against hand-computed results, covering ties, nulls, NaN and boundary values."""

import pytest

from tests.helpers import (
    NAN,
    assert_same_rows,
    day,
    make_message,
    collect_rows,
    small_vocabulary,
    write_parquet,
)
from tradeloom import schemas
from tradeloom.operators.filters import Selection
from tradeloom.operators.lookups import save_vocabulary
from tradeloom.operators.messages import END_MARKER
from tradeloom.queries import audits, dashboard, portfolio
from tradeloom.sources.stores import FolderStore

VALUE_COLUMNS = """transaction_id trade_date customer_id stock_ticker quantity day_name is_holiday stock_price
    total_trade_amount"""
# The chart filters keep the first seven rows. The other three have too early a date, a null date or no account type.
TRADES = [
    (1, "2023-01-01", 10, 0, 1000.0, 6, 1, 2.0, 10.0, "buy retail energy"),
    (1, "2023-01-01", 10, 0, 1000.0, 6, 1, 2.0, 10.0, "buy retail energy"),
    (2, "2024-12-31", 2, 0, 1000.5, 1, 0, 8.0, 20.0, "sell retail energy finance"),
    (
        3,
        "2024-12-02",
        3,
        1,
        5000.0,
        0,
        0,
        NAN,
        NAN,
        "sell institutional retail finance",
    ),
    (
        3,
        "2024-12-02",
        3,
        1,
        5000.0,
        0,
        0,
        None,
        None,
        "sell institutional retail finance",
    ),
    (None, "2024-12-03", None, -1, 5001.0, -1, -1, 6.0, 50.0, "buy sell retail"),
    (None, "2024-12-03", 4, 0, NAN, None, None, 1.0, -8.0, "retail technology"),
    (1, "2022-12-31", 5, 1, 9000.0, 5, 1, 7.0, 3.0, "buy retail energy"),
    (6, None, 6, 1, 1.0, 0, 0, 7.0, -3.0, "buy retail energy"),
    (7, "2024-12-04", 7, None, 5001.0, 2, 0, 3.0, 100.0, "buy energy"),
]
EXPECTED = {
    dashboard.sector_price_filtered: [
        ("Energy", 4.0),
        ("Finance", None),
        ("Unknown", 6.0),
        ("Technology", 1.0),
    ],
    dashboard.trades_by_side: [("BUY", 3, 1), ("SELL", 3, 2), ("Unknown", 1, 3)],
    dashboard.activity_by_weekday: [
        ("Monday", 2, 1),
        ("Tuesday", 1, 2),
        ("Sunday", 2, 7),
    ],
    dashboard.trades_per_customer: [
        ("2", 1, 1),
        ("3", 2, 2),
        ("4", 1, 3),
        ("10", 2, 4),
    ],
    dashboard.top_customers: [(2, 20.0, 1), (10, 20.0, 2), (3, 0.0, 3), (4, -8.0, 4)],
    dashboard.avg_price_by_sector_and_side: [
        ("Energy", "BUY", 2.0),
        ("Energy", "SELL", 8.0),
        ("Finance", "SELL", None),
        ("Unknown", "BUY", 6.0),
        ("Technology", "Unknown", 1.0),
    ],
    dashboard.avg_amount_by_day_type: [("Holiday", 10.0), ("Regular Day", 62 / 3)],
    dashboard.amount_by_sector_and_day_type: [
        ("Energy", "Holiday", 20.0),
        ("Energy", "Regular Day", 20.0),
        ("Finance", "Regular Day", 0.0),
        ("Unknown", "Regular Day", 50.0),
        ("Technology", "Regular Day", -8.0),
    ],
    dashboard.amount_distribution_by_account_type: [
        ("Retail", 5, -8.0, 10.0, 10.0, 20.0, 50.0),
        ("Institutional", 0, None, None, None, None, None),
    ],
    dashboard.liquidity_distribution: [("Low", 3), ("Medium", 3), ("High", 1)],
    dashboard.top_customers_per_ticker: [
        ("STK001", 2, 20.0, 0.625, 1),
        ("STK001", 10, 20.0, 0.625, 2),
        ("STK001", 4, -8.0, -0.25, 3),
        ("STK002", 5, 3.0, None, 1),
        ("STK002", 6, -3.0, None, 2),
    ],
    audits.duplicate_transactions: [(1, 3, 2, 0, 7), (3, 2, 1, 3, 4)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    rows = []
    for row_seq, (*values, categories) in enumerate(TRADES):
        row = dict(
            zip(VALUE_COLUMNS.split(), values),
            row_seq=row_seq,
            trade_date=values[1] and day(values[1]),
        )
        rows.append(
            row
            | {
                name: name.rpartition("_")[2] in categories
                for name in schemas.STANDARD_INDICATORS
            }
        )
    write_parquet(
        folder / "encoded_trades.parquet", schemas.build_encoded_schema(), rows
    )
    messages = [
        make_message(1, transaction_id=1, stock_ticker="STK001"),
        make_message(2, END_MARKER),
        make_message(3, "heartbeat"),
    ]
    messages += [make_message(4, transaction_id=9, stock_ticker="NEW"), make_message(5)]
    write_parquet(folder / "trade_messages.parquet", schemas.TRADE_MESSAGES, messages)
    save_vocabulary(spark, FolderStore(spark, str(folder)), small_vocabulary())
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_top_customers_breaks_ties_by_customer_id(spark, data_dir):
    assert collect_rows(dashboard.top_customers(spark, data_dir, k=1)) == [(2, 20.0, 1)]
    top_customers_df = dashboard.top_customers_per_ticker(spark, data_dir, k=1)
    assert_same_rows(
        top_customers_df, [("STK001", 2, 20.0, 0.625, 1), ("STK002", 5, 3.0, None, 1)]
    )


def test_quartiles_are_interpolated(spark, data_dir):
    distribution_df = dashboard.amount_distribution_by_account_type(
        spark, data_dir, Selection(tickers=["STK001"])
    )
    assert collect_rows(distribution_df) == [("Retail", 4, -8.0, 5.5, 10.0, 12.5, 20.0)]


def test_cube_distinguishes_null_values_from_totals(spark, data_dir):
    cube_df = dashboard.dashboard_cube(spark, data_dir)
    assert cube_df.select("grouped_by").distinct().count() == 16
    expected = [
        ("0000", None, None, None, None, 10, 182.0, 4.5),
        ("0100", None, None, None, None, 2, 150.0, 4.5),
        ("0100", None, "STK001", None, None, 4, 32.0, 3.25),
        ("0100", None, "STK002", None, None, 4, 0.0, 7.0),
        ("1111", day("2024-12-01"), "STK002", "Finance", "Institutional", 2, 0.0, None),
        ("1111", day("2022-12-01"), "STK002", "Energy", "Retail", 1, 3.0, 7.0),
        ("1111", None, "STK002", "Energy", "Retail", 1, -3.0, 7.0),
    ]
    predicate = "grouped_by IN ('0000', '0100') OR grouped_by = '1111' AND stock_ticker = 'STK002'"
    assert_same_rows(cube_df.filter(predicate), expected)


def test_ticker_missing_from_lookup_is_null_only_in_final_stage(spark, data_dir):
    expected = [
        ("streamed", 3, 16, 2, 1),
        ("batch", 10, 21, 5, 1),
        ("final", 13, 21, 6, 3),
    ]
    assert_same_rows(audits.stage_counts(spark, data_dir), expected)


def test_holiday_trades_filters_on_holiday_code_one(spark, data_dir):
    holiday_df = audits.holiday_trades(spark, data_dir).select(
        "row_seq", "stock_ticker", "day_name", "stock_sector"
    )
    assert_same_rows(
        holiday_df,
        [
            (0, "STK001", "6", "Energy"),
            (1, "STK001", "6", "Energy"),
            (7, "STK002", "5", "Energy"),
        ],
    )


def test_running_positions_accumulate_by_trade_date_regardless_of_input_order(
    spark, tmp_path
):
    trades = [
        (7, "A", 3, "SELL", 30),
        (7, "A", 1, "BUY", 10),
        (7, "A", 1, "BUY", 10),
        (7, "A", 1, "SELL", -2),
    ]
    trades += [
        (7, "a", 2, "BUY", 1),
        (7, "A", 2, "buy", 99),
        (None, "A", 2, "BUY", 99),
        (7, "A", 2, "BUY", None),
    ]
    columns = [
        "customer_id",
        "stock_ticker",
        "trade_date",
        "transaction_type",
        "quantity",
    ]
    rows = [
        dict(zip(columns, trade), trade_date=day(f"2024-01-0{trade[2]}"))
        for trade in trades
    ]
    write_parquet(tmp_path / "trades.parquet", schemas.TRADES, rows)
    expected = [
        (7, "A", day("2024-01-01"), 20, -2, 22),
        (7, "A", day("2024-01-03"), 0, 30, -8),
    ]
    expected.append((7, "a", day("2024-01-02"), 1, 0, 1))
    assert_same_rows(portfolio.running_positions(spark, str(tmp_path)), expected)
