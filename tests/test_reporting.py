import uuid
from decimal import Decimal

import pytest

from tests.helpers import (
    NAN,
    assert_same_rows,
    day,
    create_df,
    collect_rows,
    collect_values,
)
from tradeloom import schemas
from tradeloom.operators import dashboard, reports
from tradeloom.operators.filters import Selection, filter_equals
from tradeloom.queries import encoding as encoding_queries
from tradeloom.queries import reports as report_queries
from tradeloom.queries.dashboard import load_dashboard_table
from tradeloom.queries.inputs import load_standard_encoded
from tradeloom.sources.stores import FolderStore


@pytest.fixture
def encoded(spark, small_dir):
    schema = load_standard_encoded(spark, small_dir).schema
    return lambda *rows: create_df(spark, schema, rows)


def compute_totals(df):
    return reports.select_trade_measures(reports.build_transactions_view(df))


def test_active_customers_require_more_than_ten_transactions(encoded):
    rows = (
        [{"customer_id": 1, "transaction_id": 5}] * 10
        + [{"customer_id": 1}]
        + [{"transaction_id": 5}] * 11
    )
    assert collect_rows(reports.active_customers(compute_totals(encoded(*rows)))) == [
        (None, 11)
    ]


def test_amounts_are_summed_exactly_before_rounding_to_cents(encoded):
    amounts = [1e15, 1.005, -1e15, NAN, None]
    report_df = reports.amount_by_liquidity_and_side(
        compute_totals(encoded(*({"total_trade_amount": x} for x in amounts)))
    )
    assert collect_rows(report_df) == [(None, "Unknown", Decimal("1.01"), 1)]


def test_top_tickers_breaks_ties_by_ticker_and_sorts_null_sums_last(encoded):
    rows = [
        {"stock_ticker": code, "quantity": q}
        for code, q in [(0, NAN), (2, 5.0), (1, 5.0), (-1, 5.0), (3, -1.0)]
    ]
    ranked_df = reports.top_tickers(compute_totals(encoded(*rows)), k=5)
    assert collect_values(ranked_df.orderBy("sort_position"), "stock_ticker") == [
        None,
        "STK002",
        "STK003",
        "STK004",
        "STK001",
    ]


def test_charts_drop_null_group_and_show_null_sums_as_zero(encoded):
    dashboard_df = dashboard.build_dashboard_table(
        encoded({"stock_ticker": 0}, {"stock_ticker": -1, "total_trade_amount": 0.0})
    )
    assert collect_rows(dashboard.amount_by_ticker(dashboard_df)) == [("STK001", 0.0)]
    assert collect_rows(dashboard.amount_by_day_type(dashboard_df)) == [
        ("Regular Day", 0.0, None)
    ]


def test_price_trend_ratio_is_null_after_missing_month(encoded):
    prices = {"2024-01-05": 2.0, "2024-02-05": 3.0, "2024-04-05": 9.0}
    dashboard_df = dashboard.build_dashboard_table(
        encoded(*({"trade_date": day(d), "stock_price": p} for d, p in prices.items()))
    )
    assert collect_values(
        dashboard.sector_price_trend(dashboard_df).orderBy("trade_month"), "month_ratio"
    ) == [None, 1.5, None]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [1, 2, 3, 4]),
        (
            Selection(sectors=["a filter on a column that the table lacks"]),
            [1, 2, 3, 4],
        ),
        (Selection(tickers=["A", "it's"]), [1, 4]),
        (Selection(start=day("2024-03-15")), [2]),
        (Selection(start=day("2024-03-14"), end=day("2024-03-15")), [1, 2]),
        (Selection(start=day("2024-03-15"), end=day("2024-03-14")), []),
    ],
)
def test_selection_filters_rows(spark, selection, expected):
    rows = [
        (1, "A", "2024-03-14"),
        (2, "a", "2024-03-15 23:59:00"),
        (3, None, None),
        (4, "A", "not a day"),
    ]
    df = create_df(spark, "id int, stock_ticker string, trade_date string", rows)
    assert collect_values(selection.apply(df), "id") == expected


def test_filter_equals_matches_values_and_nulls(encoded):
    df = encoded(
        {"transaction_id": 1, "is_holiday": 1},
        {"transaction_id": 1},
        {"transaction_id": 2},
    )
    assert filter_equals(df, transaction_id=1).count() == 2
    assert filter_equals(df, transaction_id=1, is_holiday=None).count() == 1


def test_ticker_filter_matches_codes_and_ignores_unknown_tickers(encoded):
    df = encoded({"stock_ticker": 0}, {"stock_ticker": 1}, {"stock_ticker": -1})
    filtered_df = dashboard.build_dashboard_table(
        df, Selection(tickers=["STK001", "STK000", "other"])
    )
    assert collect_values(filtered_df, "stock_ticker") == ["STK001"]


def test_dashboard_reads_ids_as_strings_from_csv_with_only_required_columns(
    spark, tmp_path
):
    row = dict.fromkeys(
        schemas.build_encoded_schema("row_seq", *dashboard.SOURCE_COLUMNS).names, ""
    )
    row |= {
        "row_seq": "1",
        "customer_id": "C-77",
        "stock_ticker": "2.0",
        "day_name": "6.0",
        "is_holiday": "1",
    }
    row |= {
        "transaction_type_sell": "TRUE",
        "customer_account_type_retail": "1",
        "stock_sector_energy": "yes",
    }
    (tmp_path / "encoded_trades.csv").write_text(
        f"{','.join(row)}\n{','.join(row.values())}\n"
    )
    expected = (
        1,
        None,
        "C-77",
        "STK003",
        "SELL",
        "Retail",
        "Unknown",
        "Sunday",
        "Holiday",
        None,
        None,
    )
    assert collect_rows(load_dashboard_table(spark, str(tmp_path))) == [expected]


def test_transactions_view_includes_all_stored_columns(spark, small_dir):
    report_queries.publish_report_tables(spark, small_dir)
    assert set(FolderStore(spark, small_dir).read("encoded_trades").columns) < set(
        spark.table("transactions").columns
    )


def test_missing_input_raises_for_reports_but_returns_empty_display_table(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        report_queries.publish_report_tables(spark, str(tmp_path))
    display_df = encoding_queries.decode_for_display(spark, str(tmp_path))
    assert display_df.columns == schemas.DISPLAY_TRADES.names
    assert_same_rows(display_df, [])
