"""Tests that physical plans scale to large tables, covering column pruning, predicate pushdown and shuffles."""

import re

import pytest

from tests.helpers import assert_same_rows, day, get_physical_plan
from tradeloom.cli import available_queries
from tradeloom.operators.filters import Selection
from tradeloom.operators.messages import parse_messages, select_trades
from tradeloom.operators.trade_lines import select_valid_lines, validate_lines
from tradeloom.operators.upserts import get_latest_per_key
from tradeloom.queries.inputs import load_merged_rows
from tradeloom.sources.stores import FolderStore
from tradeloom.sources.tables import load_table

QUERIES = available_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("volume_by_ticker", "stock_ticker:int,quantity:double"),
        ("trades_by_holiday", "is_holiday:int"),
        ("active_customers", "transaction_id:bigint,customer_id:bigint"),
        ("approx_heavy_customers", "customer_id:bigint"),
    ],
)
def test_query_prunes_unused_columns(spark, small_dir, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        QUERIES[name](spark, small_dir)
    )


def test_date_and_ticker_filters_are_pushed_down(spark, small_dir):
    def get_pushed_filters(df):
        return re.search(r"PushedFilters: \[(.*)\]", get_physical_plan(df))[1]

    assert "GreaterThanOrEqual(trade_date,2023-01-01)" in get_pushed_filters(
        QUERIES["amount_by_ticker"](spark, small_dir)
    )
    assert "GreaterThanOrEqual(trade_date,2023-01-01)" in get_pushed_filters(
        QUERIES["latest_trades"](spark, small_dir)
    )
    two_tickers = Selection(tickers=["STK001", "STK003"])
    assert "In(stock_ticker, [0,2])" in get_pushed_filters(
        QUERIES["trades_by_side"](spark, small_dir, two_tickers)
    )


@pytest.mark.parametrize(
    "name", ["latest_trades", "trades_by_side", "liquidity_distribution"]
)
def test_selection_is_pushed_down_as_encoded_column_and_partition_filters(
    spark, small_dir, tmp_path, name
):
    source_store = FolderStore(spark, small_dir)
    target_store = FolderStore(spark, str(tmp_path))
    for table in ("encoded_trades", "saved_label_lookup", "saved_one_hot_lookup"):
        target_store.replace(table, source_store.read(table))
    selection = Selection(
        ["STK001", "STK003"],
        ["Technology"],
        ["Retail"],
        day("2024-03-15"),
        day("2024-06-02"),
    )
    result = QUERIES[name](spark, target_store.root, selection)
    pushed_filters = re.search(r"PushedFilters: \[(.*)\]", get_physical_plan(result))[1]
    for predicate in (
        "In(stock_ticker, [0,2])",
        "(stock_sector_technology,true)",
        "(customer_account_type_retail,true)",
    ):
        assert predicate in pushed_filters
    assert re.search(
        r"PartitionFilters: \[[^]]*trade_month#\d+ >= 2024-03-01",
        get_physical_plan(result),
    )
    assert_same_rows(result, QUERIES[name](spark, small_dir, selection))


def test_duplicate_detection_shuffles_only_on_ids_and_digests(spark, small_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)",
        get_physical_plan(QUERIES["duplicate_transactions"](spark, small_dir)),
    )
    assert {
        name.partition("#")[0] for keys in shuffle_keys for name in keys.split(", ")
    } == {"transaction_id", "_digest"}


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("amount_by_liquidity_and_side", 1),
        ("top_customers", 1),
        ("latest_trades", 0),
        ("dashboard_cube", 2),
        ("reconcile_round_trip", 1),
        ("price_trades_as_of", 1),
        ("running_positions", 2),
        ("realized_gains_fifo", 2),
        ("quarter_end_portfolio_value", 4),
        ("parse_trade_messages", 0),
        ("infer_file_schemas", 1),
    ],
)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_python_udfs(
    spark, small_dir, name, most_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_merging_shuffles_trades_at_most_once(spark, small_dir, as_if_large):
    plan = get_physical_plan(load_merged_rows(spark, small_dir))
    assert (plan.count("SortMergeJoin"), count_shuffles(plan)) == (1, 2)


def test_top_n_per_key_applies_group_limit_before_shuffle(spark, small_dir):
    trades_df = load_table(spark, small_dir, "trades")
    latest_df = get_latest_per_key(trades_df, ["customer_id"], ["quantity"])
    for df in (QUERIES["top_customers_per_ticker"](spark, small_dir), latest_df):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(df))


def test_filter_does_not_duplicate_parsing_expressions(spark, small_dir):
    large_trades_df = select_trades(
        parse_messages(load_table(spark, small_dir, "trade_messages"))
    ).filter("quantity > 5")
    assert get_physical_plan(large_trades_df).count('{"items":[') == 1
    valid_df = select_valid_lines(
        validate_lines(load_table(spark, small_dir, "trade_file_lines"))
    )
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1
