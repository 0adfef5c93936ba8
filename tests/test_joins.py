import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    day,
    create_df,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tradeloom import schemas
from tradeloom.operators.audits import compute_integration_coverage
from tradeloom.operators.integration import integrate_trades, unpivot_prices
from tradeloom.operators.joins import hot_keys, join_on, lookup_join
from tradeloom.queries import merging
from tradeloom.sources.tables import RawTables

MONDAY = day("2024-01-08")
TUESDAY = day("2024-01-09")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 77 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return spark.range(0, 12_000, numPartitions=24).selectExpr(f"{key_expr} AS k")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how, null_safe):
    dim_df = create_df(
        spark,
        "k bigint, v string",
        [(77, "a"), (77, "b"), (None, "n"), (2, "c"), (-1, "unused")],
    )
    salted_df = lookup_join(skewed, dim_df, ["k"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, join_on(skewed, dim_df, ["k"], how, null_safe))


@pytest.mark.parametrize("in_one_partition", [False, True])
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, skewed, in_one_partition
):
    fact_df = (
        skewed.selectExpr("k", "monotonically_increasing_id() AS id").coalesce(1)
        if in_one_partition
        else skewed
    )
    joined_df = lookup_join(
        fact_df, spark.range(12_000).selectExpr("id AS k", "id AS v"), ["k"]
    )
    assert (
        max(collect_values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 12_000 / 4
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_fact_table_prunes_large_dimension_with_semi_join(spark, how, null_safe):
    fact_df = create_df(spark, "k bigint", [(1,), (1,), (None,), (-5,)])
    dim_df = spark.range(2_000_000).selectExpr("nullif(id, 0) AS k", "id AS v")
    joined_df = lookup_join(fact_df, dim_df, ["k"], how, null_safe=null_safe)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", get_physical_plan(joined_df))
    assert_same_rows(
        joined_df, join_on(fact_df, dim_df.filter("v < 9"), ["k"], how, null_safe)
    )


def test_hot_keys_are_detected_when_size_is_overestimated(spark):
    filtered_df = (
        spark.range(2_000_000)
        .filter("id % 1000 = 0")
        .selectExpr("if(id % 3 = 0, 77, id) AS k")
    )
    assert collect_values(hot_keys(filtered_df, ["k"]), "k") == [77]


def test_uniform_distribution_has_no_hot_keys(spark):
    assert hot_keys(spark.range(10_000), ["id"]) is None


@pytest.fixture
def tables(spark):
    trades = [
        (1, MONDAY, 7, "STK001", "BUY", 10, NAN, 0.0),
        (2, TUESDAY, 8, "STK001", "SELL", 10, 1.0, 0.0),
        (3, MONDAY, None, "stk001", "BUY", None, 1.0, 0.0),
    ]
    customers = [
        (1, 7, "Retail", None),
        (2, 7, "Institutional", None),
        (3, None, "Nobody", None),
    ]
    return RawTables(
        create_df(spark, schemas.TRADES, trades),
        create_df(
            spark, "price_date date, stk001 double, stk002 double", [(MONDAY, 2.5, NAN)]
        ),
        create_df(spark, schemas.DIM_CUSTOMER, customers),
        create_df(
            spark, schemas.DIM_DATE, [{"calendar_date": MONDAY, "day_name": "Monday"}]
        ),
        create_df(
            spark, schemas.DIM_STOCK, [{"stock_ticker": "STK001", "sector": "Energy"}]
        ),
    )


def test_unpivot_keeps_missing_prices(tables):
    assert collect_rows(unpivot_prices(tables.daily_trade_prices)) == [
        (MONDAY, "STK001", 2.5),
        (MONDAY, "STK002", None),
    ]


def test_duplicate_join_keys_fan_out_and_unmatched_trades_are_kept(tables):
    merged_df = integrate_trades(tables)
    assert merged_df.schema.simpleString() == schemas.MERGED_TRADES.simpleString()
    columns = [
        "transaction_id",
        "average_trade_size",
        "customer_account_type",
        "day_name",
        "stock_sector",
    ]
    expected = [
        (1, None, "Retail", "Monday", "Energy", 25.0),
        (1, None, "Institutional", "Monday", "Energy", 25.0),
        (2, 1.0, None, None, "Energy", None),
        (3, 1.0, None, "Monday", None, None),
    ]
    assert_same_rows(merged_df.select(*columns, "total_trade_amount"), expected)


def test_null_safe_join_matches_null_keys(tables):
    null_key_df = integrate_trades(tables, null_safe=True).filter("transaction_id = 3")
    assert collect_values(null_key_df, "customer_account_type") == ["Nobody"]


def test_coverage_accounts_for_every_trade(tables):
    tables_with_duplicates = replace(tables, trades=tables.trades.union(tables.trades))
    expected = [
        ("customer", 2, 2, 0, 2, 2),
        ("date", 0, 2, 4, 0, 0),
        ("stock", 0, 2, 4, 0, 0),
        ("price", 0, 4, 2, 0, 0),
    ]
    assert_same_rows(compute_integration_coverage(tables_with_duplicates), expected)


def test_merged_table_matches_sql_when_customers_are_too_large_to_broadcast(
    spark, as_if_large, small_dir
):
    assert_matches_sql(
        merging.integrate_trades(spark, small_dir),
        small_dir,
        merging.INTEGRATE_TRADES_SQL,
    )
