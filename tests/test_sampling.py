import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tradeloom.operators import sampling
from tradeloom.queries import merging
from tradeloom.sources.scratch import materialize
from tradeloom.sources.stores import FolderStore


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (10, 0), (30, 2), (50, 2), (70, 4), (10_000, 500)]
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, size, expected):
    sample_df, remainder_df = sampling.split_exact(spark.range(size))
    assert (sample_df.count(), remainder_df.count()) == (expected, size - expected)


def test_sample_size_is_exact_when_search_needs_multiple_iterations(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SORTED_TICKETS", 1)
    assert sampling.split_exact(spark.range(40_000), fraction=0.3)[0].count() == 12_000


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(2_000).selectExpr(
        "id % 700 AS a", "if(id % 3 = 0, NULL, 'x') AS b"
    )
    sampled_rows = sorted(collect_rows(sampling.split_exact(df)[0]), key=str)
    assert_same_rows(
        sampling.split_exact(df.orderBy("b", "a").repartition(5))[0], sampled_rows
    )
    assert (
        sorted(collect_rows(sampling.split_exact(df, seed=1)[0]), key=str)
        != sampled_rows
    )


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(75_000).selectExpr("if(id % 3 = 0, NULL, id) AS x")
    marked_df = sampling.mark_sample(df)
    assert_same_rows(marked_df.groupBy("x").count(), df.groupBy("x").count())
    assert marked_df.filter("sampled").count() == 3_750
    assert marked_df.filter("sampled AND x IS NULL").count() == pytest.approx(
        1_250, rel=0.12
    )


def test_heavily_duplicated_rows_are_distributed_across_partitions(spark):
    marked_df = sampling.mark_sample(spark.range(400_000).selectExpr("77 AS x"))
    assert (
        max(collect_values(marked_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 100_000
    )


def test_only_duplicates_spanning_both_splits_are_materialized(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df, _: materialized_dfs.append(df) or materialize(df, "gathered"),
    )
    marked_df = sampling.mark_sample(
        spark.range(20_200).selectExpr("id % 20000 AS x", "'wide' AS y")
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(marked_df)
    split_duplicates_df = (
        marked_df.groupBy("x")
        .agg(F.count_distinct("sampled").alias("routes"))
        .filter("routes = 2")
    )
    assert 0 < split_duplicates_df.count() == materialized_dfs[0].count() < 50


def test_union_matches_columns_by_name(spark):
    union_df = sampling.union_batch_stream(
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "b int, a int", [(2, 1)]),
    )
    assert collect_rows(union_df) == [(1, 2), (1, 2)]


def test_union_of_batch_and_stream_routes_matches_merged_table(
    spark, small_dir, tmp_path
):
    routed_df = merging.split_batch_and_stream(spark, small_dir, str(tmp_path))
    assert_matches_sql(routed_df.drop("route"), small_dir, merging.INTEGRATE_TRADES_SQL)
    output_store = FolderStore(spark, str(tmp_path))
    assert (
        output_store.read("stream_rows").count()
        == routed_df.filter("route = 'stream'").count()
        == round(routed_df.count() / 20)
    )
    batch_df = output_store.read("batch_rows")
    tickers = sorted(set(collect_values(batch_df, "stock_ticker")) - {None})
    assert (
        collect_values(
            output_store.read("batch_tickers").orderBy("code"), "original_value"
        )
        == tickers
    )
    day_names = [
        name
        for name in dict.fromkeys(
            collect_values(batch_df.orderBy("transaction_id", "day_name"), "day_name")
        )
        if name
    ]
    assert (
        collect_values(
            output_store.read("batch_day_names").orderBy("code"), "original_value"
        )
        == day_names
    )
