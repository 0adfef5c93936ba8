"""Tests for sketch error bounds and model quality thresholds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import NAN, assert_same_rows, create_df, collect_rows, run_sql
from tradeloom import schemas
from tradeloom.operators import models, sketches
from tradeloom.queries import estimates
from tradeloom.queries.reports import TRANSACTIONS_SQL
from tradeloom.sources.tables import load_table


def assert_rank_error(values, p, estimate):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_approx_outlier_fences_follow_iqr_rule(spark, medium_dir):
    trades_pdf = load_table(spark, medium_dir, "trades").toPandas()
    fences = collect_rows(estimates.approx_outlier_fences(spark, medium_dir))
    assert [row[0] for row in fences] == list(schemas.TRADE_MEASURES)
    for name, count, q1, median, q3, lower, upper, outliers, needs_log in fences:
        values = trades_pdf[name].dropna()
        for p, estimate in [(0.25, q1), (0.5, median), (0.75, q3)]:
            assert_rank_error(values, p, estimate)
        assert (count, lower, upper) == (
            len(values),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert (outliers, needs_log) == (
            ((values < lower) | (values > upper)).sum(),
            outliers > len(trades_pdf) / 10,
        )


def test_fences_are_null_when_all_values_are_missing(spark):
    fences_df = sketches.approx_fences(
        create_df(spark, "x double", [(NAN,), (None,)]), ["x"]
    )
    assert collect_rows(fences_df) == [("x", 0, None, None, None, None, None, 0, False)]


def test_approx_percentiles_when_group_exceeds_sketch_capacity(spark):
    values = np.random.default_rng(8).lognormal(size=120_000)
    df = create_df(
        spark,
        "k int, x double",
        [(1, value) for value in values] + [(1, NAN), (2, None)],
    )
    ((_, count, minimum, median, p99, maximum),) = collect_rows(
        sketches.approx_percentiles(df, ["k"], "x", {"a": 0.5, "b": 0.99})
    )
    assert (count, minimum, maximum) == (len(values), values.min(), values.max())
    assert_rank_error(values, 0.5, median)
    assert_rank_error(values, 0.99, p99)


def test_approx_amount_percentiles_are_within_error_bounds(spark, medium_dir):
    amounts = defaultdict(list)
    sql = f"SELECT stock_ticker, date_trunc('month', trade_date)::DATE, total_trade_amount FROM ({TRANSACTIONS_SQL})"
    for row in run_sql(medium_dir, sql)[1]:
        if None not in row:
            amounts[row[:2]].append(row[2])
    for ticker, month, count, *statistics in collect_rows(
        estimates.approx_amount_percentiles(spark, medium_dir)
    ):
        values = amounts.pop((ticker, month))
        assert (count, statistics[0], statistics[-1]) == (
            len(values),
            min(values),
            max(values),
        )
        assert statistics == sorted(statistics)
        for p, estimate in zip([0.25, 0.5, 0.75, 0.99], statistics[1:]):
            assert_rank_error(values, p, estimate)
    assert not amounts


def test_approx_distinct_customers_are_within_error_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = """
        SELECT stock_ticker, date_trunc('month', trade_date)::DATE AS month, count(*), count(DISTINCT customer_id)
        FROM trades WHERE customer_id IS NOT NULL AND stock_ticker IS NOT NULL AND trade_date IS NOT NULL
        GROUP BY CUBE (stock_ticker, month)"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(data_dir, sql)[1]}
    for ticker, month, count, estimate in collect_rows(
        estimates.approx_distinct_customers(spark, data_dir)
    ):
        trade_count, customer_count = exact_counts.pop((ticker, month))
        assert count == trade_count and abs(estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )
    assert not exact_counts


@pytest.mark.parametrize("size", [0, 5, 600_000])
def test_approx_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large, size
):
    key = "CASE id % 6 WHEN 0 THEN 77 WHEN 1 THEN NULL WHEN 2 THEN bigint(sqrt(id % 30011)) ELSE id + 4000000000 END"
    df = spark.range(size, numPartitions=6).selectExpr(f"{key} AS k")
    exact = Counter(row[0] for row in collect_rows(df.dropna()))
    approx = {
        key: (count, total)
        for key, count, total in collect_rows(sketches.approx_heavy_hitters(df, "k"))
    }
    assert {
        key for key, count in exact.items() if count >= 0.001 * size * 5 / 6
    } <= approx.keys()
    for key, (count, total) in approx.items():
        assert (
            total == exact.total()
            and exact[key] >= 0.0005 * total
            and abs(count - exact[key]) <= 0.0005 * total
        )


def test_trade_size_model_matches_numpy_least_squares(spark, medium_dir):
    trades_pdf = (
        load_table(spark, medium_dir, "encoded_trades").toPandas().query("quantity > 0")
    )
    features = (
        trades_pdf.iloc[:, len(schemas.ENCODED_TRADES) :].eq(True).to_numpy(dtype=int)
    )
    design = np.column_stack([np.ones(len(trades_pdf)), features])
    log_sizes = np.log(trades_pdf.quantity.to_numpy())
    groups = defaultdict(list)
    for bits, log_size, fitted in zip(
        features, log_sizes, design @ np.linalg.lstsq(design, log_sizes)[0]
    ):
        groups["".join(map(str, bits))].append((log_size, fitted))
    expected = [
        (bits, len(pairs), *np.mean(pairs, axis=0).tolist())
        for bits, pairs in groups.items()
    ]
    assert_same_rows(estimates.fit_trade_size_model(spark, medium_dir), expected)


def test_trade_size_model_handles_collinear_features(spark):
    schema = "quantity double, transaction_type_buy boolean, transaction_type_sell boolean, stock_sector_x boolean"
    rows = [
        (np.e, True, None, False),
        (np.e**3, False, True, False),
        (NAN, True, True, True),
        (0.0, True, True, True),
    ]
    assert_same_rows(
        models.fit_trade_size(create_df(spark, schema, rows)),
        [("100", 1, 1.0, 1.0), ("010", 1, 3.0, 3.0)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_account_type_model_meets_balanced_accuracy_threshold_on_test_split(
    spark, data_root, scale
):
    test_pdf = (
        estimates.predict_account_type(spark, f"{data_root}/{scale}")
        .where("split_role = 'test'")
        .toPandas()
    )
    recalls = (
        (test_pdf.predicted_type == test_pdf.known_type)
        .groupby(test_pdf.known_type)
        .mean()
    )
    assert len(recalls) == 2 and recalls.mean() >= 0.7


def test_scores_are_independent_of_test_labels_and_partitioning(spark, medium_dir):
    scored_df = estimates.predict_account_type(spark, medium_dir)
    trades_df, customers_df = (
        load_table(spark, medium_dir, name) for name in ("trades", "dim_customer")
    )
    relabel_expr = (
        "if(customer_id % 5 = 0, 'Institutional', account_type) AS account_type"
    )
    relabelled_df = customers_df.selectExpr("customer_id", relabel_expr)
    rescored_df = models.predict_account_types(trades_df.repartition(7), relabelled_df)
    columns = ["customer_id", "institutional_score"]
    assert sorted(collect_rows(rescored_df.select(columns))) == sorted(
        collect_rows(scored_df.select(columns))
    )


@pytest.mark.parametrize("types", [[], ["Retail"], ["Retail", "Institutional"]])
def test_scores_every_customer_despite_missing_features_and_labels(spark, types):
    quantities = {1: 5, 2: 900, 3: None, None: 1}
    rows = [
        {"customer_id": n, "quantity": quantity, "average_trade_size": NAN}
        for n, quantity in quantities.items()
    ]
    labels = [*enumerate(types, 1), (3, "Retail"), (3, "Institutional")]
    customers_df = create_df(spark, "customer_id bigint, account_type string", labels)
    scored = sorted(
        collect_rows(
            models.predict_account_types(
                create_df(spark, schemas.TRADES, rows), customers_df
            )
        )
    )
    assert (
        len(scored) == 3
        and all(0 <= row[3] <= 1 for row in scored)
        and scored[2][1:3] == (None, "unlabelled")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_are_numbered_by_size(spark, data_root, scale):
    segments_pdf = estimates.segment_customers(spark, f"{data_root}/{scale}").toPandas()
    points = np.column_stack(
        [
            np.log(segments_pdf.trade_count),
            np.log(segments_pdf.mean_quantity),
            segments_pdf.buy_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments_pdf.segment_no.to_numpy() - 1
    distances = (
        (
            points[:, None]
            - np.array([points[labels == s].mean(axis=0) for s in range(5)])
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)


def test_segments_are_independent_of_partitioning(spark, medium_dir):
    trades_df = load_table(spark, medium_dir, "trades")
    assert_same_rows(
        models.segment_customers(trades_df.repartition(5, "quantity")),
        models.segment_customers(trades_df),
    )


def test_identical_customers_share_one_segment(spark):
    rows = [{"customer_id": n, "quantity": 5} for n in (1, 2, None)] + [
        {"customer_id": 3, "quantity": 0}
    ]
    segments_df = models.segment_customers(create_df(spark, schemas.TRADES, rows))
    assert_same_rows(segments_df, [(n, 1, 5.0, 0.0, 1) for n in (1, 2)])
