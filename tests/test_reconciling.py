"""Tests that table reconciliation shuffles only potentially mismatched rows. All test data is synthetic."""

from tests.helpers import (
    NAN,
    assert_same_rows,
    create_df,
    collect_rows,
    measure_shuffle,
)
from tradeloom.operators.audits import reconcile_rows
from tradeloom.sources.scratch import materialize


def stored(spark, rows):
    return materialize(
        create_df(spark, "kind string, a double, b double", rows).coalesce(1),
        "compared-rows",
    )


def test_sparse_differences_are_detected_without_full_shuffle(spark):
    matching_rows = [("equal", float(i), 1.0) for i in range(20_000)]
    expected_rows = [
        ("null moved", None, 1.0),
        ("swapped", 1.0, 2.0),
        ("swapped", 3.0, 4.0),
        ("alike", NAN, -0.0),
    ]
    actual_rows = [
        ("null moved", 1.0, None),
        ("swapped", 1.0, 4.0),
        ("swapped", 3.0, 2.0),
        ("alike", None, 0.0),
    ]
    expected_df = stored(
        spark, [*matching_rows, *expected_rows, *[(None, 1.0, 1.0)] * 2]
    )
    actual_df = stored(
        spark, [*actual_rows, *[(None, 2.0, 1.0)] * 2, *matching_rows[1:]]
    )

    result = []
    shuffled_rows, _ = measure_shuffle(
        spark,
        lambda: result.extend(
            collect_rows(reconcile_rows(expected_df, actual_df, ["kind"]))
        ),
    )

    mismatched_groups = [
        ("null moved", 1, 1, 1, 1),
        ("swapped", 2, 2, 2, 2),
        (None, 2, 2, 2, 2),
    ]
    assert_same_rows(
        result,
        [("equal", 20_000, 19_999, 1, 0), ("alike", 1, 1, 0, 0), *mismatched_groups],
    )
    assert shuffled_rows < 10_000


def test_tables_with_widespread_differences_are_compared_row_by_row(spark):
    expected_df, actual_df = (
        spark.range(start, start + 50_000).selectExpr("id % 2 AS odd", "id")
        for start in (0, 30_000)
    )
    counts = (25_000, 25_000, 15_000, 15_000)
    assert_same_rows(
        reconcile_rows(expected_df, actual_df, ["odd"]), [(0, *counts), (1, *counts)]
    )
