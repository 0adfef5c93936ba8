import random
from itertools import accumulate

import pytest

from tests.helpers import (
    assert_same_rows,
    column,
    create_df,
    collect_rows,
    collect_values,
)
from tradeloom.operators import ordering


def test_running_total_continues_across_range_partitions(spark, as_if_large):
    rng = random.Random(5)
    weights = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in [("hot", 900), ("a", 3), (None, 400)]
    }
    expected = [
        (k, i, w, total)
        for k, ws in weights.items()
        for i, (w, total) in enumerate(zip(ws, accumulate(ws)))
    ]
    df = create_df(
        spark,
        "k string, at int, w bigint",
        rng.sample([row[:3] for row in expected], len(expected)),
    )
    assert_same_rows(
        ordering.add_running_total(df, ["k"], ["at"], "w", "total"), expected
    )


def test_rows_are_numbered_without_gaps(spark, as_if_large):
    numbered_df = ordering.add_row_numbers(spark.range(0, 3_000, 3), ["id"])
    assert_same_rows(numbered_df, [(3 * i, i + 1) for i in range(1_000)])


@pytest.mark.parametrize(
    "expected", [["-3", "2", "07", "7", "10"], ["10", "2", "x"], ["10", "2", "9" * 20]]
)
def test_ids_sort_numerically_only_if_all_are_integers(spark, expected):
    sorted_df = ordering.sort_numeric_ids(
        column(spark, "string", reversed(expected)), "x"
    )
    assert collect_values(sorted_df.orderBy("sort_position"), "x") == expected


def test_numeric_or_lexicographic_order_is_chosen_per_group(spark):
    df = create_df(
        spark,
        "k string, x string",
        [("a", "10"), ("a", "2"), ("b", "10"), ("b", "2"), ("b", "x")],
    )
    expected = [
        ("a", "2", 1),
        ("a", "10", 2),
        ("b", "10", 1),
        ("b", "2", 2),
        ("b", "x", 3),
    ]
    assert_same_rows(ordering.sort_numeric_ids(df, "x", ["k"]), expected)


def test_missing_categories_do_not_shift_sort_positions(spark):
    sorted_df = ordering.sort_by_category(
        column(spark, "string", ["?", "c", "a"]), "x", ["a", "b", "c"]
    )
    assert collect_rows(sorted_df) == [("a", 1), ("c", 3), ("?", None)]


@pytest.mark.parametrize("positions", [[0, 2, 500], [3, 19_999, 20_000], [50_000], []])
def test_selects_rows_by_position(spark, positions):
    df = spark.range(20_000).selectExpr("100000 - 3 * id AS seq", "id")
    expected = [
        (pos, 100_000 - 3 * (19_999 - pos), 19_999 - pos)
        for pos in positions
        if pos < 20_000
    ]
    assert_same_rows(ordering.select_rows_by_position(df, "seq", positions), expected)
