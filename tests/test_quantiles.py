"""Tests that every exact quantile strategy matches NumPy."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests.helpers import NAN, assert_same_rows, column, create_df
from tradeloom.operators import quantiles
from tradeloom.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_quantiles_interpolate_and_ignore_missing_values(spark):
    df = column(spark, "double", [1.0, 2.0, 4.0, 10.0, None, NAN])
    assert compute_column_quantiles(df, ["x"], [0.25, 0.5, 0.75]) == {
        "x": [1.75, 3.0, 5.5]
    }


@pytest.mark.parametrize(
    "task_values",
    [1_000_000, 2_000, 20],
    ids=["one task", "bracketed", "bracketed and ranked"],
)
def test_column_quantiles_are_exact(spark, as_if_large, monkeypatch, task_values):
    rank_values_spy = Mock(wraps=quantiles.rank_values)
    monkeypatch.setattr(quantiles, "rank_values", rank_values_spy)
    rng, size = np.random.default_rng(1), 60_001
    data = {
        "spread": rng.lognormal(5, 2, size),
        "sorted": np.sort(rng.normal(size=size)),
        "tied": rng.integers(0, 4, size).astype(float),
        "hot": np.where(rng.random(size) < 0.34, 7.0, rng.normal(7, 1e-9, size)),
        "sparse": np.where(np.arange(size) % 9_000 == 0, rng.random(size), NAN),
        "blank": np.full(size, NAN),
    }
    df = create_df(
        spark, ", ".join(f"{name} double" for name in data), list(zip(*data.values()))
    )
    result = compute_column_quantiles(df, list(data), PROBABILITIES, task_values)
    assert result.pop("blank") is None
    assert rank_values_spy.called == (task_values == 20)
    for name, values in result.items():
        assert values == pytest.approx(
            np.nanquantile(data[name], PROBABILITIES), rel=1e-14, abs=0
        )


@pytest.mark.parametrize(
    "task_values", [1_000_000, 50], ids=["no heavy group", "heavy groups"]
)
def test_group_quantiles_are_exact(spark, as_if_large, task_values):
    rng = np.random.default_rng(2)
    groups = {
        key: rng.integers(-50, 50, rng.integers(1, 12)).astype(float)
        for key in range(100)
    }
    groups |= {
        777: rng.normal(size=3_000),
        888: np.full(500, 3.0),
        None: rng.integers(0, 90, 400).astype(float),
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (777, NAN),
        (999, None),
    ]
    probabilities_by_name = {f"p{i}": p for i, p in enumerate(PROBABILITIES)}
    result = compute_group_quantiles(
        create_df(spark, "k bigint, x double", rows),
        ["k"],
        "x",
        probabilities_by_name,
        task_values,
    )
    assert_same_rows(
        result,
        [
            (k, len(v), *np.quantile(v, PROBABILITIES).tolist())
            for k, v in groups.items()
        ],
    )
