"""Test that tracing joins counts to rows without shuffling every row. All test data is synthetic."""

import json
from collections import Counter

import pytest

from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    measure_shuffle,
    small_vocabulary,
)
from tradeloom import schemas
from tradeloom.operators import joins
from tradeloom.operators.encoding import encode
from tradeloom.operators.lookups import save_vocabulary
from tradeloom.plans.daily import DailyRun
from tradeloom.plans.tracing import trace_transactions
from tradeloom.sources.stores import FolderStore


def test_trace_shuffles_only_ids_and_duplicate_or_streamed_rows(
    spark, as_if_large, tmp_path, monkeypatch
):
    # On a table this small, hot key sampling would pick up every id.
    monkeypatch.setattr(joins, "hot_keys", lambda *_: None)

    def make_trades(ids):
        return create_df(
            spark, schemas.MERGED_TRADES, [{"transaction_id": key} for key in ids]
        )

    ids_by_stage = {
        "raw": [*range(3_000), 7, None],
        "merged": [*range(3_000), 8, 8, None, None],
        "final": [*range(1, 3_001), 9],
    }
    streamed_ids = [5, 8, 8, -1]
    store = FolderStore(spark, str(tmp_path))
    vocabulary = small_vocabulary()
    run = DailyRun(store, store)
    save_vocabulary(spark, store.as_csv(), vocabulary)
    store.replace("trades", make_trades(ids_by_stage["raw"]))
    store.replace("merged_trades", make_trades(ids_by_stage["merged"]))
    store.replace(
        "encoded_trades",
        encode(
            make_trades(ids_by_stage["final"]),
            vocabulary,
            columns=schemas.STANDARD_INDICATORS,
        ),
    )
    run._send(make_trades(streamed_ids))
    (tmp_path / "progress.json").write_text(
        json.dumps({"run_id": "monday", "finished": ["publish"]})
    )

    traced_rows = []
    shuffled_row_count, _ = measure_shuffle(
        spark, lambda: traced_rows.extend(collect_rows(trace_transactions(run)))
    )

    counts = Counter(
        (stage, key) for stage, keys in ids_by_stage.items() for key in keys
    )
    expected = [
        (stage, key, counts[stage, key], streamed_ids.count(key))
        for stage, key in counts.elements()
    ]
    assert_same_rows([(*row[:2], *row[-2:]) for row in traced_rows], expected)
    assert shuffled_row_count < 1.1 * len(traced_rows)


@pytest.mark.parametrize(
    ("null_safe", "cells"), [(False, 1 << 21), (True, 1 << 21), (True, 2)]
)
def test_sparse_lookup_matches_left_join_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, null_safe, cells
):
    monkeypatch.setattr(joins, "_FILTER_CELLS", cells)
    fact_df = create_df(
        spark,
        "at int, k bigint",
        list(enumerate([*range(500), *[7] * 300, None, None])),
    )
    dimension_df = create_df(
        spark,
        "k bigint, v string",
        [*((k, "a") for k in range(0, 900, 7)), (14, "b"), (None, "c")],
    )
    joined_df = joins.sparse_lookup_join(fact_df, dimension_df, ["k"], null_safe)
    assert_same_rows(
        joined_df, joins.join_on(fact_df, dimension_df, ["k"], "left", null_safe)
    )
