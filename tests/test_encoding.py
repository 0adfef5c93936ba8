from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tests.helpers import (
    assert_same_rows,
    column,
    day,
    create_df,
    get_physical_plan,
    collect_rows,
    small_vocabulary,
    collect_values,
)
from tradeloom import schemas
from tradeloom.operators import audits, encoding, lookups
from tradeloom.operators.filters import Selection
from tradeloom.operators.vocabulary import (
    Label,
    fit_vocabulary,
    build_ordinal_labels,
    build_first_seen_vocab,
    build_sorted_vocab,
)
from tradeloom.plans.encoding import encode_batch, final_table_path, fit_observed_labels
from tradeloom.queries.dashboard import latest_trades
from tradeloom.queries.encoding import (
    encode_batch_trades,
    fit_label_lookup,
    fit_one_hot_lookup,
)
from tradeloom.queries.inputs import load_merged_rows
from tradeloom.sources.stores import FolderStore
from tradeloom.streaming.consumers import EncodedTradesSink

TRADE = {
    "transaction_id": 1,
    "trade_date": day("2024-01-08"),
    "customer_id": 7,
    "stock_ticker": "STK002",
    "transaction_type": "SELL",
    "quantity": 5.0,
    "average_trade_size": 1.5,
    "customer_account_type": "Retail",
    "day_name": "Monday",
    "is_weekend": False,
    "is_holiday": True,
    "stock_liquidity_tier": "Mid",
    "stock_sector": "Energy",
    "stock_industry": "Oil & Gas",
    "stock_price": 2.0,
    "total_trade_amount": 10.0,
}


def trades(spark, *overrides):
    return create_df(
        spark, schemas.MERGED_TRADES, [TRADE | override for override in overrides]
    )


@pytest.mark.parametrize("size", [3, 500], ids=["map literal", "join"])
def test_label_encode_and_decode(spark, size):
    labels = {
        "x": [
            *build_ordinal_labels({"x": [f"v{n}" for n in range(size)]})["x"],
            Label("v2", 999),
            Label("late", 0),
        ]
    }
    df = column(spark, "string", ["v2", "v0", "V0", None])
    assert_same_rows(encoding.label_encode(df, labels), [(2,), (0,), (-1,), (-1,)])
    assert_same_rows(
        encoding.label_encode(df, labels, unknown=None), [(2,), (0,), (None,), (None,)]
    )
    decoded_df = encoding.label_decode(column(spark, "int", [2, 0, -1, None]), labels)
    assert_same_rows(decoded_df, [("v2",), ("v0",), ("-1",), (None,)])


def test_one_hot_columns_are_sorted_and_all_false_for_null(spark):
    df = column(spark, "string", ["b", None, "a"])
    encoded_df = encoding.encode(df, fit_vocabulary(df, orders={}, groups=["x"]))
    assert (encoded_df.columns, collect_rows(encoded_df)) == (
        ["x_a", "x_b"],
        [(False, True), (False, False), (True, False)],
    )


def test_unseen_category_adds_no_column(spark):
    vocabulary = small_vocabulary()
    encoded_df = encoding.encode(
        trades(spark, {"stock_sector": "Transport"}), vocabulary
    )
    assert encoding.indicator_columns(encoded_df) == vocabulary.indicator_columns
    assert collect_values(
        encoded_df, "stock_sector_consumer OR stock_sector_energy"
    ) == [False]
    assert collect_values(encoding.decode(encoded_df, vocabulary), "stock_sector") == [
        "Consumer"
    ]
    assert collect_values(
        encoding.decode(encoded_df, vocabulary, default="Unknown"), "stock_sector"
    ) == ["Unknown"]


def test_one_hot_columns_can_match_existing_schema(spark):
    target_columns = [
        "stock_industry_Oil & Gas",
        "stock_sector_finance",
        "TRANSACTION_TYPE_SELL",
    ]
    encoded_df = encoding.encode(
        trades(spark, {}), small_vocabulary(), columns=target_columns
    )
    assert (encoded_df.columns[12:], collect_rows(encoded_df)[0][12:]) == (
        target_columns,
        (True, False, True),
    )


def test_one_hot_decode_uses_first_true_indicator_and_treats_missing_as_false(spark):
    df = create_df(
        spark,
        "transaction_type_buy boolean, transaction_type_sell boolean",
        [(True, True), (None, True)],
    )
    decoded_df = encoding.one_hot_decode(
        df, small_vocabulary().indicators | {"stock_industry": []}
    )
    assert collect_rows(decoded_df) == [
        ("BUY", "Retail", "Consumer", None),
        ("SELL", "Retail", "Consumer", None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_categories_round_trip_through_storage(spark, tmp_path, file_format):
    sides = [
        "BUY",
        "buy",
        "Buy",
        "BUY ",
        "",
        "a,b",
        "a.b",
        "a_b",
        "${x}`",
        'say "hi"\n',
    ]
    merged_df = trades(spark, *({"transaction_type": side} for side in sides))
    merged_df = merged_df.selectExpr("monotonically_increasing_id() AS row_seq", "*")
    vocabulary = fit_vocabulary(merged_df)
    store = FolderStore(spark, str(tmp_path), file_format)
    lookups.save_vocabulary(spark, store, vocabulary)
    store.replace("encoded_trades", encoding.encode(merged_df, vocabulary))
    assert lookups.load_vocabulary(store) == vocabulary
    assert store.read("encoded_trades").filter("transaction_type_buy").count() == 1
    assert_same_rows(
        encoding.decode(store.read("encoded_trades"), vocabulary), merged_df
    )


def test_external_table_and_lookups_are_decoded_in_file_order(spark, tmp_path):
    header = "transaction_id,timestamp,customer_id,stock_ticker,quantity,average_trade_size,day_name,is_weekend"
    header += ",is_holiday,stock_liquidity_tier,stock_price,total_trade_amount"
    indicators = "stock_industry_Lending,stock_industry_Food & Drink"
    tables = {
        "encoded_trades": [
            f"{header},{indicators}",
            "9,,,0,,,,,,,,,True,False",
            "3,,,1.0,,,,,,,,,False,True",
        ],
        "saved_label_lookup": [
            "Column Name,Original Value,Encoded Value",
            "stock_ticker,\"['A', 'B']\",\"[0, 1]\"",
        ],
        "saved_one_hot_lookup": [
            "original_column,new_columns",
            f'stock_industry,"{indicators}"',
        ],
    }
    for name, lines in tables.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    latest_df = latest_trades(spark, str(tmp_path), Selection())
    actual_df = latest_df.select(
        "sort_position", "transaction_id", "stock_ticker", "stock_industry"
    )
    assert_same_rows(actual_df, [(1, 3, "B", "Food & Drink"), (2, 9, "A", "Lending")])


def test_batch_encoder_saves_lookups_and_table_for_streaming(
    spark, small_dir, tmp_path
):
    encoded_df = encode_batch_trades(spark, small_dir, str(tmp_path))
    output = FolderStore(spark, str(tmp_path))
    vocabulary = lookups.load_vocabulary(output)
    assert vocabulary == fit_vocabulary(load_merged_rows(spark, small_dir))
    parsed_vocab = lookups.parse_lookups(
        output.read("saved_label_lookup"), output.read("saved_one_hot_lookup")
    )
    assert parsed_vocab.labels == vocabulary.labels
    sink_df = EncodedTradesSink(spark, final_table_path(output), vocabulary).read()
    assert (
        sink_df.columns[-len(vocabulary.indicator_columns) :]
        == vocabulary.indicator_columns
    )
    assert sink_df.count() == encoded_df.count()


def test_high_cardinality_column_gets_one_indicator_per_category(spark):
    vocabulary = fit_vocabulary(
        spark.range(5_000).selectExpr("string(id) AS x"), orders={}, groups=["x"]
    )
    assert len(vocabulary.indicator_columns) == 5_000


def test_high_cardinality_labels_are_fitted_saved_and_applied_as_dataframes(
    spark, small_dir, tmp_path
):
    output = FolderStore(spark, str(tmp_path))
    dates_df = FolderStore(spark, small_dir).read("dim_date")
    trades_df = spark.range(250_000).selectExpr(
        "id AS transaction_id", "date(NULL) AS trade_date"
    )
    trades_df = trades_df.selectExpr(
        "*", "format_string('T%06d', transaction_id) AS stock_ticker"
    )
    codes_df = fit_observed_labels(trades_df, dates_df, output)
    assert (
        codes_df.inputFiles()
        and codes_df.filter("original_value = format_string('T%06d', code)").count()
        == 250_000
    )

    output.replace(
        "saved_one_hot_lookup", create_df(spark, schemas.SAVED_ONE_HOT_LOOKUP, [])
    )
    labels = {"stock_ticker": lookups.load_vocabulary(output).labels["stock_ticker"]}
    assert isinstance(labels["stock_ticker"], DataFrame)
    encoded_df = encoding.label_encode(trades_df, labels)
    assert encoded_df.filter("stock_ticker = transaction_id").count() == 250_000
    assert encoding.label_decode(encoded_df, labels).exceptAll(trades_df).isEmpty()
    assert encoding.get_candidate_codes(
        labels["stock_ticker"], ["T200000", "other", "-1"]
    ) == [-1, 200_000]


def test_labels_are_broadcast_only_below_size_threshold(
    spark, as_if_large, monkeypatch
):
    labels = build_ordinal_labels({"x": [str(n) for n in range(500)]})
    df = spark.range(600).selectExpr("string(id) AS x")
    assert "BroadcastHashJoin" in get_physical_plan(encoding.label_encode(df, labels))
    monkeypatch.setattr(encoding, "SMALL_TABLE_BYTES", 100)
    encoded_df = encoding.label_encode(df, labels)
    assert "BroadcastHashJoin" not in get_physical_plan(encoded_df)
    assert sorted(collect_values(encoded_df, "x")) == [-1] * 100 + list(range(500))


def test_refit_updates_lookups_but_raises_if_encoded_rows_exist(
    spark, small_dir, tmp_path
):
    lookup_store = FolderStore(spark, str(tmp_path / "unused"), "csv")
    lookups.save_vocabulary(spark, lookup_store, small_vocabulary())
    ticker_count = (
        fit_label_lookup(spark, small_dir, lookup_store.root)
        .filter("label_column = 'stock_ticker'")
        .count()
    )
    indicator_count = sum(
        collect_values(
            fit_one_hot_lookup(spark, small_dir, lookup_store.root), "indicator_count"
        )
    )
    refitted = lookups.load_vocabulary(lookup_store)
    assert (
        len(refitted.labels["stock_ticker"]),
        sum(map(len, refitted.indicators.values())),
    ) == (ticker_count, indicator_count)

    encoded_store = FolderStore(spark, str(tmp_path / "in use"))
    encode_batch(trades(spark, {}), small_vocabulary(), encoded_store)
    for refit in (fit_label_lookup, fit_one_hot_lookup):
        with pytest.raises(ValueError, match="relabel"):
            refit(spark, small_dir, encoded_store.root)
    assert lookups.load_vocabulary(encoded_store) == small_vocabulary()


def test_extend_vocabulary_appends_to_existing_entries(spark):
    vocabulary = small_vocabulary()
    vocabulary = replace(
        vocabulary,
        labels=vocabulary.labels
        | {"stock_ticker": [Label("B", 7), Label("A", 2)], "day_name": []},
    )
    unseen = [
        ("stock_ticker", "Z"),
        ("stock_ticker", "C"),
        ("day_name", "Sunday"),
        ("transaction_type", "buy"),
    ]
    unseen += [("stock_sector", "FINANCE"), ("stock_sector", "Finance")]
    extended = lookups.extend_vocabulary(
        vocabulary, create_df(spark, "column_name string, unseen_value string", unseen)
    )
    assert extended.labels["stock_ticker"] == [("B", 7), ("A", 2), ("C", 8), ("Z", 9)]
    assert extended.labels["day_name"] == [("Sunday", 0)]
    assert extended.indicators["transaction_type"][2:] == [
        ("transaction_type_buy", "transaction_type_buy__2")
    ]
    assert [
        indicator.column for indicator in extended.indicators["stock_sector"][2:]
    ] == [
        "stock_sector_finance__2",
        "stock_sector_finance",
    ]


def test_lookup_serialization_round_trips(spark):
    vocabulary = small_vocabulary()
    labels = vocabulary.labels | build_ordinal_labels(
        {"stock_ticker": ["it's", 'a, "b"]', "back\\slash", "", "two\nlines"]}
    )
    lookup_dfs = lookups.build_label_lookup(
        spark, labels
    ), lookups.build_one_hot_lookup(spark, vocabulary.indicators)
    parsed_vocab = lookups.parse_lookups(*lookup_dfs)
    assert (parsed_vocab.labels, parsed_vocab.indicators) == (
        labels,
        vocabulary.indicators,
    )


def test_expand_label_lookup_skips_unpaired_items_and_malformed_lists(spark):
    lookup_rows = [
        ("more values", """['a', "b'c", 'a', 'd']""", "[0, 1, -2]"),
        ("more codes", "[False]", "[0, 1]"),
        ("empty", "[]", "[]"),
        ("unclosed", "['a', 'b", "[0, 1]"),
        ("no list", "a, b", "[0, 1]"),
        ("bad codes", "['a']", "[x]"),
    ]
    expected = [
        ("more values", 0, "a", 0),
        ("more values", 1, "b'c", 1),
        ("more values", 2, "a", -2),
    ]
    expanded_df = lookups.expand_label_lookup(
        create_df(spark, schemas.SAVED_LABEL_LOOKUP, lookup_rows)
    )
    assert_same_rows(expanded_df, [*expected, ("more codes", 0, "False", 0)])


def test_expand_one_hot_lookup_splits_on_every_comma(spark):
    lookup_df = create_df(
        spark,
        schemas.SAVED_ONE_HOT_LOOKUP,
        [("g", "g_A & B, g_c,g_g_d"), ("empty", "")],
    )
    assert collect_values(
        lookups.expand_one_hot_lookup(lookup_df), "original_value"
    ) == ["A & B", " g_c", "g_d"]


def test_builds_vocabularies_in_sorted_and_first_seen_order(spark):
    df = create_df(
        spark, "id int, x string", [(3, "a"), (1, "b"), (1, "Z"), (9, "b"), (0, None)]
    )
    assert_same_rows(build_sorted_vocab(df, "x"), [("Z", 0), ("a", 1), ("b", 2)])
    assert_same_rows(
        build_first_seen_vocab(df, "x", "id"), [("Z", 0), ("b", 1), ("a", 2)]
    )


def test_round_trip_audit_compares_rows_with_duplicate_ids_independently(spark):
    merged_df = trades(
        spark,
        {},
        {"stock_ticker": "STK099"},
        {"stock_ticker": "STK099"},
        {"transaction_type": None},
    )
    expected = [
        (1, "stock_ticker", "STK099", None, 2),
        (1, "transaction_type", None, "BUY", 1),
    ]
    assert_same_rows(
        audits.find_round_trip_mismatches(merged_df, small_vocabulary()), expected
    )


def test_reconcile_rows_counts_duplicates(spark):
    before_df = column(spark, "int", [1, 1, 2, None, 3])
    after_df = column(spark, "int", [1, 2, None, 4])
    expected = [
        (1, 2, 1, 1, 0),
        (2, 1, 1, 0, 0),
        (None, 1, 1, 0, 0),
        (3, 1, 0, 1, 0),
        (4, 0, 1, 0, 1),
    ]
    assert_same_rows(audits.reconcile_rows(before_df, after_df, ["x"]), expected)
