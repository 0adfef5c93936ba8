"""Tests that each query with a SQL equivalent matches DuckDB on typical, edge-case and empty tables."""

import random
import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_sql
from tradeloom import schemas
from tradeloom.cli import available_queries

QUERIES = available_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# Non-nullable columns for each table.
NON_NULL_COLUMNS = {
    "trades": {"transaction_id"},
    "daily_trade_prices": {"price_date"},
    "dim_customer": {"customer_key"},
    "dim_date": {"date_key", "calendar_date"},
    "dim_stock": {"stock_key", "stock_ticker"},
    "trade_file_lines": set(schemas.TRADE_FILE_LINES.names),
    "trade_messages": {"message_id", "shard_no", "sent_at"},
    "encoded_trades": {"row_seq"},
    "saved_label_lookup": set(schemas.SAVED_LABEL_LOOKUP.names),
    "saved_one_hot_lookup": set(schemas.SAVED_ONE_HOT_LOOKUP.names),
    "analyst_requests": {"request_id"},
}
# Synthetic strings that exercise quoting and escaping in CSV, JSON, SQL literals and column names.
EDGE_CASE_TEXTS = [
    "",
    " ",
    'a,"b"',
    "two\nlines",
    "it's \\ ${x}",
    "`dot.ted`",
    "ÉNERGIE 𝔈",
]
# Lookups with duplicate values and codes, inverted flags, an unparseable list, case variants that map to the same
# column, an indicator column missing from the table, and omitted columns.
EDGE_CASE_LOOKUPS = {
    "saved_label_lookup": [
        (
            "stock_ticker",
            "['STK003', 'STK001', 'STK003', 'STK005', 'STK007']",
            "[5, 0, 9, 5]",
        ),
        ("day_name", "unreadable", "[0]"),
        ("is_holiday", "[True, False]", "[0, 1]"),
    ],
    "saved_one_hot_lookup": [
        (
            "transaction_type",
            "transaction_type_SELL,transaction_type_buy,transaction_type_BUY",
        ),
        ("customer_account_type", "customer_account_type_Retail"),
        ("stock_sector", "stock_sector_Transport,stock_sector_Finance"),
    ],
}


def _inject_edge_cases(table_name, rows, rng):
    if table_name in EDGE_CASE_LOOKUPS:
        return [dict(zip(rows[0], row)) for row in EDGE_CASE_LOOKUPS[table_name]]
    key_column = next(iter(rows[0]))
    max_key = max(row[key_column] for row in rows)
    for offset, row in enumerate(
        rng.sample(rows, len(rows) // 10) if isinstance(max_key, int) else [], 1
    ):
        rows.append(
            dict(row)
            if table_name == "trades"
            else row | {key_column: max_key + offset}
        )
    for row in rows:
        for field, value in row.items():
            if field in NON_NULL_COLUMNS[table_name]:
                continue
            if rng.random() < 0.05 or field == "stk020":
                row[field] = None
            elif (
                field == "customer_id"
                and table_name != "dim_customer"
                and rng.random() < 0.3
            ):
                row[field] = 77
            elif isinstance(value, str) and rng.random() < 0.03:
                row[field] = rng.choice(EDGE_CASE_TEXTS)
            elif isinstance(value, float) and rng.random() < 0.03:
                row[field] = float("nan")
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def tables_dir(request, small_dir, tmp_path_factory):
    if request.param == "ordinary":
        return small_dir
    output_dir = tmp_path_factory.mktemp(request.param)
    rng = random.Random(7)
    for name in NON_NULL_COLUMNS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if request.param == "awkward":
            table = pa.Table.from_pylist(
                _inject_edge_cases(name, table.to_pylist(), rng), table.schema
            )
        elif not name.startswith("saved_"):
            table = table.slice(0, 0)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Yield a future per selected query. Queries run concurrently because one alone would leave most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(lambda query=query: query(spark, tables_dir).toArrow())
            for name, query in QUERIES.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, tables_dir, name):
    result, (expected_columns, expected_rows) = results[name].result(), run_sql(
        tables_dir, SQL_BY_QUERY[name]
    )
    assert result.column_names == expected_columns
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected_rows)
