"""Test helpers for building small tables and comparing results regardless of row order."""

import datetime
import json
import math
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.operators.vocabulary import (
    Indicator,
    Vocabulary,
    build_ordinal_labels,
    normalize_indicator_name,
)
from tradeloom.sources.small import create_local_df

NAN = float("nan")


def day(text):
    return datetime.date.fromisoformat(text)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(
        spark,
        [[r.get(n) for n in schema.names] if isinstance(r, dict) else r for r in rows],
        schema,
    )


def column(spark, data_type, values):
    """Create a DataFrame with the single column ``x``."""
    return create_df(spark, f"x {data_type}", [(value,) for value in values])


def write_parquet(path, schema, rows):
    """Write dicts to a single Parquet file without using Spark."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_rows(df):
    return list(zip(*(values.to_pylist() for values in df.toArrow().columns)))


def collect_values(df, expression):
    return [row[0] for row in collect_rows(df.selectExpr(expression))]


def _row_sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [float(f"{v:.9g}") for v in row if isinstance(v, float)],
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_rows(r), key=_row_sort_key)
        for r in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            if Path(f"{data_dir}/{name}.parquet").is_file():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.execute(sql)
        return [field[0] for field in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    column_names, rows = run_sql(data_dir, sql)
    assert df.columns == column_names
    assert_same_rows(df, rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(spark, action):
    """Run ``action`` and return the number of shuffle records and bytes written."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages_desc():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, jvm.java.util.ArrayList())
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_desc()), -1)
    action()
    new_stages = list(
        takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages_desc())
    )
    return sum(s.shuffleWriteRecords() for s in new_stages), sum(
        s.shuffleWriteBytes() for s in new_stages
    )


def small_vocabulary():
    labels = {
        "stock_ticker": ["STK001", "STK002"],
        "day_name": ["Monday", "Tuesday"],
        "is_weekend": ["False", "True"],
        "is_holiday": ["False", "True"],
    }
    groups = {
        "transaction_type": ["BUY", "SELL"],
        "customer_account_type": ["Retail"],
        "stock_sector": ["Consumer", "Energy"],
        "stock_industry": ["Oil & Gas"],
    }
    names = {
        group: [f"{group}_{value}" for value in values]
        for group, values in groups.items()
    }
    indicators = {
        group: [
            Indicator(name, normalize_indicator_name(name)) for name in names[group]
        ]
        for group in groups
    }
    return Vocabulary(build_ordinal_labels(labels), indicators)


def make_message(
    message_id, payload=None, shard_no=0, sent_at="2024-12-01 10:15", **trade
):
    """Build a topic message row. ``payload`` defaults to the ``trade`` fields serialised as JSON."""
    sent_ts = datetime.datetime.fromisoformat(sent_at)
    return {
        "message_id": message_id,
        "shard_no": shard_no,
        "sent_at": sent_ts,
        "payload": payload or json.dumps(trade),
    }
