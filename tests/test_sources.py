import re
import uuid
from itertools import cycle
from types import SimpleNamespace

import pytest

from tests.helpers import (
    assert_same_rows,
    column,
    day,
    create_df,
    collect_rows,
    collect_values,
)
from tradeloom import schemas
from tradeloom.session import run_concurrently
from tradeloom.sources import csv_files, files
from tradeloom.sources.loads import KeyedTable, LoadFolder
from tradeloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from tradeloom.sources.stores import FolderStore, JdbcStore, publish


def test_csv_round_trip_preserves_special_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#x",
        "NaN",
        "Café 𝔈",
    ]
    df = create_df(
        spark,
        "id bigint, text string, x double",
        [(2**62 + i, text, i / 7) for i, text in enumerate(texts)],
    )
    assert_same_rows(publish(FolderStore(spark, str(tmp_path), "csv"), "texts", df), df)


def test_csv_round_trip_preserves_trailing_carriage_return(spark, tmp_path):
    df = create_df(spark, "id int, text string", [(1, "ends\r"), (2, "\r")])
    assert_same_rows(publish(FolderStore(spark, str(tmp_path), "csv"), "texts", df), df)


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_folder_allows_mixed_line_endings_but_rejects_mismatched_headers(
    spark, tmp_path, multiline
):
    (tmp_path / "a.csv").write_bytes(b"name,n\nx,1\n")
    (tmp_path / "b.csv").write_bytes(b"name,n\r\ny,2\r\n")
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), multiline=multiline),
        [("x", 1), ("y", 2)],
    )
    (tmp_path / "c.csv").write_bytes(b"n,name\n3,z\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv_as_strings(spark, str(tmp_path), multiline).collect()


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(
        b'\xef\xbb\xbfFlag,skipped,id,timestamp\r\nTRUE,x,77.0,2024-01-08\r\n1,x,"",\r\nno,x,NaN,\r\n'
    )
    schema = schemas.table(
        trade_date=schemas.DATE, id=schemas.BIGINT, flag=schemas.BOOLEAN
    )
    expected = [(day("2024-01-08"), 77, True), (None, None, True), (None, None, False)]
    assert collect_rows(csv_files.read_csv(spark, str(path), schema)) == expected


@pytest.mark.parametrize("task_bytes", ["2000", "128m"])
@pytest.mark.parametrize(
    "line_ends", [("\n", "\r\n"), ("\r\n", "\n")], ids=["LF first", "CRLF first"]
)
@pytest.mark.parametrize("multiline", [None, False])
def test_csv_rows_are_independent_of_partition_size(
    spark, configure, tmp_path, task_bytes, line_ends, multiline
):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    raw_to_parsed = {
        "Retail": "Retail",
        "": None,
        '""': "",
        '5" disk': '5" disk',
        '"a ""b"", c"': 'a "b", c',
    }
    if multiline is None:
        raw_to_parsed |= {'"two\nlines"': "two\nlines", '"cr\r\nlf"': "cr\r\nlf"}
    rows = list(zip(range(4_000), cycle(raw_to_parsed)))
    lines = [
        f"id,text{line_ends[0]}",
        *(f"{n},{text}{line_ends[n // 2_000]}" for n, text in rows),
        line_ends[1],
    ]
    (tmp_path / "t.csv").write_bytes("".join(lines).encode())
    schema = schemas.table(id=schemas.BIGINT, text=schemas.STRING)
    df = csv_files.read_csv(spark, str(tmp_path / "t.csv"), schema, multiline=multiline)
    assert_same_rows(df, [(n, raw_to_parsed[text]) for n, text in rows])
    assert (df.rdd.getNumPartitions() > 1) == (
        multiline is False and task_bytes == "2000"
    )


def test_multiline_defaults_to_session_config(spark, tiny_tasks, configure, tmp_path):
    (tmp_path / "numbers.csv").write_text("\n".join(["id", *map(str, range(4_000))]))
    configure(csv_files.MULTILINE_SETTING, "false")
    assert FolderStore(spark, str(tmp_path)).read("numbers").rdd.getNumPartitions() > 1
    assert (
        FolderStore(spark, str(tmp_path), multiline=True)
        .read("numbers")
        .rdd.getNumPartitions()
        == 1
    )


def test_csv_output_is_split_for_parallel_reads(
    spark, tiny_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 1_000)
    df = create_df(
        spark,
        "id bigint, text string",
        [(n, "two\nlines" if n % 50 == 0 else None) for n in range(4_000)],
    )
    stored_df = publish(
        FolderStore(spark, str(tmp_path), "csv"), "large", df.coalesce(1)
    )
    assert stored_df.rdd.getNumPartitions() == 4
    assert_same_rows(stored_df, df)


@pytest.mark.parametrize("multiline", [True, False])
def test_missing_row_seq_is_assigned_in_path_order(
    spark, tiny_tasks, tmp_path, multiline
):
    (tmp_path / "encoded_trades.csv").mkdir()
    for name, ids in {"a": range(1, 3), "b": range(3, 8), "c": range(8, 2_000)}.items():
        (tmp_path / "encoded_trades.csv" / f"{name}.csv").write_text(
            "\n".join(["transaction_id", *map(str, ids)])
        )
    schema = schemas.table(
        **schemas.select_column_types(
            schemas.ENCODED_TRADES, "row_seq", "transaction_id"
        )
    )
    numbered_df = FolderStore(spark, str(tmp_path), multiline=multiline).read(
        "encoded_trades", schema
    )
    assert_same_rows(numbered_df, [(n, n) for n in range(1, 2_000)])


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1,2.5,x\n,,\n")
    assert csv_files.read_csv(spark, str(tmp_path / "t.csv")).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_read_csv_raises_on_invalid_value_or_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\nC-77\n")
    with pytest.raises(Exception, match="C-77"):
        csv_files.read_csv(
            spark, str(tmp_path / "t.csv"), schemas.table(id=schemas.BIGINT)
        ).collect()
    with pytest.raises(ValueError, match="lacks"):
        csv_files.read_csv(spark, str(tmp_path / "t.csv"), schemas.TRADES)


def test_missing_file_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderStore(spark, str(tmp_path)).read("trades")
    empty_df = csv_files.read_csv(
        spark, str(tmp_path / "trades.csv"), schemas.TRADES, missing_ok=True
    )
    assert (empty_df.schema, empty_df.count()) == (schemas.TRADES, 0)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_rejects_overwriting_its_input_table(spark, tmp_path, file_format):
    store = FolderStore(spark, str(tmp_path / "my données"), file_format)
    stored_df = publish(store, "numbers", spark.range(3))
    with pytest.raises(ValueError, match="is an input"):
        store.replace("numbers", stored_df.filter("id > 0"))
    for _ in range(2):
        assert publish(store, "copy", stored_df).count() == 3


def test_price_columns_come_from_the_header(spark, tmp_path):
    (tmp_path / "daily_trade_prices.csv").write_text("date,ABC,XYZ\n2024-01-08,1.5,\n")
    prices_df = FolderStore(spark, str(tmp_path)).read("daily_trade_prices")
    assert (prices_df.columns, collect_rows(prices_df)) == (
        ["price_date", "abc", "xyz"],
        [(day("2024-01-08"), 1.5, None)],
    )


def test_export_uses_timestamped_name_and_skips_empty_results(spark, tmp_path):
    assert csv_files.export_result(spark.range(0), str(tmp_path)) is None
    assert not list(tmp_path.iterdir())
    path = csv_files.export_result(
        spark.sql("SELECT 1 AS n, 2 AS N, array(3) AS a, NULL AS v"),
        str(tmp_path),
        "top",
    )
    assert re.search(r"/top_\d{8}_\d{6}_", path)
    exported_df = csv_files.read_csv(spark, path)
    assert (exported_df.columns, collect_rows(exported_df)) == (
        ["n", "N__2", "a", "v"],
        [(1, 2, "[3]", None)],
    )


def test_jdbc_table_is_replaced_and_read_in_parallel(spark):
    # Use an embedded database in the test JVM.
    store = JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
    assert not store.exists("trades")
    store.replace("trades", spark.range(5))
    rows = [(None, "no id", None), *((n, f" x{n} ", n % 2 == 0) for n in range(30))]
    stored_df = publish(
        store,
        "trades",
        create_df(spark, "transaction_id bigint, note string, `a & b` boolean", rows),
    )
    assert stored_df.rdd.getNumPartitions() == 3
    assert_same_rows(stored_df, rows)


def test_failed_jdbc_write_raises(spark):
    with pytest.raises(Exception, match="not found"):
        JdbcStore(spark, "jdbc:derby:memory:absent").replace("trades", spark.range(1))


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/tradeloom/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_scratch_scope_deletes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(outer_df, "inside")]
        )
        result_df = publish(
            FolderStore(spark, new_scratch_path(spark, "result")), "result", scoped_df
        )
    assert not files.exists(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == result_df.count() == 3


def test_repeated_load_overwrites_and_uncommitted_load_is_ignored(
    spark, configure, tmp_path
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = LoadFolder(spark, str(tmp_path))
    for load_id, values in [(0, [1]), (1, [99]), (1, [2]), (2, [3])]:
        table.write(load_id, column(spark, "int", values))
    (tmp_path / "load=2" / "_SUCCESS").unlink()
    assert sorted(collect_values(table.read(), "x")) == [1, 2]
    table.start_afresh(column(spark, "int", [7]))
    assert collect_values(spark.read.parquet(str(tmp_path)), "x") == [7]


@pytest.mark.parametrize("compact_after", [1, 2, 99])
def test_merge_replaces_all_rows_with_matching_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after=compact_after)
    table.start_with(
        create_df(
            spark,
            "k int, v string",
            [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "n")],
        )
    )
    for load_id, rows in enumerate(
        [[(1, "first"), (3, "new")], [(1, None)], [(None, "keyless")]]
    ):
        table.merge(load_id, create_df(spark, "k int, v string", rows))
    assert_same_rows(
        table.read(), [(1, None), (2, "c"), (2, "c"), (3, "new"), (None, "keyless")]
    )
    assert_same_rows(
        table.read(before=1),
        [(1, "first"), (2, "c"), (2, "c"), (3, "new"), (None, "n")],
    )


@pytest.mark.parametrize("compact_after", [1, 99])
def test_merge_keeps_highest_version_regardless_of_load_order(
    spark, as_if_large, tmp_path, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), ["k"], version="v", compact_after=compact_after
    )
    for load_id, rows in enumerate([[(1, 9), (2, 1)], [(1, 5), (2, 2)]]):
        table.merge(load_id, create_df(spark, "k int, v int", rows))
    assert_same_rows(table.read(), [(1, 9), (2, 2)])
