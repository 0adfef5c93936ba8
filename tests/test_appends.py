"""Test that compacting an append-only table rewrites its files without changing its rows."""

from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, day, get_file_mtimes, create_df
from tradeloom.sources import appends, files
from tradeloom.sources.appends import AppendTable, CompactionResult

LOADS = [
    [(1, day("2024-01-31"), " a "), (2, day("2024-02-01"), None), (3, None, "É")],
    [],
    [(1, day("2024-01-31"), " a "), (4, day("2024-02-29"), "b")],
    [(5, day("2024-01-02"), "late"), (6, day("2024-03-01"), "c")],
]


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "table"))


def append(table, *load_ids):
    for load_id in load_ids:
        table.append(
            load_id,
            create_df(
                table.spark, "id int, trade_date date, note string", LOADS[load_id]
            ).coalesce(1),
        )


def files_by_month(table):
    paths = [Path(name) for name in table.read().inputFiles()]
    return {
        month: [path for path in paths if path.parent.name == month]
        for month in {p.parent.name for p in paths}
    }


def test_compaction_writes_one_file_per_month_and_skips_unchanged_partitions(
    table, tmp_path
):
    append(table, 0, 1, 2)
    assert table.compact() == CompactionResult(
        rows_before=5, rows_after=5, files_before=3, files_after=3
    )
    files_before = files_by_month(table)
    append(table, 3)
    assert_same_rows(table.read(), sum(LOADS, []))

    assert table.compact().rows_after == 4
    files_after = files_by_month(table)
    assert_same_rows(table.read(), sum(LOADS, []))
    assert len(files_after) == len(list(tmp_path.rglob("*.parquet"))) == 4
    assert {
        month for month in files_before if files_before[month] != files_after[month]
    } == {"part=2024-01-01"}
    assert_same_rows(
        table.read(periods=[day("2024-01-01")]).select("id"), [(1,), (1,), (5,)]
    )


def test_recompacting_or_replaying_compacted_load_is_noop(table, tmp_path):
    append(table, 0, 1)
    table.compact()
    mtimes_before = get_file_mtimes(tmp_path)
    append(table, 0)
    assert table.compact() == CompactionResult()
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("owner", "step"), [(files, "create_at_once"), (AppendTable, "_remove_if_own")]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    table, monkeypatch, owner, step
):
    append(table, 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        table.compact()
    assert_same_rows(table.read(), sum(LOADS[:3], []))
    append(table, 3)
    table.compact()
    assert_same_rows(table.read(), sum(LOADS, []))


def test_large_partition_is_split_into_multiple_files_and_not_recompacted(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), rows_per_file=100)
    table.append(
        0, spark.range(350).selectExpr("1 AS id", "DATE '2024-05-05' AS trade_date")
    )
    assert table.compact().files_after >= 4
    table.append(
        1, spark.range(1).selectExpr("2 AS id", "DATE '2024-05-06' AS trade_date")
    )
    assert (table.compact().rows_after, table.read().count()) == (1, 351)


def test_directories_from_previous_run_are_reported_as_obsolete_but_not_deleted(
    table, monkeypatch
):
    append(table, 0)
    monkeypatch.setattr(appends, "_own_folders", set())
    append(table, 2)
    assert table.compact().obsolete == (table.loads.folder(0),)
    assert (table.loads.has(0), table.loads.has(2)) == (True, False)
    assert_same_rows(table.read(), LOADS[0] + LOADS[2])


def test_compacting_only_empty_loads_preserves_columns(table):
    append(table, 1)
    table.compact()
    assert (table.read().columns, table.read().count()) == (
        ["id", "trade_date", "note"],
        0,
    )
