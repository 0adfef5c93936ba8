import shutil

import pytest

from tests.helpers import assert_same_rows, day, create_df, collect_rows, collect_values
from tradeloom import schemas
from tradeloom.operators import trade_lines
from tradeloom.plans.ledger import Ledger, ingest_lines
from tradeloom.queries import deliveries
from tradeloom.sources.deliveries import read_file_lines
from tradeloom.sources.stores import FolderStore

HEADER = "transaction_id,timestamp,customer_id,stock_ticker,transaction_type,quantity,average_trade_size,value"
NULL_VALUES = (None,) * 8


def lines(spark, *texts):
    return create_df(
        spark,
        schemas.TRADE_FILE_LINES,
        [(n, "f.csv", n, text) for n, text in enumerate([HEADER, *texts], 1)],
    )


def test_validate_lines_parses_valid_and_rejects_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        "1,2024-02-29,+7, STK001,buy,5.0,1e2,-.5\r": (
            "ok",
            1,
            day("2024-02-29"),
            7,
            " STK001",
            "buy",
            5,
            100.0,
            -0.5,
        ),
        '"2","",,"a,""b""","""",,NaN,""': (
            "ok",
            2,
            None,
            None,
            'a,"b"',
            '"',
            None,
            None,
            None,
        ),
        '3,,,a "b" c,,,,': ("ok", 3, None, None, 'a "b" c', None, None, None, None),
        "4,,,,,,": ("bad_shape", *NULL_VALUES),
        "5,,,,,,,,": ("bad_shape", *NULL_VALUES),
        '6,,,"open,,,,': ("bad_shape", *NULL_VALUES),
        '7,,,"a"b,,,,': ("bad_shape", *NULL_VALUES),
        '"x",' * 20_000: ("bad_shape", *NULL_VALUES),
        ",,,,,,,": ("bad_value", *NULL_VALUES),
        "8,2024-11-31,,,,,,": ("bad_value", *NULL_VALUES),
        '9,,,,,"1,250",,': ("bad_value", *NULL_VALUES),
        "10,,,,,NaN,,": ("bad_value", *NULL_VALUES),
        "11,,,,,,1e999,": ("bad_value", *NULL_VALUES),
        "12,,,,,,,1\r\r": ("bad_value", *NULL_VALUES),
        f"{2**63},,,,,,,": ("bad_value", *NULL_VALUES),
        HEADER: ("bad_value", *NULL_VALUES),
    }
    validated_df = trade_lines.validate_lines(
        lines(spark, *expected_by_line, "", "\r")
    ).orderBy("line_id")
    assert collect_rows(validated_df.select("status", *schemas.TRADES.names)) == list(
        expected_by_line.values()
    )


def test_rerun_overwrites_accepted_and_rejected_outputs(spark, tmp_path):
    output = FolderStore(spark, str(tmp_path))
    ingest_lines(lines(spark, "1,,,,,,,", "junk"), output)
    ingest_lines(lines(spark, "2,,,,,,,", "3,,C-77,,,n/a,,"), output)
    assert collect_values(output.read("accepted_trades"), "transaction_id") == [2]
    expected = [
        (3, "f.csv", 3, "bad_value", "3,,C-77,,,n/a,,", "invalid customer_id, quantity")
    ]
    assert collect_rows(output.read("rejected_lines")) == expected


def test_infers_narrowest_compatible_type(spark):
    types_df = trade_lines.infer_column_types(
        lines(spark, "1,2024-01-08,7,,x,5.0,NaN,1", "2,,C-7,,x,6,1.5,2", "short")
    )
    assert {row[1]: row[2:] for row in collect_rows(types_df)} == {
        "transaction_id": (2, "bigint", True),
        "trade_date": (1, "date", True),
        "customer_id": (2, "string", False),
        "stock_ticker": (0, "string", True),
        "transaction_type": (2, "string", True),
        "quantity": (2, "double", False),
        "average_trade_size": (1, "double", True),
        "cumulative_portfolio_value": (2, "bigint", False),
    }


def test_line_numbers_are_consecutive_across_input_splits(spark, tiny_tasks, tmp_path):
    files = {
        "a b+c.csv": [f"{n}\r" if n % 7 else "" for n in range(3_000)],
        "z.csv": ["only"],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in content).encode())
    lines_df = read_file_lines(spark, str(tmp_path))
    numbered_lines = [
        (name, n, line)
        for name, content in files.items()
        for n, line in enumerate(content, 1)
    ]
    assert_same_rows(
        lines_df, [(line_id, *row) for line_id, row in enumerate(numbered_lines, 1)]
    )


def test_ingests_trade_files_from_disk(spark, tmp_path):
    (tmp_path / "trade_files").mkdir()
    (tmp_path / "trade_files" / "day.csv").write_text(f"{HEADER}\n1,,,,,,,\n\nshort\n")
    status_df = deliveries.ingest_trade_files(spark, str(tmp_path)).select(
        "file_name", "line_no", "status"
    )
    assert_same_rows(status_df, [("day.csv", 2, "ok"), ("day.csv", 4, "bad_shape")])


@pytest.fixture
def ledger(spark, tmp_path):
    seeded_ledger = Ledger(spark, str(tmp_path))
    seeded_ledger.start_with(
        create_df(
            spark,
            schemas.TRADES,
            [{"transaction_id": n, "quantity": 5} for n in (1, 1, 2, 2, 4)],
        )
    )
    return seeded_ledger


DELIVERY = ("1,,,,,10,,", "1,,,,,,,", "3,,,,,30,,", "4,,,,,n/a,,")


def test_merge_upserts_last_valid_line_per_transaction_id(spark, ledger):
    merged_df = ledger.read_after(ledger.merge(lines(spark, *DELIVERY)))
    expected = [
        (1, None, "updated"),
        (2, 5, "kept"),
        (2, 5, "kept"),
        (3, 30, "inserted"),
        (4, 5, "kept"),
    ]
    assert_same_rows(
        merged_df.select("transaction_id", "quantity", "merge_action"), expected
    )
    assert_same_rows(ledger.read(), merged_df.drop("merge_action"))
    assert collect_values(ledger.quarantine.read(), "line_text") == ["4,,,,,n/a,,"]


def test_merge_is_atomic_and_idempotent(spark, ledger, tmp_path):
    initial_rows = collect_rows(ledger.read())
    ledger.merge(lines(spark, *DELIVERY))
    merged_rows = collect_rows(ledger.read())
    (tmp_path / "changes" / "load=0" / "_SUCCESS").unlink()
    assert_same_rows(ledger.read(), initial_rows)
    for _ in range(2):
        ledger.merge(lines(spark, *DELIVERY))
        assert_same_rows(ledger.read(), merged_rows)


def test_merge_resumes_from_snapshot_without_change_log(spark, ledger, tmp_path):
    ledger.merge(lines(spark, *DELIVERY))
    ledger.table.compact()
    shutil.copytree(
        tmp_path / "snapshots" / "load=0",
        tmp_path / "restored" / "snapshots" / "load=0",
    )
    restored_ledger = Ledger(spark, str(tmp_path / "restored"))
    restored_ledger.merge(lines(spark, "3,,,,,31,,"))
    expected = [(1, None), (2, 5), (2, 5), (3, 31), (4, 5)]
    assert_same_rows(
        restored_ledger.read().select("transaction_id", "quantity"), expected
    )
