import uuid

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, collect_values
from tradeloom import schemas
from tradeloom.cli import main
from tradeloom.operators.encoding import indicator_columns
from tradeloom.operators.reports import union_reports
from tradeloom.operators.vocabulary import STANDARD_ORDERS
from tradeloom.plans.daily import DailyRun
from tradeloom.queries import dashboard, merging, messages, reports
from tradeloom.sources.csv_files import read_csv
from tradeloom.sources.stores import FolderStore, JdbcStore
from tradeloom.sources.tables import load_raw_tables


@pytest.fixture(scope="module")
def csv_inputs(spark, small_dir, tmp_path_factory):
    store = FolderStore(spark, str(tmp_path_factory.mktemp("inputs")), "csv")
    for name, df in load_raw_tables(spark, small_dir).by_name().items():
        store.replace(name, df.withColumnsRenamed(schemas.EXTERNAL_NAMES))
    return store


def test_a_run_that_stops_in_every_stage_still_gives_the_reports(
    spark, small_dir, csv_inputs, tmp_path, monkeypatch
):
    output = FolderStore(spark, str(tmp_path))
    attempts = []

    def fail_once_when_done(stage):
        def wrapped(run):
            attempts.append(stage.__name__)
            stage(run)
            if attempts.count(stage.__name__) == 1:
                raise InterruptedError

        wrapped.__name__ = stage.__name__
        monkeypatch.setattr(DailyRun, stage.__name__, wrapped)

    stages = [
        DailyRun.merge,
        DailyRun.split_and_encode,
        DailyRun.consume,
        DailyRun.publish,
    ]
    for stage in stages:
        fail_once_when_done(stage)
    for _ in stages:
        with pytest.raises(InterruptedError):
            DailyRun(csv_inputs, output, run_id="monday").run()
    published = DailyRun(csv_inputs, output, run_id="monday").run()

    assert attempts == [stage.__name__ for stage in stages for _ in range(2)]
    assert_matches_sql(union_reports(published), small_dir, reports.DAILY_RUN_SQL)
    assert_matches_sql(
        output.read("merged_trades"), small_dir, merging.LOAD_MERGED_TRADES_SQL
    )
    merged = output.read("merged_trades").count()
    assert sum(collect_values(published["spark_sql_3"], "transaction_count")) == merged
    assert output.read("display_trades").count() == merged
    assert output.read("encoded_trades").select("row_seq").distinct().count() == merged
    assert output.read("trade_messages").filter("payload LIKE '{%'").count() == round(
        merged / 20
    )


def test_a_new_run_replaces_everything_whichever_rows_it_streams(
    spark, small_dir, tmp_path
):
    source = FolderStore(spark, small_dir)
    output = FolderStore(spark, str(tmp_path))
    whole_week = STANDARD_ORDERS | {"day_name": schemas.DAY_NAMES}
    first = DailyRun(
        source, output, dampen=False, label_orders=whole_week, fitted_groups=[]
    ).run()
    assert [
        name.lower() for name in indicator_columns(output.read("encoded_trades"))
    ] == schemas.STANDARD_INDICATORS
    assert {5, 6} <= set(collect_values(first["spark_analytics_5"], "day_name"))
    assert_matches_sql(
        output.read("merged_trades"), small_dir, messages.STREAM_INTEGRATE_TRADES_SQL
    )

    second = DailyRun(source, output, stream_fraction=0.9, seed=1).run()
    assert_matches_sql(union_reports(second), small_dir, reports.DAILY_RUN_SQL)
    # The output is a data folder in its own right.
    assert_same_rows(reports.top_tickers(spark, output.root), second["spark_sql_1"])
    remerged = merging.integrate_trades(spark, f"{output.root}/cleaned")
    assert_matches_sql(remerged, small_dir, merging.LOAD_MERGED_TRADES_SQL)
    assert dashboard.latest_trades(spark, output.root).count() == 100


def test_a_missing_input_fails_before_any_table_is_written(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_stock"):
        DailyRun(
            FolderStore(spark, str(tmp_path / "nothing")),
            FolderStore(spark, str(tmp_path / "out")),
        ).run()
    assert not list(tmp_path.rglob("*.parquet"))


def test_command_line_runs_a_filtered_query(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "amount_by_ticker: The money traded per ticker." in capsys.readouterr().out
    main(
        [
            "query",
            small_dir,
            "amount_by_ticker",
            "--ticker",
            "STK003",
            "--save",
            str(tmp_path / "result.csv"),
        ]
    )
    assert collect_values(
        read_csv(spark, str(tmp_path / "result.csv")), "stock_ticker"
    ) == ["STK003"]
    with pytest.raises(SystemExit, match="takes no selection"):
        main(["query", small_dir, "top_tickers", "--ticker", "STK003"])


def test_command_line_answers_sql_and_questions(spark, small_dir, capsys):
    main(["sql", small_dir, "SELECT count(*) > 0 AS has_trades FROM full_stocks"])
    main(["ask", small_dir, "How many trades fell on a holiday?"])
    shown = capsys.readouterr().out
    assert "has_trades" in shown and '{"trade_count":' in shown
    with pytest.raises(SystemExit, match="not a single query"):
        main(["sql", small_dir, "DROP VIEW full_stocks"])


def test_command_line_publishes_the_daily_job_to_a_database(spark, small_dir, tmp_path):
    # An embedded database inside the test's own JVM.
    database = JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    saved = str(tmp_path / "reports.parquet")
    main(
        [
            "daily",
            small_dir,
            "--output",
            str(tmp_path / "out"),
            "--jdbc-url",
            database.url,
            "--save",
            saved,
        ]
    )
    assert_matches_sql(spark.read.parquet(saved), small_dir, reports.DAILY_RUN_SQL)
    assert_matches_sql(
        database.read("merged_trades"), small_dir, merging.LOAD_MERGED_TRADES_SQL
    )
    run = DailyRun(
        FolderStore(spark, small_dir),
        FolderStore(spark, str(tmp_path / "out")),
        database,
    )
    assert set(collect_values(run.reconcile(), "missing_rows + surplus_rows")) == {0}


def test_command_line_applies_a_load_once(spark, small_dir, tmp_path):
    for attempt in ("first", "second"):
        saved = str(tmp_path / f"{attempt}.parquet")
        main(
            [
                "refresh",
                small_dir,
                "monday",
                "--output",
                str(tmp_path / "reports"),
                "--save",
                saved,
            ]
        )
        assert_matches_sql(
            spark.read.parquet(saved), small_dir, reports.PUBLISH_TEN_REPORTS_SQL
        )
