"""Tests for job side effects: written tables, exports and log messages."""

import logging

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)
from tradeloom import schemas
from tradeloom.operators.lookups import expand_label_lookup
from tradeloom.operators.outliers import OUTLIER_REPORT
from tradeloom.queries import analyst, cleaning, encoding, merging, messages, reports
from tradeloom.sources.csv_files import read_csv
from tradeloom.sources.stores import FolderStore
from tradeloom.sources.tables import RawTables, load_table
from tradeloom.streaming.monitors import OutlierAlerts


@pytest.fixture
def output(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


def test_load_merged_trades_writes_audit_tables_and_is_idempotent(
    spark, small_dir, output, caplog
):
    caplog.set_level(logging.INFO, "tradeloom")
    for _ in range(2):
        merged_df = merging.load_merged_trades(spark, small_dir, output.root)
    assert_matches_sql(merged_df, small_dir, merging.LOAD_MERGED_TRADES_SQL)
    assert_same_rows(output.read("merged_trades"), merged_df)
    assert (
        f"merged {merged_df.count()} rows of 16 columns" in caplog.text
        and "none remain" in caplog.text
    )

    cleaned_store = output.subfolder("cleaned")
    assert all(
        cleaned_store.exists(name) for name in [*RawTables.names(), "imputation_lookup"]
    )
    assert (
        cleaned_store.read("daily_trade_prices").columns
        == load_table(spark, small_dir, "daily_trade_prices").columns
    )
    report_df = cleaned_store.read("daily_trade_prices_outliers", OUTLIER_REPORT)
    scales_sql = f"SELECT DISTINCT lower(stock_ticker), applied_scale FROM ({cleaning.DAMPEN_PRICE_OUTLIERS_SQL})"
    assert_same_rows(
        report_df.select("column_name", "applied_scale"),
        run_sql(small_dir, scales_sql)[1],
    )
    report_df = cleaned_store.read("trades_outliers", OUTLIER_REPORT)
    assert (
        collect_values(report_df, "(outlier_percent > 10) = (applied_scale != 'none')")
        == [True] * 3
    )


def test_logs_missing_prices_that_cannot_be_imputed(spark, tmp_path, caplog):
    (tmp_path / "daily_trade_prices.csv").write_text(
        "date,STK001,STK002\n2024-01-08,1.5,\n"
    )
    cleaning.clean_missing_prices(spark, str(tmp_path))
    assert "gaps remain in ['stk002']" in caplog.text


def test_fitted_lookups_are_saved_in_interchange_format(spark, small_dir, output):
    codes_df = encoding.fit_label_lookup(spark, small_dir, output.root)
    assert_same_rows(
        expand_label_lookup(output.read("saved_label_lookup")).drop("item_position"),
        codes_df,
    )
    indicators_df = encoding.fit_one_hot_lookup(spark, small_dir, output.root)
    assert_same_rows(
        output.read("saved_one_hot_lookup"), indicators_df.drop("indicator_count")
    )


def test_publish_encoded_table_overwrites_previous_load(spark, small_dir, output):
    target = output.subfolder("target")
    target.replace("encoded_trades", spark.range(3))
    for _ in range(2):
        messages.publish_encoded_table(spark, small_dir, output.root, target)
        assert_matches_sql(
            target.read("encoded_trades"), small_dir, messages.PUBLISH_ENCODED_TABLE_SQL
        )


def test_write_error_fails_job(spark, small_dir, tmp_path):
    (tmp_path / "not_a_folder").touch()
    with pytest.raises(Exception, match="not_a_folder"):
        reports.publish_report_tables(spark, small_dir, str(tmp_path / "not_a_folder"))


def test_analyst_query_result_is_exported_to_csv(spark, small_dir, tmp_path):
    result_df = analyst.sql_volume_by_sector(spark, small_dir, str(tmp_path))
    (export_path,) = tmp_path.glob("volume_by_sector_*")
    assert_same_rows(read_csv(spark, str(export_path), result_df.schema), result_df)


def test_refit_does_not_overwrite_saved_fences(spark, output):
    alerts = OutlierAlerts(spark, output.root)
    for quantity in (5, 900):
        alerts.fit(
            create_df(
                spark, schemas.TRADES, [{"stock_ticker": "A", "quantity": quantity}]
            )
        )
    assert collect_rows(alerts.fences.read()) == [("A", 5.0, 5.0)]
