"""The first stage of the daily job: impute missing prices, log-transform outlier columns, and join the five inputs."""

import logging

from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.operators.imputation import fit_medians, imputation_lookup, impute_median
from tradeloom.operators.integration import integrate_trades
from tradeloom.operators.outliers import (
    OutlierProfile,
    log_transform_outliers,
    build_outlier_report,
    profile_outliers,
)
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import scratch_scope
from tradeloom.sources.stores import FolderStore, TableStore, publish
from tradeloom.sources.tables import RawTables

log = logging.getLogger(__name__)


def fit_and_save_price_medians(
    prices: DataFrame, output: FolderStore
) -> dict[str, float | None]:
    """Compute the median of each ticker with missing prices and save the results to ``imputation_lookup.csv``."""
    medians = fit_medians(prices)
    output.as_csv().replace(
        "imputation_lookup", imputation_lookup(output.spark, medians).coalesce(1)
    )
    all_null_tickers = [ticker for ticker, median in medians.items() if median is None]
    if all_null_tickers:
        log.warning("gaps remain in %s, which have no price at all", all_null_tickers)
    else:
        log.info("%d tickers had gaps; none remain once they are filled", len(medians))
    return medians


def impute_missing_prices(prices: DataFrame, output: FolderStore) -> DataFrame:
    """Impute missing values in the wide price table with per-ticker medians, and save the medians to ``output``."""
    return impute_median(prices, fit_and_save_price_medians(prices, output))


def transform_and_save_outliers(
    df: DataFrame,
    name: str,
    output: FolderStore,
    columns: tuple[str, ...] | None = None,
) -> tuple[DataFrame, list[OutlierProfile]]:
    """Log-transform outlier-heavy columns, then write table ``name`` and its outlier report, ``<name>_outliers``."""
    profiles = profile_outliers(df, columns)
    for stats in profiles:
        log.info(
            "%s.%s: %s%% outliers, scale %s",
            name,
            stats.column_name,
            stats.outlier_percent,
            stats.applied_scale,
        )
    report = build_outlier_report(output.spark, profiles).coalesce(1)
    cleaned, _ = run_concurrently(
        output.spark,
        [
            lambda: publish(output, name, log_transform_outliers(df, profiles)),
            lambda: output.as_csv().replace(f"{name}_outliers", report),
        ],
    )
    return cleaned, profiles


def clean_inputs(
    source: FolderStore, output: FolderStore, dampen: bool = True
) -> RawTables:
    """Clean all five inputs and write them under their original names. Dimension tables pass through unchanged.

    The log transform is never inverted, so it affects every downstream amount. Pass ``dampen=False`` to skip it.
    """
    missing = [name for name in RawTables.names() if not source.exists(name)]
    if missing:
        raise FileNotFoundError(f"{source.root} lacks the inputs {missing}")

    def clean(name: str) -> DataFrame:
        if name == "daily_trade_prices":
            imputed = impute_missing_prices(source.read_columnar(name), output)
            return (
                transform_and_save_outliers(imputed, name, output)[0]
                if dampen
                else publish(output, name, imputed)
            )
        if name == "trades" and dampen:
            return transform_and_save_outliers(
                source.read_columnar(name), name, output, schemas.TRADE_MEASURES
            )[0]
        if name == "trades":
            # Later deliveries reapply the saved transforms, so clear any stale report from a previous run.
            output.as_csv().replace(
                "trades_outliers", build_outlier_report(output.spark, [])
            )
        return publish(output, name, source.read(name))

    with scratch_scope(output.spark):
        return RawTables(
            *run_concurrently(
                output.spark,
                [lambda name=name: clean(name) for name in RawTables.names()],
            )
        )


def merge_trades(tables: RawTables, output: FolderStore) -> DataFrame:
    """Join the inputs and overwrite ``merged_trades``."""
    merged = publish(output, "merged_trades", integrate_trades(tables))
    log.info("merged %d rows of %d columns", merged.count(), len(merged.columns))
    return merged


def load_merged_trades(
    source: FolderStore, output: FolderStore, target: TableStore, dampen: bool = True
) -> DataFrame:
    """Clean and join the inputs into ``output``, then overwrite ``merged_trades`` in ``target``."""
    merged = merge_trades(
        clean_inputs(source, output.subfolder("cleaned"), dampen), output
    )
    return merged if target == output else publish(target, "merged_trades", merged)
