"""Incremental upserts of new and corrected trades into the tables of a completed daily run, without refitting."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tradeloom.operators.encoding import encode
from tradeloom.operators.integration import integrate_trades
from tradeloom.operators.ordering import sort_with_index
from tradeloom.operators.outliers import OUTLIER_REPORT, apply_scales
from tradeloom.operators.reports import compare_reports, union_reports
from tradeloom.operators.trade_lines import rejected_lines, validate_lines
from tradeloom.operators.upserts import get_unchanged_rows
from tradeloom.plans.daily import DailyRun
from tradeloom.plans.ledger import deduplicate_trades
from tradeloom.plans.reporting import read_reports
from tradeloom.session import run_concurrently
from tradeloom.sources import files
from tradeloom.sources.loads import LoadFolder
from tradeloom.sources.scratch import cached, materialize, scratch_scope
from tradeloom.sources.stores import FolderStore, publish_copy
from tradeloom.sources.tables import RawTables

_TABLES = ("merged_trades", "encoded_trades")


@dataclass(frozen=True)
class DeliveryProcessor:
    """Applies incremental deliveries to a run. Only the incoming trades are cleaned, joined and encoded.

    The published tables are plain Parquet or database tables that only support full overwrites, so new versions are
    staged first. If publishing is interrupted, the next delivery completes it.
    """

    run: DailyRun

    @property
    def quarantine(self) -> LoadFolder:
        """The folder that stores each delivery's rejected lines."""
        return LoadFolder(self.run.spark, f"{self._staging.root}/quarantine")

    @property
    def _staging(self) -> FolderStore:
        return FolderStore(self.run.spark, f"{self.run.output.root}/deliveries")

    @property
    def _unpublished(self) -> str:
        return f"{self._staging.root}/unpublished_run_id"

    def apply(self, lines: DataFrame) -> DataFrame:
        """Idempotently upsert a delivery by transaction id and return each report row's before and after values."""
        spark = self.run.spark
        run_id = self.run.finished_run_id()
        if run_id is None:
            raise FileNotFoundError(
                f"{self.run.output.root} holds no finished daily run"
            )
        if files.read_text(spark, self._unpublished) == run_id:
            self._publish()
        previous_reports = self._reports()
        with scratch_scope(spark):
            self._stage(lines)
        files.write_text(spark, self._unpublished, run_id)
        self._publish()
        return compare_reports(previous_reports, self._reports())

    def _reports(self) -> DataFrame:
        return materialize(
            union_reports(read_reports(self.run.spark, self.run.target)), "reports"
        )

    def _stage(self, lines: DataFrame) -> None:
        spark, output = self.run.spark, self.run.output
        cleaned = output.subfolder("cleaned")
        last_load_id = self.quarantine.latest()
        scales = dict(
            cleaned.read("trades_outliers", OUTLIER_REPORT)
            .select("column_name", "applied_scale")
            .collect()
        )
        with cached(validate_lines(lines)) as validated:
            self.quarantine.store(
                0 if last_load_id is None else last_load_id + 1,
                rejected_lines(validated),
            )
            trades = materialize(
                apply_scales(deduplicate_trades(validated), scales), "delivered-trades"
            )
        merged = materialize(
            integrate_trades(replace(RawTables.read(spark, cleaned), trades=trades)),
            "delivered-rows",
        )

        def stage_table(name: str) -> None:
            unchanged = get_unchanged_rows(
                output.read(name), trades, ["transaction_id"]
            )
            incoming = merged
            if name == "encoded_trades":
                # Continue the sequence from the unchanged rows so that a replay assigns the same row_seq values.
                offset = unchanged.selectExpr("coalesce(max(row_seq) + 1, 0)").first()[
                    0
                ]
                indexed = sort_with_index(
                    encode(merged, self.run.vocabulary()), ["transaction_id"], "row_seq"
                )
                incoming = indexed.withColumn("row_seq", indexed.row_seq + offset)
            self._staging.replace(f"next_{name}", unchanged.unionByName(incoming))

        run_concurrently(
            spark, [lambda name=name: stage_table(name) for name in _TABLES]
        )

    def _publish(self) -> None:
        run = self.run

        def publish_table(name: str) -> None:
            staged = self._staging.read(f"next_{name}")
            publish_copy(run.output, name, staged)
            if name == "merged_trades" and run.target != run.output:
                publish_copy(run.target, name, staged)

        with scratch_scope(run.spark):
            run_concurrently(
                run.spark, [lambda name=name: publish_table(name) for name in _TABLES]
            )
            run.publish()
        files.write_text(run.spark, self._unpublished)
