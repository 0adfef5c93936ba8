"""An append-only table whose small loads are periodically compacted into a few files per month or day."""

import datetime
import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.sql_text import case_when, literal, row_hash
from tradeloom.sources import files
from tradeloom.sources.loads import INITIAL_LOAD_ID, LoadFolder
from tradeloom.sources.months import TRADE_MONTH_EXPR, NULL_PARTITION

log = logging.getLogger(__name__)

# Directories written by this process. Only these may be deleted.
_own_folders: set[str] = set()


class CompactedPart(NamedTuple):
    """A directory of compacted rows for one period. ``folder`` is relative to the table path."""

    period: str
    folder: str
    rows: int


class CompactionResult(NamedTuple):
    """Compaction metrics. ``obsolete`` lists superseded directories from earlier runs, which can now be expired."""

    rows_before: int = 0
    rows_after: int = 0
    files_before: int = 0
    files_after: int = 0
    obsolete: tuple[str, ...] = ()


@dataclass(frozen=True)
class AppendTable:
    """A single logical table made up of numbered loads and the compacted parts that replace earlier loads.

    ``period`` is the date expression used for partitioning. A manifest lists the current parts and last compacted load.
    It is committed atomically after the parts are written, so an interrupted compaction never loses or duplicates rows.
    """

    spark: SparkSession
    path: str
    period: str = TRADE_MONTH_EXPR
    rows_per_file: int = 4_000_000

    @property
    def loads(self) -> LoadFolder:
        return LoadFolder(self.spark, self.path)

    def append(self, load_id: int, df: DataFrame) -> None:
        """Write a load. IDs increase from 0; reusing an ID overwrites that load, or is a no-op once it is compacted."""
        if load_id > self._manifest()[0]:
            self.loads.store(load_id, df)
            _own_folders.add(self.loads.folder(load_id))

    def read(
        self,
        before: int | None = None,
        periods: Collection[datetime.date | None] | None = None,
    ) -> DataFrame:
        """Read the table. ``before`` filters only uncompacted loads, and ``periods`` prunes only compacted parts."""
        through, parts = self._manifest()
        period_filter = (
            None
            if periods is None
            else {str(period or NULL_PARTITION) for period in periods}
        )
        paths = [
            self._locate(part)
            for part in parts
            if period_filter is None or part.period in period_filter
        ]
        initial_load_ids = [INITIAL_LOAD_ID] if self.loads.has(INITIAL_LOAD_ID) else []
        paths += map(
            self.loads.folder, initial_load_ids + self._pending(through, before)
        )
        if paths:
            return self.spark.read.parquet(*paths)
        if parts:
            return self.spark.read.parquet(self._locate(parts[0])).limit(0)
        raise FileNotFoundError(f"nothing has been loaded into {self.path}")

    def compact(
        self, before: int | None = None, least_loads: int = 1
    ) -> CompactionResult:
        """Compact pending loads with IDs below ``before``, if there are at least ``least_loads`` of them.

        The initial load is never compacted. An existing part is rewritten only if its period has new rows and it
        holds fewer than ``rows_per_file`` rows, so the cost scales with the new data rather than the table size.
        DataFrames read before compaction must be read again afterwards.
        """
        through, parts = self._manifest()
        pending_ids = self._pending(through, before)
        if len(pending_ids) < max(1, least_loads):
            return CompactionResult()
        period_col = F.expr(
            f"coalesce(string({self.period}), {literal(NULL_PARTITION)})"
        ).alias("_period")
        row_counts = dict(
            self.loads.read(pending_ids).groupBy(period_col).count().collect()
        )
        if not row_counts and not parts:
            return CompactionResult()
        parts_to_rewrite = [
            part
            for part in parts
            if part.period in row_counts and part.rows < self.rows_per_file
        ]
        for part in parts_to_rewrite:
            row_counts[part.period] += part.rows

        source_paths = [
            *map(self.loads.folder, pending_ids),
            *map(self._locate, parts_to_rewrite),
        ]
        source_df = self.spark.read.parquet(*source_paths)
        output_dir = f"_parts/{pending_ids[-1]}-{uuid.uuid4().hex[:8]}"
        salt_buckets = {
            period: -(-count // self.rows_per_file)
            for period, count in row_counts.items()
            if count > self.rows_per_file
        }
        num_buckets_expr = case_when(
            (
                (f"_period = {literal(period)}", str(num_buckets))
                for period, num_buckets in salt_buckets.items()
            ),
            "1",
        )
        salt_col = F.expr(
            f"pmod(hash({row_hash(source_df.columns)}, spark_partition_id()), {num_buckets_expr})"
        )
        repartitioned_df = (
            source_df.select("*", period_col)
            .withColumn("_share", salt_col)
            .repartition("_period", "_share")
            .drop("_share")
        )
        writer = repartitioned_df.withColumnRenamed("_period", "part").write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.parquet(f"{self.path}/{output_dir}", partitionBy="part")
        new_parts = [
            CompactedPart(period, f"{output_dir}/part={period}", count)
            for period, count in row_counts.items()
        ]
        _own_folders.update(map(self._locate, new_parts))

        compacted_df = self.spark.read.schema(source_df.schema).parquet(
            f"{self.path}/{output_dir}"
        )
        result = CompactionResult(
            sum(row_counts.values()),
            compacted_df.count(),
            len(source_df._jdf.inputFiles()),
            len(compacted_df._jdf.inputFiles()),
        )
        if result.rows_after != result.rows_before:
            raise RuntimeError(
                f"compacting {self.path} gave {result.rows_after} rows for {result.rows_before}"
            )
        self._commit(
            pending_ids[-1], sorted({*parts, *new_parts} - {*parts_to_rewrite})
        )
        result = result._replace(
            obsolete=tuple(
                path for path in source_paths if not self._remove_if_own(path)
            )
        )
        log.info("%s: %s", self.path, result)
        return result

    def _locate(self, part: CompactedPart) -> str:
        return f"{self.path}/{part.folder}"

    def _pending(self, through: int, before: int | None) -> list[int]:
        return [
            load_id
            for load_id in self.loads.loads(after=through)
            if before is None or load_id < before
        ]

    def _manifest(self) -> tuple[int, list[CompactedPart]]:
        file_names = files.list_names(self.spark, f"{self.path}/_manifests")
        through = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=None,
        )
        if through is None:
            return INITIAL_LOAD_ID, []
        parts = json.loads(
            files.read_text(self.spark, f"{self.path}/_manifests/{through}.json")
        )
        return through, [CompactedPart(*part) for part in parts]

    def _commit(self, through: int, parts: list[CompactedPart]) -> None:
        files.create_at_once(
            self.spark, f"{self.path}/_manifests/{through}.json", json.dumps(parts)
        )

    def _remove_if_own(self, path: str) -> bool:
        if path not in _own_folders:
            return False
        _own_folders.remove(path)
        file_system, hadoop_path = files.locate(self.spark, path)
        return file_system.delete(hadoop_path, True)
