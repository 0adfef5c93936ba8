"""Incrementally loaded Parquet tables with idempotent writes.

A load is a numbered batch of rows: a micro-batch or a daily delivery. Each load is written to its own partition, so a
retry overwrites the previous attempt without losing or duplicating rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.operators.joins import lookup_join
from tradeloom.operators.upserts import get_latest_per_key, get_unchanged_rows
from tradeloom.sources import files, months
from tradeloom.sources.parquet_files import write_prepartitioned
from tradeloom.sources.scratch import scratch_scope

# Load ID reserved for a table's initial rows. Sorts before load 0.
INITIAL_LOAD_ID = -1


@dataclass(frozen=True)
class LoadFolder:
    """A table partitioned as ``<path>/load=<n>``, readable by any Parquet reader.

    A load is committed once its ``_SUCCESS`` marker exists, so this class ignores interrupted writes.
    With ``by_month``, each load is subpartitioned by trade month.
    """

    spark: SparkSession
    path: str
    by_month: bool = False

    def folder(self, load_id: int) -> str:
        """Return the partition directory for a load."""
        return f"{self.path}/load={load_id}"

    def has(self, load_id: int) -> bool:
        """Return whether the load is committed."""
        return files.exists(self.spark, f"{self.folder(load_id)}/_SUCCESS")

    def _started(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        )

    def loads(self, after: int | None = None) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return [
            load_id
            for load_id in self._started()
            if (after is None or load_id > after) and self.has(load_id)
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed load ID, optionally restricted to IDs below ``before``."""
        if before is not None and self.has(before - 1):
            return before - 1
        candidates = (
            load_id
            for load_id in reversed(self._started())
            if before is None or load_id < before
        )
        return next(filter(self.has, candidates), None)

    def write(self, load_id: int, df: DataFrame) -> DataFrame:
        """Write a load, overwriting any previous attempt, and read it back."""
        self.store(load_id, df)
        return self.read([load_id], df.schema)

    def store(self, load_id: int, df: DataFrame) -> None:
        """Write a load, overwriting any previous attempt."""
        if self.by_month:
            months.write_by_month(df, self.folder(load_id))
            self._mark_complete(load_id)
        else:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self.folder(load_id), mode="overwrite")

    def start_afresh(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as its initial load, deleting all existing loads and auxiliary tables."""
        files.check_safe_to_overwrite(df, self.path)
        initial_df = (months.with_month(df) if self.by_month else df).selectExpr(
            "*", f"{INITIAL_LOAD_ID} AS load"
        )
        if self.by_month:
            write_prepartitioned(initial_df, self.path, ["load", months.MONTH_COLUMN])
            months.preserve_schema_if_empty(df, self.folder(INITIAL_LOAD_ID))
        else:
            writer = initial_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.path, mode="overwrite", partitionBy="load")
        if not files.exists(self.spark, self.folder(INITIAL_LOAD_ID)):
            # An empty partitioned write produces no data files, so write one to preserve the schema.
            self.store(INITIAL_LOAD_ID, df.limit(0))
        self._mark_complete(INITIAL_LOAD_ID)

    def _mark_complete(self, load_id: int) -> None:
        files.write_text(self.spark, f"{self.folder(load_id)}/_SUCCESS")

    def read(
        self, load_ids: Sequence[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given loads, or all committed loads by default. Pass ``schema`` to skip schema inference."""
        load_ids = self.loads() if load_ids is None else load_ids
        if not load_ids:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *map(self.folder, load_ids), recursiveFileLookup=self.by_month
        )

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest committed load, if any. Intended for tables where each load is a full snapshot."""
        load_id = self.latest(before)
        return None if load_id is None else self.read([load_id])

    def inner(self, name: str) -> "LoadFolder":
        """Return a nested auxiliary table. Its underscore prefix hides it from Parquet readers of the parent."""
        return LoadFolder(self.spark, f"{self.path}/_{name}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which an upserted row replaces all existing rows with the same key.

    A merge writes only the changed rows, so its cost is independent of table size. Reads apply those changes to
    the latest snapshot, and every ``compact_after`` merges they are compacted into a new snapshot. The latest
    load takes precedence, unless a ``version`` column is set, in which case the highest version does regardless
    of load order. Any change supersedes the initial rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: str | None = None
    compact_after: int = 32

    @property
    def snapshots(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/snapshots")

    @property
    def changes(self) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/changes")

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if self.snapshots.latest() is None:
            self.snapshots.store(INITIAL_LOAD_ID, df)

    def next_load(self) -> int:
        """Return the ID that follows the latest committed load."""
        latest_ids = [
            load_id
            for load_id in (self.snapshots.latest(), self.changes.latest())
            if load_id is not None
        ]
        return max(latest_ids, default=INITIAL_LOAD_ID) + 1

    def merge(self, load_id: int, updates_df: DataFrame) -> None:
        """Upsert a load. ``updates_df`` must have one row per key."""
        self.changes.store(load_id, updates_df.selectExpr("*", f"{load_id}L AS _load"))
        if len(self.changes.loads(after=self.snapshots.latest())) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact pending changes into a new snapshot. Earlier loads are then needed only for history."""
        pending_ids = self.changes.loads(after=self.snapshots.latest())
        if pending_ids:
            with scratch_scope(self.spark):
                self.snapshots.store(pending_ids[-1], self.read())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to load ``before``."""
        snapshot_id = self.snapshots.latest(before)
        pending_ids = [
            load_id
            for load_id in self.changes.loads(after=snapshot_id)
            if before is None or load_id < before
        ]
        if snapshot_id is None:
            return self.winners(pending_ids)
        snapshot_df = self.snapshots.read([snapshot_id])
        if not pending_ids:
            return snapshot_df
        changes_df = latest_df = self.winners(pending_ids)
        if self.version and snapshot_id != INITIAL_LOAD_ID:
            matched_df = lookup_join(
                snapshot_df,
                changes_df.select(*self.keys),
                self.keys,
                "left_semi",
                null_safe=True,
            )
            latest_df = get_latest_per_key(
                changes_df.unionByName(matched_df), self.keys, [self.version]
            )
        return get_unchanged_rows(snapshot_df, changes_df, self.keys).unionByName(
            latest_df
        )

    def winners(self, load_ids: Sequence[int]) -> DataFrame:
        """Return the latest change per key in the given loads, ranked by ``version`` (if set), then load ID."""
        changes_df = self.changes.read(load_ids)
        if len(load_ids) > 1:
            changes_df = get_latest_per_key(
                changes_df,
                self.keys,
                [self.version, "_load"] if self.version else ["_load"],
            )
        return changes_df.drop("_load")
