"""Load named tables from a data directory."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import new_scratch_path
from tradeloom.sources.stores import FolderStore, TableStore


def load_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>.csv`` from ``data_dir``, selecting only the columns in ``schema`` if given."""
    return FolderStore(spark, data_dir).read(name, schema)


def resolve_output_store(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> FolderStore:
    """Return a store at ``output_dir``, defaulting to a new path in shared scratch storage."""
    return FolderStore(spark, output_dir or new_scratch_path(spark, prefix))


@dataclass(frozen=True)
class RawTables:
    """The five input tables of the daily job."""

    trades: DataFrame
    daily_trade_prices: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    dim_stock: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def read(cls, spark: SparkSession, store: TableStore) -> "RawTables":
        """Open all input tables up front, so a missing table fails the job before anything is written."""
        return cls(
            *run_concurrently(
                spark, [lambda name=name: store.read(name) for name in cls.names()]
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names()}


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Load the five raw input tables from ``data_dir``."""
    return RawTables.read(spark, FolderStore(spark, data_dir))
