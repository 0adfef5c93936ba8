"""Storage backends for named tables: a directory on any file system, or a JDBC database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.functions.parsing import coerce_types
from tradeloom.functions.sql_text import quote
from tradeloom.sources import csv_files, files, months
from tradeloom.sources.deliveries import with_line_numbers
from tradeloom.sources.parquet_files import write_parquet
from tradeloom.sources.scratch import materialize


class TableStore(Protocol):
    """Storage interface that jobs publish tables to. A failed write always raises."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite the table."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table, selecting only the columns in ``schema`` if given."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""


@dataclass(frozen=True)
class FolderStore:
    """Tables stored as ``<root>/<name>.parquet`` or ``<root>/<name>.csv``, each a single file or a directory.

    Writes use ``file_format``. Reads try that format first and fall back to the other. In Parquet, the encoded
    trades are partitioned by month. For ``multiline``, see :mod:`tradeloom.sources.csv_files`. ``gzip`` compresses
    CSV output; reads accept both compressed and uncompressed files.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    multiline: bool | None = field(default=None, compare=False)
    gzip: bool = field(default=False, compare=False)

    def __post_init__(self) -> None:
        if self.file_format not in ("parquet", "csv"):
            raise ValueError(f"unknown file format {self.file_format!r}")

    def path(self, name: str) -> str:
        """Return the output path for table ``name``."""
        return f"{self.root}/{name}.{self.file_format}"

    def as_csv(self, gzip: bool = False) -> "FolderStore":
        """Return a CSV store with the same root, for exports to users and external tools."""
        return FolderStore(self.spark, self.root, "csv", self.multiline, gzip)

    def subfolder(self, name: str) -> "FolderStore":
        """Return a store with the same settings, rooted at a subdirectory."""
        return FolderStore(
            self.spark,
            f"{self.root}/{name}",
            self.file_format,
            self.multiline,
            self.gzip,
        )

    def locate(self, name: str) -> str | None:
        """Return the table's path, or ``None`` if it does not exist."""
        candidates = dict.fromkeys(
            [self.path(name), f"{self.root}/{name}.parquet", f"{self.root}/{name}.csv"]
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def exists(self, name: str) -> bool:
        return self.locate(name) is not None

    def replace(self, name: str, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the table. ``regroup`` controls rebalancing in :func:`tradeloom.sources.months.write_by_month`."""
        files.check_safe_to_overwrite(df, self.path(name))
        if self.file_format == "csv":
            csv_files.write_csv(df, self.path(name), gzip=self.gzip)
        elif name == "encoded_trades" and "trade_date" in df.columns:
            months.write_by_month(df, self.path(name), regroup)
        else:
            write_parquet(df, self.path(name))

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        date_range: months.DateRange | None = None,
    ) -> DataFrame:
        """Read the table. ``date_range`` is only a partition pruning hint, so trades outside it may be returned."""
        path = self.locate(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds neither {name}.parquet nor {name}.csv"
            )
        if path.endswith(".parquet"):
            df = (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(path)
            return (
                months.prune_month_partitions(df, date_range).drop("load")
                if name == "encoded_trades"
                else df
            )
        if schema is None and name not in schemas.TABLES:
            return csv_files.read_csv(self.spark, path, multiline=self.multiline)
        raw_df = csv_files.read_csv_as_strings(self.spark, path, self.multiline)
        schema = schema or _get_declared_schema(name, raw_df.columns)
        if (
            name == "encoded_trades"
            and "row_seq" in schema.names
            and "row_seq" not in raw_df.columns
        ):
            # In files appended by an external system, file name and line order are the only record of arrival order.
            raw_df = with_line_numbers(raw_df).selectExpr(
                "string(line_id) AS row_seq", "*"
            )
        return csv_files.select_and_cast_columns(raw_df, schema)

    def read_with_text(
        self, name: str, schema: StructType, string_columns: Sequence[str]
    ) -> DataFrame:
        """Read the columns in ``schema``, with ``string_columns`` as strings. For CSV, these keep their raw values."""
        if (self.locate(name) or "").endswith(".csv"):
            return self.read(
                name,
                schemas.table(
                    **schemas.select_column_types(schema)
                    | dict.fromkeys(string_columns, schemas.STRING)
                ),
            )
        return coerce_types(
            self.read(name, schema), dict.fromkeys(string_columns, "string")
        )

    def read_columnar(self, name: str) -> DataFrame:
        """Read a table for repeated scans. CSV is materialized as Parquet so that it is parsed only once."""
        df = self.read(name)
        return materialize(df, name) if self.locate(name).endswith(".csv") else df


def _get_declared_schema(name: str, headers: list[str]) -> StructType:
    """Return the table's declared schema, extended with any ticker or indicator columns in the CSV header."""
    declared_schema = schemas.TABLES[name]
    if name not in schemas.DYNAMIC_COLUMN_TYPES:
        return declared_schema
    known_headers = {
        csv_files.find_header(headers, column) for column in declared_schema.names
    }
    dynamic_columns = {
        header.lower(): schemas.DYNAMIC_COLUMN_TYPES[name]
        for header in headers
        if header not in known_headers
    }
    return schemas.table(
        **schemas.select_column_types(declared_schema), **dynamic_columns
    )


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a JDBC database. Executors write in batches, using at most ``connections`` concurrent connections.

    ``properties`` holds credentials and any additional Spark JDBC options.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 10_000

    def replace(self, name: str, df: DataFrame) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
            **self.properties,
        }
        df.write.jdbc(self.url, name, mode="overwrite", properties=options)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table, using parallel range-partitioned queries if it has an integer transaction or customer ID."""
        df = self._scan(name)
        partition_column = next(
            (
                column
                for column in ("transaction_id", "customer_id")
                if column in df.columns
            ),
            None,
        )
        if partition_column:
            lower, upper = self._bounds(name, partition_column)
            if isinstance(lower, int):
                df = self._scan(
                    name,
                    column=partition_column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.connections,
                )
        if schema is None:
            return df
        return df.selectExpr(
            *(f"CAST({quote(c.name)} AS {c.dataType.simpleString()})" for c in schema)
        )

    def exists(self, name: str) -> bool:
        """Return whether the table can be opened. Missing-table errors vary by database, so any failure counts as missing."""
        try:
            self._scan(name)
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def _bounds(self, name: str, column: str) -> tuple:
        """Push MIN/MAX down to the database. A DataFrame aggregate would fetch the whole column over one connection."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        quoted = dialect.quoteIdentifier(column)
        return tuple(
            self._scan(
                f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}) bounds"
            ).first()
        )

    def _scan(self, name: str, **partition_options) -> DataFrame:
        options = {"fetchsize": str(self.batch_size), **self.properties}
        return self.spark.read.jdbc(
            self.url, name, properties=options, **partition_options
        )


def publish(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and read it back from the store."""
    store.replace(name, df)
    return store.read(name, df.schema)


def publish_copy(store: TableStore, name: str, source_df: DataFrame) -> None:
    """Overwrite a table without a shuffle, copying data that is already stored in a suitable layout."""
    if isinstance(store, FolderStore):
        store.replace(name, source_df, regroup=False)
    else:
        store.replace(name, source_df)
