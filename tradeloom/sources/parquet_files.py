"""Parquet writers for internal and published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.session import with_isolated_session

# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with Parquet files, using Zstandard unless the session configures another codec."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=codec,
    )


def write_prepartitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet without a shuffle or sort. Each task should span only a few output partitions."""
    isolated_df = with_isolated_session(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )
    write_parquet(isolated_df, path, partition_by)
