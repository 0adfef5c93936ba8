"""A table's size, as far as it is known without running a job, and the number of tasks that suits it."""

from pyspark.sql import DataFrame

MIB = 1024 * 1024

# Calendars, stock lists and price tables up to this size are broadcast whatever the session's threshold is.
SMALL_TABLE_BYTES = 32 * MIB

_MAX_REPARTITION_FILE_BYTES = 64 * MIB
_MIN_BYTES_PER_TASK = MIB // 4
_MAX_PARTIAL_AGGREGATES = 2_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate, which starts from the sizes of the files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether the table is within the size up to which the session broadcasts the side of a join."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Share a table among the cores if it is one small file, which has too few row groups to keep them busy.

    Any larger table is split by its scan and is returned as it is. For a stream, ``stored`` is the same file read
    as a table.
    """
    stored = df if stored is None else stored
    size = estimate_size_bytes(stored)
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    if (
        tasks > 1
        and size <= _MAX_REPARTITION_FILE_BYTES
        and len(stored.inputFiles()) == 1
    ):
        return df.repartition(tasks)
    return df


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Scan a huge table in about one task per core, where each task yields a summary that a single task must merge.

    With a task per file split, those sketches or top-k lists would grow with the table. No row is shuffled.
    """
    return df.coalesce(
        max(_MAX_PARTIAL_AGGREGATES, df.sparkSession.sparkContext.defaultParallelism)
    )
