"""Scratch storage in the cluster's shared checkpoint directory. Data written there survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.sources.files import locate

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under a per-application directory, which can be cleaned up after the application ends."""
    return f"{_get_scratch_root(spark)}/tradeloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate files. The enclosing :func:`scratch_scope`, if any, deletes it on exit."""
    path = new_scratch_path(spark, prefix)
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)
    _scoped_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and allows column pruning in later scans.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, prefix)
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df``, so later jobs reuse one shuffle and lost partitions are recomputed consistently."""
    spark, jdf = df.sparkSession, df._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


def materialize_and_release(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but also clean up upstream shuffle files, which Spark would retain much longer."""
    materialized_df = materialize(pin_partitions(df), prefix)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def materialize_all(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType, prefix: str
) -> DataFrame:
    """Append DataFrames sequentially to one scratch table. A union would grow the query plan with each input."""
    path = create_scratch_dir(spark, prefix)
    for df in dfs:
        df.write.parquet(path, mode="append")
    return spark.read.schema(schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. All results must be written out before then."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = locate(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block, e.g. to write it to multiple sinks. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
