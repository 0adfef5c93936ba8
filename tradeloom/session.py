"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # The JVM doesn't JIT-compile methods over 8000 bytes, so wide stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The daily job alone exceeds the default of 100 cached classes and would evict code that is already warmed up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    The default configuration doesn't affect results, so every job can also run on a caller-provided session.
    """
    builder = SparkSession.builder.appName("tradeloom").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with no temp views, using the caller's configuration overridden by ``conf``."""
    session = spark.newSession()
    # Write to the JVM SQLConf directly, since the caller's configuration may include keys that can't be set at runtime.
    defaults = session.conf.getAll
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if defaults.get(key) != value:
            sql_conf.setConfString(key, value)
    return session


def with_isolated_session(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session from :func:`create_isolated_session`."""
    spark = df.sparkSession
    session = create_isolated_session(df.sparkSession, conf)
    view_name = f"hand_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Submit independent Spark jobs concurrently, so that small ones don't leave the cluster idle.

    Results are returned in the order of ``jobs``. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
