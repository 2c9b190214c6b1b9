"""Spark session setup, shared scratch storage, and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from earshot.sources.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Launching a task is slower than listing a directory, so list a year of daily partitions on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Jobs run many similar stages, so reuse generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_run_folder = ContextVar("run_folder", default=f"earshot-{uuid.uuid4().hex}")


def get_session(
    app_name: str = "earshot", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SPARK_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{_run_folder.get()}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the context and delete it on exit.

    DataFrames returned by jobs may read from it, so consume or save them before exiting. Other threads
    keep their own scratch directories, except for those started by `run_in_parallel`.
    """
    dir_name = f"earshot-{uuid.uuid4().hex}"
    token = _run_folder.set(dir_name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        scratch_dir = f"{get_shared_folder(spark)}/{dir_name}"
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet in the shared directory and reading it back.

    This truncates lineage and is resilient to executor loss. Unlike a checkpoint, the written
    table supports column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_folder(spark, "rows")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
