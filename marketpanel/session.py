"""Spark session setup, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough for a stream to reuse all the code generated for its previous micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_listing_lock = threading.Lock()
_active_listings: Counter[SparkSession] = Counter()
_folder_lock = threading.Lock()
# Paths of the tables the current `run_stages` call has written and not yet deleted, oldest first.
_stage_tables: ContextVar[list[str]] = ContextVar("own_tables")


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("marketpanel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on first use."""
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
            context.setCheckpointDir(
                configured_folder or _local_checkpoint_folder(context.master)
            )
        return context.getCheckpointDir()


def _local_checkpoint_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="marketpanel-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared checkpoint folder."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as a Parquet table, for use in iterative algorithms.

    A regular checkpoint keeps its plan's size estimate, which every join in a loop squares until
    query planning stalls. A Parquet table's size is estimated from its files instead.
    """
    path = scratch_folder(rows.sparkSession, "pass")
    rows.write.parquet(path)
    _stage_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages to `rows` in order, materializing each result as a table for the next.

    Once a result is fully written, this call's earlier tables are deleted, so the shared folder
    holds at most two results. A stage must therefore not keep intermediate tables for later use.
    The input and other jobs' tables are never touched, and a failed stage deletes nothing.
    """
    spark, table_paths = rows.sparkSession, []
    context_token = _stage_tables.set(table_paths)
    try:
        for stage in stages:
            rows = checkpoint_as_table(stage(rows))
            while len(table_paths) > 1:
                stale_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                    table_paths.pop(0)
                )
                stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    stale_path, True
                )
    finally:
        _stage_tables.reset(context_token)
    return rows


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per folder.

    An explicit session setting takes precedence. Otherwise the last thread to exit unsets the
    override.
    """
    with _listing_lock:
        if (
            is_managed := spark in _active_listings
            or spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None
        ):
            spark.conf.set(
                _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
            )
            _active_listings[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _listing_lock:
                _active_listings[spark] -= 1
                if not _active_listings[spark]:
                    del _active_listings[spark]
                    spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure is raised.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
    return [future.result() for future in futures]
