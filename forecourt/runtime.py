"""Helpers for Spark sessions, shared cluster storage and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Target number of full-width rows per task for aggregations and sorts.
ROWS_PER_TASK = 500_000

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_setup_lock = threading.RLock()


def build_session(name: str = "forecourt") -> SparkSession:
    """Build the CLI's SparkSession. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    with _setup_lock:
        context = spark.sparkContext
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if not _is_local(context.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share."
                )
            folder = tempfile.mkdtemp(prefix="forecourt-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
        return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def compute_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that respects ``ROWS_PER_TASK``: one, or a multiple of the core count."""
    if rows <= ROWS_PER_TASK:
        return 1
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(rows / ROWS_PER_TASK / cores)


def get_task_memory_mb(spark: SparkSession) -> int:
    """Return the executor heap size per concurrent task, in MB."""
    context = spark.sparkContext
    if _is_local(context.master):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            // 2**20
            // context.defaultParallelism
        )
    cores = int(context.getConf().get("spark.executor.cores", "8"))
    return context._jsc.sc().executorMemory() // cores


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so small stages use cores left idle by large ones."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
