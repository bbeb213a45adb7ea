"""Scratch space on shared storage, for intermediate tables that must survive the loss of an executor."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fanpulse.sources.files import ManagedFolder, qualify_path, generate_unique_name

SHARING_ADVICE = "set spark.checkpoint.dir to a folder that every executor can reach"

_run_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()
_step_folder: ContextVar[ManagedFolder | None] = ContextVar("step_folder", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory.

    Spark sets none by default, so fall back to the temp directory in local mode or the warehouse directory on a cluster.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        folder = (
            tempfile.gettempdir()
            if _is_local_mode(spark)
            else spark.conf.get("spark.sql.warehouse.dir", None)
        )
    if not folder:
        raise RuntimeError(SHARING_ADVICE)
    return folder.rstrip("/")


def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Verify that ``folder`` is on shared storage by writing one row per core and reading them back.

    A ``file:`` path may be a shared mount or each node's local disk. On local disks, rows are silently lost.
    """
    n_written = spark.sparkContext.defaultParallelism
    n_read = _store(
        spark.range(n_written, numPartitions=n_written),
        f"{folder}/{generate_unique_name('probe')}",
    ).count()
    if n_read != n_written:
        raise RuntimeError(
            f"only {n_read} of {n_written} rows written to {folder} can be read; {SHARING_ADVICE}"
        )


def _get_or_create_run_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            folder = ManagedFolder(spark, _get_shared_folder(spark), "fanpulse")
            folder.discard_on_exit()
            if not _is_local_mode(spark) and qualify_path(
                spark, folder.path
            ).startswith("file:"):
                _require_shared_storage(spark, folder.path)
            _run_folders[app_id] = folder
        return _run_folders[app_id]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage, cleaned up when the enclosing scratch scope or the run ends."""
    parent = _step_folder.get() or _get_or_create_run_folder(spark)
    return f"{parent.path}/{generate_unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. DataFrames that read them must not be used afterwards."""
    folder = ManagedFolder(spark, _get_or_create_run_folder(spark).path, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage before a result is read several times. Unlike a cache it uses no executor memory,
    and unlike a checkpoint it is columnar and gives the optimizer accurate size statistics.
    """
    return _store(rows, scratch_folder(rows.sparkSession, "stage"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark, "result")
    with scratch_scope(spark):
        return _store(build(), path)


def _store(rows: DataFrame, path: str) -> DataFrame:
    # Intermediate values are mostly high-cardinality doubles or hashes, so dictionary encoding only adds overhead.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks in one don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
