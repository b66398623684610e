"""Utilities for intermediate storage, caching and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

# Stack of directories for the active ``scratch_space`` contexts, innermost last.
_scratch_folders: list[str] = []


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlab-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for data that can be deleted once the job's result is consumed."""
    if _scratch_folders:
        return f"{_scratch_folders[-1]}/{uuid.uuid4().hex}"
    return new_shared_path(spark, "intermediate")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for this process's intermediate tables and delete it on exit.

    Results may depend on those tables, so they must be written or collected inside the context.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    _scratch_folders.append(scratch_dir)
    try:
        yield
    finally:
        _scratch_folders.remove(scratch_dir)
        fs.delete(path, True)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving partitions and their row order."""
    sc = rows.sparkSession.sparkContext
    shared_root = get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
