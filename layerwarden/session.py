"""Spark session setup, the cluster's shared scratch folder, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from layerwarden.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_TABLES = 4

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A global aggregate merges one partial result per scan task. Beyond this many tasks, the split
    # size grows instead, which keeps merging sketches cheap on very large tables.
    "spark.sql.files.maxPartitionNum": "40000",
    # Column slices of a wide table, and tables with the same schema, generate identical code. With no
    # stage ids in class names and a larger cache, that code is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialization_folder: ContextVar[str | None] = ContextVar(
    "steps_folder", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``SESSION_DEFAULTS``. They do not affect results, so any session works.

    If ``master`` is omitted, the value from ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("layerwarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, named by ``spark.checkpoint.dir``.

    Only a local session, where everything runs on one machine, may leave it unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="layerwarden-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/layerwarden/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by ``materialize`` inside the ``with`` block when it exits."""
    with Folder(spark, f"{get_shared_folder(spark)}/layerwarden").temporary() as path:
        token = _materialization_folder.set(path)
        try:
            yield
        finally:
            _materialization_folder.reset(token)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous one once the next is written."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(
            spark,
            _materialization_folder.get() or f"{get_shared_folder(spark)}/layerwarden",
        )
        self._remove_last: Callable[[], object] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a shared Parquet table. The previous iteration can no longer be read."""
        step_folder = self._folder.new_child("step")
        df.write.parquet(step_folder.path)
        step_folder.remove_at_exit()
        self._remove_last()
        self._remove_last = step_folder.remove
        return df.sparkSession.read.schema(df.schema).parquet(step_folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to a shared Parquet table that survives executor loss.

    Downstream plans get accurate size statistics and column pruning, so prefer this to
    ``checkpoint`` for large results and inside loops. The table is deleted when the application
    ends, or earlier inside ``materialization_scope``.
    """
    return IterationCheckpointer(df.sparkSession).store(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a small result once and checkpoint it to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_TABLES,
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool, so small tables do not leave the cluster idle.

    Every item is attempted before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
