"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barcast.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one machine and JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits or, without one, on application exit.
    """
    root = Folder(spark, _get_shared_root(spark))
    name = root.create_temporary_folder("barcast")
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append((root, name))
    return f"{root.address}/{name}"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    To outlive the current scope, pass an unused folder from a `create_scratch_folder` call
    outside that scope.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    scoped_folders: list[tuple[Folder, str]] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for root, name in scoped_folders:
            root.remove_temporary_folder(name)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()
