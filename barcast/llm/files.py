"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from barcast.folders import Folder


class TaskFolder:
    """A serializable handle to a folder on shared storage, for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = quote(Folder(spark, path).address, safe="/:@")

    @classmethod
    def unused(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Return an output folder. Raises if it is not empty, since files are never overwritten."""
        if any(Folder(spark, path)):
            raise FileExistsError(path)
        return cls(spark, path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to `name` on success."""
        fs, folder = FileSystem.from_uri(self._uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        fs, folder = FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{folder}/{name}")


def task_file_name(file_index: int, suffix: str) -> str:
    """Build an output file name for the current task. Names sort by partition, then file index.

    The name includes the task attempt id, so a straggler cannot overwrite a file referenced by a
    committed manifest. Files that are in no manifest are orphans from uncommitted attempts.
    """
    context = TaskContext.get()
    return f"part-{context.partitionId():07d}-{file_index:05d}-{context.taskAttemptId()}.{suffix}"
