"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary: set[str] = set()

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def __iter__(self) -> Iterator[str]:
        """Yield the names of the directory's entries, in no particular order."""
        if self._files.exists(self._path):
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Atomically rename an entry; fail if the target already exists."""
        if self.has(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(self._child(target).toString())

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        self._temporary.add(name)
        return name

    def remove_temporary_folder(self, name: str) -> None:
        """Delete a temporary subdirectory early. It must have been created by this instance."""
        self._temporary.remove(name)
        self._files.delete(self._child(name), True)
        self._files.cancelDeleteOnExit(self._child(name))

    def _child(self, name: str):
        return self._path_class(self._path, name)
