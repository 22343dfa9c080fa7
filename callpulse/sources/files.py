"""File utilities built on the Hadoop FileSystem API, for any file system Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local file system, distributed file system or object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the root is a file rather than a directory."""
        return self._system.isFile(self._hadoop_path(self.root))

    def children(self, name: str) -> list[str]:
        """Return the sorted relative paths of a subdirectory's entries, or an empty list if it doesn't exist."""
        entries = (
            self._system.listStatus(self._entry(name)) if self.exists(name) else ()
        )
        return sorted(f"{name}/{entry.getPath().getName()}" for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another writer has created {self.path(name)}")


class StagingFolder(Folder):
    """A new subdirectory with a unique generated name. This is the only kind of directory the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.path(self.name))

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._hadoop_path(self.root), True)

    def discard_on_exit(self) -> None:
        """Mark the directory, which must already exist, for deletion when the application exits."""
        self._system.deleteOnExit(self._hadoop_path(self.root))
