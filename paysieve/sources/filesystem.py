"""File system helpers for any storage accessible to the Spark session."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `path`, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, if they are missing."""
        self._hadoop.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, folder: str) -> int:
        """Return the total size of a folder's contents in bytes."""
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return the modification time of a file or folder as a naive UTC datetime."""
        milliseconds = self._hadoop.getFileStatus(
            self._path(path)
        ).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, UTC).replace(tzinfo=None)

    def rename(self, source: str, target: str) -> None:
        """Move a folder. If `target` is an existing folder, `source` is moved into it."""
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"can't move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Delete a folder recursively."""
        self._hadoop.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
