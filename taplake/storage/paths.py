"""Path utilities for any file system the Spark session is configured to use."""

from itertools import permutations

from pyspark.sql import SparkSession


class StoragePath:
    """A path resolved the same way Spark resolves it, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def write_text(self, text: str) -> None:
        """Write a small marker file, creating its parent folder if needed."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str | None:
        """Return the contents of a small marker file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete the file or folder. Use only on paths created by the current job."""
        self._file_system.delete(self._path, True)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI for non-Hadoop readers."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError if any path equals or contains another, since overwriting it would destroy both."""
    folders = [StoragePath(spark, path).qualified().rstrip("/") + "/" for path in paths]
    for child, parent in permutations(folders, 2):
        if child.startswith(parent):
            raise ValueError(
                f"{parent} and {child} overlap, but each table needs a folder of its own."
            )
