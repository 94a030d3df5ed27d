"""A path on the cluster's file system: HDFS, an object store or a local disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name matching a glob, without fetching every name from the JVM."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists.

        Concurrent calls are only detected on file systems where rename does not overwrite.
        """
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._path.suffix(f"/scratch-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
