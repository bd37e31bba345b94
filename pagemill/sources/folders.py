"""Minimal file system helpers that work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at ``relative_path``."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def touch(self, name: str) -> None:
        """Create an empty file in this folder, failing if it already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def has_match(self, pattern: str) -> bool:
        """Return whether any direct child matches a glob pattern."""
        return bool(self._files.globStatus(self._path.suffix(f"/{pattern}")))

    def size_of(self, relative_path: str) -> int:
        """Return the size in bytes of the file or folder at ``relative_path``."""
        return self._files.getContentSummary(
            self._path.suffix(f"/{relative_path}")
        ).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the listing as one string, because a JVM call per entry is slow for large folders.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


class TemporaryFolder(Folder):
    """A uniquely named folder under ``parent``, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/pagemill-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
