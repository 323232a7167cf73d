"""Directory operations on any storage Spark is configured for, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every machine and client."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.getFileStatus(self._path).isFile()

    def is_local(self) -> bool:
        return self._storage.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._storage.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Every JVM call is a Py4J round trip, so fetch all paths as a single string.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._storage.listStatus(self._path)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def create(self) -> None:
        """Create the directory and its parents if it doesn't exist."""
        if not self.exists() and not self._storage.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._storage.deleteOnExit(self._path)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory that Spark readers ignore. Delete it and any remaining contents on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            self._storage.delete(staging_dir._path, True)

    def rename(self, target: "Folder") -> None:
        if target.exists() or not self._storage.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._storage.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = self / f"{name}.part"
        stream = self._storage.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self / name)

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self) -> JavaObject:
        if self._parent:
            return self._parent._storage
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
