"""File utilities built on the Hadoop FileSystem API."""

import os
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, skipping hidden entries as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamp(self) -> list[int]:
        """Return size, file count and modification time as a fingerprint for detecting new data."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_at]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(
            self._spark, f"{self._path.getParent()}/_{uuid.uuid4().hex}"
        )
        temp_file.write_bytes(text.encode())
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was written by another job")


class ScratchFolder(StoragePath):
    """A uniquely named temporary directory owned by this run. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
