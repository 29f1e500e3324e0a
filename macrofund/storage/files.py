"""Directory operations on any Hadoop-compatible file system available to the Spark session."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether an entry called `name` exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written entry from its hidden temporary name to its final name."""
        if self.has(name) or not self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.uri()}/{name}")

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)


class TemporaryFolder(Folder):
    """A uniquely named directory, created on construction and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
