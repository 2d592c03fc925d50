"""Small-file operations through the Hadoop FileSystem API that Spark itself uses."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def subfolder(self, name: str) -> str:
        """Return the location of a subfolder, creating it if it does not exist."""
        self._fs.mkdirs(self._child(name))
        return f"{self.location}/{name}"

    def receive(self, source: str, name: str) -> None:
        """Move a fully written folder into this one as ``name``, so that all its files become visible at once."""
        self._fs.mkdirs(self._new_path(self.location))
        self._rename(self._new_path(source), name)

    def _rename(self, source, name: str) -> None:
        target = self._child(name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        path = self._child(subfolder)
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(path)]
            if self._fs.exists(path)
            else []
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        try:
            yield self.subfolder(name)
        finally:
            self._fs.delete(self._child(name), True)
