"""File system helpers for jobs, supporting any file system that Spark can write to."""

import json

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def read_note(self) -> dict | None:
        """Read the small JSON file at this path, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, payload: dict) -> None:
        """Atomically write a small JSON file to a new path by renaming a temporary file."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(
                f"Could not publish {self.path}; is another job writing to this folder?"
            )

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()


class TemporaryFolder(Location):
    """A temporary directory, created on construction. These are the only directories that jobs delete.

    It is deleted when the application exits, unless ``keep`` is set to preserve it for a restart.
    """

    def __init__(self, spark: SparkSession, path: str, keep: bool = False):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        if not keep:
            self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
