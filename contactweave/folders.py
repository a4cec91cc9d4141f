"""Directory operations used by the jobs, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, normalised URI of the path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Glob patterns are supported."""
        return bool(self._files.globStatus(self._path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        prefix = self.uri + "/"
        return sorted(
            status.getPath().toString().removeprefix(prefix) for status in statuses
        )

    def make_temporary(self) -> None:
        """Create the directory, which must not already exist, and register it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def move_to(self, path: str) -> None:
        """Move the directory within the same file system. The destination must not already exist."""
        target = self._new_path(path)
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self.uri} to {path}.")

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
