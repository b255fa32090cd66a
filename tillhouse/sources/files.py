"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a location, using string paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def sizes(self, path: str) -> dict[str, int]:
        """Return sizes in bytes, keyed by path, for a file or a folder's entries. Skips hidden files, as Spark does."""
        if not self.exists(path):
            return {}
        statuses = {
            status.getPath().toString(): status
            for status in self._fs.listStatus(self._path(path))
        }
        return {
            name: status.getLen()
            for name, status in statuses.items()
            if not base_name(name).startswith(("_", "."))
        }

    def entries(self, path: str) -> list[str]:
        return sorted(self.sizes(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a folder that is deleted on application exit, and return a callback that deletes it earlier."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(path)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return cleanup

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot rename {source} to {target}")
            )


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def path_of_uri(uri: str) -> str:
    """Convert a URI from Spark's `_metadata.file_path` to the format returned by `FileSystem.qualified`."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"
