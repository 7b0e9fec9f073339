"""File operations for the sinks, on any Hadoop-compatible file system."""

import copy
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        if not len(statuses):
            return []
        # Fetch the paths from the JVM as one "{path,path}" string; a Py4J call per path is slow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent_dir = paths[0].toString().rpartition("/")[0]
        entry_names = f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def write(self, content: str | bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing ``target`` is never overwritten."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def create(self, content: str | bytes = "") -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_file = copy.copy(self)
        temp_file._path = self._make_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        temp_file.write(content)
        temp_file.move_to(self)
