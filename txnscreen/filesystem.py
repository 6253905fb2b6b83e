"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def signature(self) -> str:
        """Return a fingerprint of the URI, modification time and size for change detection."""
        modified_at = self._fs.getFileStatus(self._root).getModificationTime()
        return f"{self.uri}@{modified_at}+{self.size()}"

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._root, name))

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match `pattern`."""
        statuses = self._fs.globStatus(self._to_path(self._root, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._to_path(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a temporary file by renaming it so readers never see a partial write. The target must not exist."""
        target_path = self._to_path(self._root, name)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._to_path(self._root, temp_name), target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
