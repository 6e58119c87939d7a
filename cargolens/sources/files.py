"""Access folders and small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

from cargolens.errors import ConflictError

# By default, a file stream ignores files more than a week older than the newest one, which could
# skip moved or restored files.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "1000000d"}


class Folder:
    """A folder in shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether a file or subfolder exists. Checks this folder itself by default."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the names of the files and subfolders in this folder."""
        statuses = self._file_system.listStatus(self._entry("."))
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder, including nested files."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `ConflictError` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._entry(name)
        ):
            raise ConflictError(f"{self.path}/{name} was created by another writer")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(temp_path)
        self._file_system.deleteOnExit(temp_path)
        return temp_path.toString()

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")
