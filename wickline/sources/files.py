"""Small-file I/O and directory listings on any file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._path_of = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether the folder contains a regular file called ``name``."""
        return self._system.isFile(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._child(name))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._system.getContentSummary(self._child(".")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> bool:
        """Create a text file atomically. Returns False if the path already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(temp_path, self._child(name))
