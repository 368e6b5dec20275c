"""A minimal wrapper around the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def is_vacant(self) -> bool:
        """Return whether the path is missing or an empty directory. Hidden files count as content."""
        return not self.exists() or len(self._system.listStatus(self._path)) == 0

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def discard_at_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically via a rename, so readers never see a partial write."""
        temp_path = self._hadoop_path(self._path.getParent(), f"_{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")
