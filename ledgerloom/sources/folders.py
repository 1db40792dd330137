"""Folder operations on any file system available through the cluster's Hadoop configuration."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A location such as ``hdfs:///store``, ``s3a://bucket/store`` or a mounted path."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths in this folder that match a glob pattern."""
        matches = self._system.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder; fail if it already exists."""
        self._system.create(self._new_path(self._path, name), False).close()

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it doesn't exist."""
        path = self._new_path(self._path, name)
        if not self._system.exists(path):
            return None
        with closing(self._system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this folder; fail if it already exists."""
        with closing(
            self._system.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def publish_text(self, name: str, text: str) -> None:
        """Replace a small file by renaming a temp file, so readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(
            self._new_path(self._path, temp_name),
            self._new_path(self._path, name),
            options,
        )

    def move_to(self, destination: str) -> None:
        if not self._system.rename(self._path, self._new_path(destination)):
            raise OSError(f"Could not move {self.location} to {destination}")
