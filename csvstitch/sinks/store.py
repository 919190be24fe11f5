"""Driver-side file-system access through Hadoop's FileSystem API.

Looking up single paths, reading a few leading bytes and removing a run's own
staging folders; works on any file system Spark is configured for. Folders are
listed and object bytes copied by executor tasks, never here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        fs = self._path(path).getFileSystem(self._conf)
        if fs.getClass().getName() == "org.apache.hadoop.fs.LocalFileSystem":
            # Write plain files locally, without .crc side files next to outputs.
            fs = fs.getRawFileSystem()
        self.fs = fs

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._path(p)))

    def is_folder(self, p: str) -> bool:
        path = self._path(p)
        return bool(self.fs.exists(path)) and bool(self.fs.getFileStatus(path).isDirectory())

    def delete_own(self, p: str) -> None:
        """Remove a folder this process created in the same run."""
        path = self._path(p)
        if self.fs.exists(path):
            self.fs.delete(path, True)
