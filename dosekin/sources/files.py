"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import re

from pyspark.sql import SparkSession

# Spark's readers skip file names that start with an underscore or a dot.
DATA_FILE_GLOB = "[^_.]*"


class SharedPath:
    """A path on a Hadoop file system. Used for listings and marker files, never for table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._path).toString()

    def count(self, pattern: str = "*") -> int:
        """Count the entries in this directory that match a glob pattern."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location)
        return len(
            self._file_system.globStatus(
                SharedPath(self._spark, f"{escaped_dir}/{pattern}")._path
            )
            or ()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._path, False).close()

    def make_own_folder(self) -> "OwnFolder":
        """Create this directory, which must not already exist, and return a handle that can delete it."""
        if self.exists():
            raise FileExistsError(self._location)
        self._file_system.mkdirs(self._path)
        return OwnFolder(self._spark, self._location)


class OwnFolder(SharedPath):
    """A directory created by this run. This is the only path type that supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
