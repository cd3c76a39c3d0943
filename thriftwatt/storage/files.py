"""File utilities for any file system the session can access (local, HDFS, object store)."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system, for metadata operations too small to need a Spark job."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def new_subfolder(self, prefix: str) -> str:
        """Create an empty, uniquely named subdirectory and return its path."""
        location = f"{self._location}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(SharedPath(self._spark, location)._path)
        return location

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a new temporary subdirectory and delete only that subdirectory on exit."""
        temp_dir = self.new_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(SharedPath(self._spark, temp_dir)._path, True)

    def move_into(self, target_dir: str) -> None:
        """Move this file or directory into `target_dir`, which must exist."""
        if not self._files.rename(
            self._path,
            SharedPath(self._spark, f"{target_dir}/{self._path.getName()}")._path,
        ):
            raise OSError(f"{self._location} cannot be moved into {target_dir}")

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        """Read the entire file as bytes."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._location} was created by another writer")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as patterns."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )
