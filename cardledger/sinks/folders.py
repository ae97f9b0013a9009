"""File system operations that Spark's readers and writers do not provide."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to the session: HDFS, an object store or local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        file_system, path = self.locate()
        return file_system.isDirectory(path)

    def create(self) -> str:
        """Create this folder, which must not already exist, and return its fully qualified URI."""
        file_system, path = self.locate()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        return file_system.makeQualified(path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern."""
        file_system, path = (self / pattern).locate()
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or []
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder. Creation is atomic, including on object stores."""
        file_system, path = (self / name).locate()
        file_system.create(path, False).close()

    def move_to(self, target: Self) -> None:
        """Move this folder to `target`, which must not already exist."""
        file_system, source = self.locate()
        _, destination = target.locate()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def locate(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
