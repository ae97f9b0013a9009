"""Executor-side access to shared storage through Arrow: a mounted directory, HDFS or an object store."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


@contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that it appears at `path` only once it is complete.

    Each task attempt writes to its own hidden temporary file and then renames it, so a failed or retried
    attempt never exposes a partial or duplicate file to readers.
    """
    temp_path = posixpath.join(posixpath.dirname(path), f"_attempt-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def is_accessible_from_tasks(spark: SparkSession, uri: str) -> bool:
    """Return whether tasks can access an existing directory. False if only Hadoop has the connector or credentials."""

    def probe_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, path = locate(uri)
            found = file_system.get_file_info(path).type == fs.FileType.Directory
        except (OSError, pa.ArrowException):
            found = False
        yield pa.RecordBatch.from_pydict({"found": [found]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe_directory, "found boolean")
        .collect()[0]
        .found
    )
