"""Streaming binary file I/O for tasks on shared storage: a mounted folder, HDFS or an object store."""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from cardledger.sinks.folders import Folder
from cardledger.sinks.task_files import locate, whole_file


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves to the same location on every executor."""
    file_system, hadoop_path = Folder(spark, path).locate()
    return file_system.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. The folder must not already exist."""
    return Folder(spark, path).create()


def create_file(uri: str) -> AbstractContextManager[pa.NativeFile]:
    """Open a file for atomic writing: it becomes visible at `uri` only once fully written."""
    return whole_file(*locate(uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    file_system, path = locate(uri)
    return file_system.open_input_file(path)
