"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardledger.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each application ID to its stack of open scratch scopes (innermost last). A scope lists the paths created in it.
_scopes: defaultdict[str, list[list[str]]] = defaultdict(list)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path that nothing has used before, below the folder named by `spark.checkpoint.dir`."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/cardledger/{purpose}-{uuid.uuid4().hex}"
    if open_scopes := _scopes[spark.sparkContext.applicationId]:
        open_scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this application created inside the block.

    Lazily evaluated results may depend on those directories, so write or collect them inside the block.
    Directories created outside a scope are not cleaned up, like Spark's own checkpoints.
    """
    open_scopes = _scopes[spark.sparkContext.applicationId]
    open_scopes.append([])
    try:
        yield
    finally:
        for path in open_scopes.pop():
            file_system, hadoop_path = Folder(spark, path).locate()
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates lineage in a way that survives executor loss. Unlike `checkpoint()`, it also allows
    downstream column pruning and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardledger-"))
    return sc.getCheckpointDir()
