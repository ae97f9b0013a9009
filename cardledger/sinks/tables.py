"""Parquet tables with atomic overwrite and append."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from cardledger.functions.columns import validate_schema, conform_to_schema
from cardledger.sinks.versions import (
    APPEND_TAG,
    FULL_TAG,
    VERSION_COLUMN,
    Version,
    VersionedFolder,
    make_compaction_tag,
)


class StoredTable:
    """An optionally partitioned table backed by a `VersionedFolder`.

    Written rows may include columns that are not in the schema, such as the reason for a change. These are
    kept in that version's files as an audit trail and are returned by the write, but not by `read`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions.live())

    def read(self) -> DataFrame:
        """Return a snapshot of the published rows. Later writes do not affect the returned DataFrame."""
        return self.read_versions(self.versions.live()).drop(VERSION_COLUMN)

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Return the rows of the given versions, with a version number column."""
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, IntegerType())])
        paths = [version.path for version in versions]
        if not paths:
            return conform_to_schema(self.spark.range(0).select().limit(0), schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        return self._write(df, FULL_TAG)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `df` to the table and return the rows as stored.

        Streams pass `batch_id` to make the append idempotent when a micro-batch is replayed after a restart.
        """
        if batch_id is None:
            return self._write(df, APPEND_TAG)
        if existing_version := self._batch_version(batch_id):
            return self._read_back(existing_version.path, df.schema)
        return self._write(df, f"batch-{batch_id}")

    def fold(self, first_version: Version, df: DataFrame) -> None:
        """Compact the live versions from `first_version` onward by replacing them with `df`."""
        self._write(df, make_compaction_tag(first_version))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has been appended and not yet compacted or overwritten."""
        return self._batch_version(batch_id) is not None

    def _batch_version(self, batch_id: int) -> Version | None:
        return next(
            (
                version
                for version in self.versions.live()
                if version.tag == f"batch-{batch_id}"
            ),
            None,
        )

    def _write(self, df: DataFrame, tag: str) -> DataFrame:
        validate_schema(df, self.schema, self.path)
        with self.versions.publish(tag) as path:
            df.write.partitionBy(*self.partition_by).parquet(path)
        return self._read_back(path, df.schema)

    def _read_back(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).to(schema.toNullable())
