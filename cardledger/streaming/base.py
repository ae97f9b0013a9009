"""Base class for streaming jobs: starting, resuming and reading results."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardledger.session import session_settings
from cardledger.sinks.folders import Folder
from cardledger.sinks.tables import StoredTable
from cardledger.sources.warehouse import Warehouse

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in one directory.

    Restarting on the same directory resumes from the checkpoint. Spark replays the in-flight micro-batch,
    and the tables deduplicate it by batch ID, so no row is lost or duplicated.
    """

    # Name of the warehouse table whose files the stream ingests.
    SOURCE: ClassVar[str]

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self.warehouse = warehouse
        self.folder = folder

    @abstractmethod
    def changes(self, source_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose new and updated rows are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream.

        Args:
            trigger_interval: how often to poll for new files, such as '5 minutes'. If omitted, the stream
                stops after processing all available files.
            files_per_batch: maximum number of files per micro-batch. Defaults to all available files.
            partitions: number of shuffle partitions. Defaults to the session setting. The value used on the
                first start is fixed for the lifetime of the checkpoint.
        """
        folder = Folder(self.warehouse.spark, self.folder)
        checkpoint_dir = folder / "checkpoint"
        if folder.find("*") and not checkpoint_dir.exists():
            # Batch IDs would restart from zero, so the tables would mistake new batches for replays.
            raise FileExistsError(
                f"{self.folder} is not empty but has no checkpoint; start in a new folder"
            )
        writer = (
            self.changes(self.warehouse.stream(self.SOURCE, files_per_batch))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        # A streaming query copies the session configuration when it starts.
        with session_settings(
            self.warehouse.spark, {**STATE_SETTINGS, **shuffle_settings}
        ):
            return writer.start()

    def catch_up(
        self, files_per_batch: int | None = None, partitions: int | None = None
    ) -> DataFrame:
        """Process all available files, then return the result."""
        self.start(None, files_per_batch, partitions).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(
            self.warehouse.spark, f"{self.folder}/{name}", schema, partition_by
        )
