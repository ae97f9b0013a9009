"""Merge-on-read keyed tables that streaming or daily jobs can update without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.latest import get_latest_records
from cardledger.sinks.tables import StoredTable
from cardledger.sinks.versions import VERSION_COLUMN, Version

# Merges rows from multiple versions, each tagged with its version number, into the table's current state.
Merge = Callable[[DataFrame], DataFrame]

FOLD_VERSIONS = 20


def merge_by_upsert(keys: Sequence[str]) -> Merge:
    """Return an upsert merge function that keeps each key's row from the latest version."""
    return lambda df: get_latest_records(df, keys, [VERSION_COLUMN])


def merge_by_sum(keys: Sequence[str], count_columns: Sequence[str]) -> Merge:
    """Return a merge function that sums the counts per key. Each version holds its batch's deltas."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


class Changelog:
    """A stored table to which each batch appends only its changes, at most one row per key.

    Versions are merged on read. The latest `FOLD_VERSIONS` are compacted into one whenever they each span a similar
    number of batches. This keeps the version count low while rewriting a row only a logarithmic number of times.

    Args:
        sort_by: sort columns for compacted versions, so that filters on them can skip most of the data.
    """

    def __init__(
        self, table: StoredTable, merge: Merge, sort_by: Sequence[str] = ()
    ) -> None:
        self._table = table
        self._merge = merge
        self._sort_by = sort_by

    def exists(self) -> bool:
        """Return whether any batch has been added."""
        return self._table.exists()

    def add(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch's changes unless `batch_id` is already committed, and return the stored rows."""
        if batch_id is not None and self._table.has_batch(batch_id):
            # Spark only commits streaming state when the batch is computed, so a replayed batch must still be evaluated.
            changes.write.format("noop").mode("overwrite").save()
        else:
            # Compact before appending, so that a batch replayed after a restart is still detected as a duplicate.
            self._fold()
        return self._table.append(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._merged(self._table.versions.live())

    def unmerged(self) -> DataFrame:
        """Return the rows of all live versions, including superseded rows, for callers that need only some keys."""
        return self._table.read()

    def _merged(self, versions: Sequence[Version]) -> DataFrame:
        df = self._table.read_versions(versions)
        return (self._merge(df) if len(versions) > 1 else df).select(
            self._table.schema.names
        )

    def _fold(self) -> None:
        while (
            len(latest_versions := self._table.versions.live()[-FOLD_VERSIONS:])
            == FOLD_VERSIONS
        ):
            batch_counts = [
                version.number - version.first_number + 1 for version in latest_versions
            ]
            if batch_counts[0] >= 2 * batch_counts[-1]:
                return
            merged_df = self._merged(latest_versions)
            self._table.fold(
                latest_versions[0],
                merged_df.orderBy(*self._sort_by) if self._sort_by else merged_df,
            )
