"""Streaming jobs over the profile feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.functions.columns import conform_to_schema
from cardledger.functions.nulls import all_not_null
from cardledger.operators.latest import get_latest_records
from cardledger.operators.narrowing import find_candidate_duplicate_ids
from cardledger.plans.feed import latest_profiles, with_work_date
from cardledger.plans.programs import get_listed_programs, with_client_names
from cardledger.sinks.changelog import Changelog, merge_by_sum, merge_by_upsert
from cardledger.sources.schemas import PROFILE_COLUMNS, PROGRAM_KEY, SCHEMAS
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.base import StreamJob


class ClientDimensionStream(StreamJob):
    """Maintains the client dimension, seeded from the warehouse's `client_dim`.

    A new program is inserted once, with the currency from its earliest record, and all rows for a client
    use the name from that client's latest record. The stream tracks both records per program, so an
    out-of-order record can still correct a currency but never restores a stale name.

    The initial snapshot is stored once. Each micro-batch upserts only the programs it contains, and `result`
    merges those into the snapshot.
    """

    SOURCE = "feed_detail"

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        schema = "client_id bigint, subprogram_id bigint, currency string, client_name string, last_detail_id bigint"
        self._sightings = Changelog(
            self._table("sightings", schema), merge_by_upsert(PROGRAM_KEY)
        )
        self._start = self._table("client_dim", SCHEMAS["client_dim"])

    def changes(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.filter(all_not_null("client_id"))
            .groupBy(*PROGRAM_KEY)
            .agg(
                F.min_by("currency", "detail_id").alias("currency"),
                F.max_by("client_name", "detail_id").alias("client_name"),
                F.max("detail_id").alias("last_detail_id"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._start.exists():
            self._start.replace(self.warehouse.table("client_dim"))
        self._sightings.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        if not self._sightings.exists():
            return self.warehouse.table("client_dim")
        snapshot_df = self._start.read()
        updates_df = self._sightings.read()
        new_programs_df = updates_df.filter(all_not_null(*PROGRAM_KEY)).join(
            get_listed_programs(snapshot_df), PROGRAM_KEY, "left_anti"
        )
        merged_df = snapshot_df.unionByName(
            conform_to_schema(new_programs_df, SCHEMAS["client_dim"])
        )
        return with_client_names(
            merged_df, get_latest_records(updates_df, ["client_id"], ["last_detail_id"])
        )


class LatestProfilesStream(StreamJob):
    """Maintains each card's latest registered name and address. Stale or duplicate records have no effect."""

    SOURCE = "feed_detail"
    CARRIED = ("header_id", *PROFILE_COLUMNS)

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        schema = StructType(
            [
                SCHEMAS[self.SOURCE][name]
                for name in ("proxy_number", "detail_id", *self.CARRIED)
            ]
        )
        self._profiles = Changelog(self._table("profiles", schema), self._newest)

    def changes(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("proxy_number", "detail_id", *self.CARRIED)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.add(self._newest(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._profiles.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_profiles(df, self.CARRIED)


class DailyCountsStream(StreamJob):
    """Counts feed records per work date and client, deduplicating resent records however late they arrive.

    The IDs of all counted records are stored. Each micro-batch reads only the row groups that overlap its
    own IDs, and shuffles only the stored IDs that are candidate duplicates.
    """

    SOURCE = "feed_detail"
    KEY = ("work_date", "client_id")
    COUNTS = ("record_count", "nameless_records")

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        schema = "work_date date, client_id bigint, record_count bigint, nameless_records bigint"
        self._counted = Changelog(
            self._table("counted", "detail_id bigint"),
            lambda df: df,
            sort_by=["detail_id"],
        )
        self._counts = Changelog(
            self._table("counts", schema), merge_by_sum(self.KEY, self.COUNTS)
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        is_nameless = F.col("first_name").isNull() & F.col("last_name").isNull()
        return source_df.select(
            "detail_id", "header_id", "client_id", is_nameless.alias("is_nameless")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        if self._counted.exists():
            deduped_df = deduped_df.join(
                find_candidate_duplicate_ids(
                    batch_df, self._counted.read(), "detail_id"
                ),
                "detail_id",
                "left_anti",
            )
        # On replay, `add` returns the records stored by the first attempt, so the same records are counted.
        new_records_df = self._counted.add(deduped_df, batch_id)
        counts_df = (
            with_work_date(new_records_df, self.warehouse.table("feed_header"))
            .groupBy(*self.KEY)
            .agg(
                F.count("*").alias("record_count"),
                F.count_if("is_nameless").alias("nameless_records"),
            )
        )
        self._counts.add(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()
