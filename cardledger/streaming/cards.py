"""Streaming jobs over incoming expired cards."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.narrowing import bloom_filter_by_keys
from cardledger.operators.sizes import can_broadcast
from cardledger.plans.cards import aggregate_card_totals, order_id
from cardledger.plans.feed import REGISTERED_PROFILE_COLUMNS, registered_profiles
from cardledger.plans.programs import currencies
from cardledger.sinks.changelog import Changelog, merge_by_upsert
from cardledger.sinks.scratch import materialize
from cardledger.sources.schemas import PROGRAM_MONTH_KEY
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.base import StreamJob


class ProgramTotalsStream(StreamJob):
    """Maintains card count, load and breakage per program and month. Late cards count toward their own month."""

    SOURCE = "cards"

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        schema = (
            "client_id bigint, subprogram_id bigint, month_year int, total_cards bigint,"
            " total_load decimal(19,4), breakage decimal(19,4), last_row_id bigint"
        )
        self._totals = Changelog(
            self._table("totals", schema), merge_by_upsert(PROGRAM_MONTH_KEY)
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        return aggregate_card_totals(
            source_df, PROGRAM_MONTH_KEY, F.max("row_id").alias("last_row_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class CardEnrichmentStream(StreamJob):
    """Appends each card exactly once to a month-partitioned table, with currency, order ID and registered profile."""

    SOURCE = "cards"

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        profile_ddl = ", ".join(
            f"{column} string" for column in REGISTERED_PROFILE_COLUMNS.values()
        )
        schema = f"row_id bigint, month_year int, breakage decimal(19,4), currency string, order_id string, {profile_ddl}"
        self._cards = self._table("cards", schema, ["month_year"])

    def changes(self, source_df: DataFrame) -> DataFrame:
        required_columns = [
            "row_id",
            "month_year",
            "breakage",
            "client_id",
            "proxy_number",
        ]
        return source_df.select(*required_columns, order_id().alias("order_id"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df
        for join_key, lookup_df in self._lookups.items():
            pruned_df = (
                lookup_df
                if can_broadcast(lookup_df)
                else bloom_filter_by_keys(lookup_df, batch_df, [join_key])
            )
            enriched_df = skew_lookup_join(
                enriched_df, pruned_df, [join_key], row_id="row_id"
            )
        self._cards.append(
            enriched_df.select(self._cards.schema.names).hint(
                "rebalance", "month_year"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._cards.read()

    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        """Static lookup tables by join key, materialized once per run rather than once per micro-batch."""
        client_dim, feed_detail = self.warehouse.tables("client_dim", "feed_detail")
        return {
            "client_id": materialize(
                currencies(client_dim, ["client_id"]), "currencies"
            ),
            "proxy_number": materialize(
                registered_profiles(feed_detail), "registered-profiles"
            ),
        }
