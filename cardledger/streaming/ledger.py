"""Streaming job that computes report balances from incoming ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.plans.reports import (
    LEDGER_ORDER,
    filter_automatic_entries,
    negative_balance,
)
from cardledger.sinks.changelog import Changelog, merge_by_upsert
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.base import StreamJob


class LedgerBalancesStream(StreamJob):
    """Track each report's carried negative balance. A backdated entry is counted but does not overwrite a later one."""

    SOURCE = "ledger"

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse, folder)
        schema = (
            "report_id string, transaction_id bigint, transaction_date timestamp_ntz,"
            " carried_negative decimal(19,4), auto_entries bigint"
        )
        self._balances = Changelog(
            self._table("balances", schema), merge_by_upsert(["report_id"])
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        entry = F.struct(*LEDGER_ORDER, negative_balance().alias("carried_negative"))
        entries_by_report = filter_automatic_entries(source_df).groupBy("report_id")
        balances_df = entries_by_report.agg(
            F.max(entry).alias("latest"), F.count("*").alias("auto_entries")
        )
        return balances_df.select("report_id", "latest.*", "auto_entries")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._balances.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._balances.read()
