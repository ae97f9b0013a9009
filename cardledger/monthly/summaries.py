"""Backfill missing monthly summaries for revenue-share reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import conform_to_schema
from cardledger.functions.money import money_sum
from cardledger.functions.periods import Period, filter_by_period
from cardledger.operators.joins import skew_lookup_join
from cardledger.plans.cards import aggregate_card_totals
from cardledger.plans.programs import with_currency
from cardledger.plans.reports import explode_client_ids, live_reports
from cardledger.sources.schemas import SCHEMAS
from cardledger.sources.warehouse import Warehouse

# Takes the definitions of all due reports and returns at most one row per `report_id`, with any subset of
# the `report_month` columns. Called once for the whole batch.
SummarySource = Callable[[DataFrame, Period], DataFrame]


def make_card_summary_source(cards: DataFrame, client_dim: DataFrame) -> SummarySource:
    """Create a summary source that aggregates the period's cards across each report's clients."""

    def fetch_summaries(reports: DataFrame, period: Period) -> DataFrame:
        client_totals = aggregate_card_totals(
            filter_by_period(cards, period), ["client_id"]
        )
        report_clients = with_currency(
            explode_client_ids(reports, "report_id"), client_dim, "report_id"
        )
        summaries = (
            skew_lookup_join(
                report_clients, client_totals, ["client_id"], row_id="report_id"
            )
            .groupBy("report_id")
            .agg(
                F.max("currency").alias("currency"),
                F.sum("total_cards").alias("total_cards"),
                money_sum("total_load").alias("total_load"),
                money_sum("breakage").alias("total_breakage"),
            )
        )
        return summaries.filter(F.col("total_cards") > 0)

    return fetch_summaries


def find_due_reports(
    report_defs: DataFrame, report_month: DataFrame, period: Period
) -> DataFrame:
    """Return the active reports that have no summary for the period."""
    summarized_ids = (
        filter_by_period(report_month, period).select("report_id").distinct()
    )
    return live_reports(report_defs).join(summarized_ids, "report_id", "left_anti")


def build_missing_summaries(
    report_defs: DataFrame,
    report_month: DataFrame,
    period: Period,
    source: SummarySource,
) -> DataFrame:
    """Build the period's missing summaries, skipping due reports for which the source returns no row."""
    due_reports = find_due_reports(report_defs, report_month, period)
    summaries = (
        source(due_reports, period)
        .drop("client_ids")
        .join(due_reports.select("report_id", "client_ids"), "report_id")
    )
    return conform_to_schema(
        summaries.withColumn("month_year", F.lit(period.month_year)),
        SCHEMAS["report_month"],
    )


def fill_summaries(
    warehouse: Warehouse, period: Period, source: SummarySource | None = None
) -> DataFrame:
    """Append the period's missing summaries to the stored `report_month` table, and return the new rows.

    The default source aggregates the cards. If the source fails, the run fails and nothing is appended.
    """
    table = warehouse.stored_copy("report_month")
    source = source or make_card_summary_source(
        *warehouse.tables("cards", "client_dim")
    )
    return table.append(
        build_missing_summaries(
            warehouse.table("report_defs"), table.read(), period, source
        )
    )
