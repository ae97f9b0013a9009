"""Shared transformations for revenue-share reports, their summaries and their ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import timestamp_ntz_literal
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import Period
from cardledger.functions.text import integer_items
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.latest import get_latest_records

# The `trans_by` value of system-generated ledger entries.
AUTOMATIC_ENTRY_TYPE = "Auto"
# Ledger entries are ordered by date; the id only breaks ties.
LEDGER_ORDER = ["transaction_date", "transaction_id"]


def is_live() -> Column:
    """Return whether a report is active and not deleted; null if a null flag leaves the result unknown."""
    return F.col("is_active") & ~F.col("is_deleted")


def live_reports(report_defs: DataFrame) -> DataFrame:
    """Return the active, non-deleted reports, excluding those with a null flag."""
    return report_defs.filter(is_live())


def explode_client_ids(reports: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each report row's `client_ids` into one row per distinct `client_id`, with `keep_columns`."""
    return reports.select(
        *keep_columns, F.explode(integer_items(F.col("client_ids"))).alias("client_id")
    )


def join_summaries_to_owners(
    report_month: DataFrame, report_defs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Inner join the monthly summaries to their live report definitions and companies."""
    reports = live_reports(report_defs).drop("client_ids", "is_active", "is_deleted")
    owners = skew_lookup_join(reports, companies, ["company_id"], "inner", "report_id")
    return skew_lookup_join(report_month, owners, ["report_id"], "inner")


def filter_automatic_entries(ledger: DataFrame) -> DataFrame:
    """Return system-generated ledger entries with a report id and date. Only these carry a balance forward."""
    entries = ledger.filter(F.col("trans_by") == AUTOMATIC_ENTRY_TYPE).drop("trans_by")
    return entries.filter(all_not_null("report_id", "transaction_date"))


def negative_balance() -> Column:
    """Return an entry's balance as a negative amount, since the ledger records debts with either sign."""
    return -F.abs("outstanding_balance")


def get_carried_balances(ledger: DataFrame, period: Period) -> DataFrame:
    """Per report, the `previous_month_negative` as it stood at the first instant of a period."""
    prior_entries = filter_automatic_entries(ledger).filter(
        F.col("transaction_date") <= timestamp_ntz_literal(period.start)
    )
    latest_entries = get_latest_records(prior_entries, ["report_id"], LEDGER_ORDER)
    return latest_entries.select(
        "report_id", negative_balance().alias("previous_month_negative")
    )
