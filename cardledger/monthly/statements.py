"""Build revenue-share statements and the statement sheet."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import (
    PERCENT_TYPE,
    money_average,
    strict_cast,
    truncated_percent,
)
from cardledger.functions.periods import Period, filter_by_period
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.totals import with_total_rows
from cardledger.plans.reports import get_carried_balances
from cardledger.sinks.csv_files import write_sheet

# VAT is reported for this currency only, and is not deducted from net breakage.
VAT_CURRENCY = "CAD"
VAT_RATE = Decimal("0.12")

# Maximum length of `client_names` on the sheet; longer values are truncated.
CLIENT_NAMES_WIDTH = 254

# Maps statement sheet columns to their headers.
STATEMENT_HEADINGS = {
    "company_id": "Company ID",
    "company_name": "Company Name",
    "report_name": "Breakage Report Name",
    "client_ids": "Client ID",
    "client_names": "Client Name",
    "currency": "Currency",
    "total_cards": "Total Cards",
    "total_load": "Total Load",
    "avg_load": "Avg Load",
    "total_breakage": "Total Breakage",
    "breakage_pct": "Breakage %",
    "vat_tax": "Vat Tax",
    "shared_reissue_count": "Shared Reissue Count",
    "shared_reissue_total": "Shared Reissue Total",
    "net_breakage": "Net Issuer Breakage",
    "share_label": "Client Share Percentage",
    "card_fee_deduction": "Card Fee Deduction",
    "unfunded_card_fee_deduction": "Unfunded Card Fee Deduction",
    "client_reissue_count": "Client Reissue Count",
    "client_reissue_total": "Client Reissue Total",
    "additional_adjustments": "Additional Deductions",
    "current_month_breakage": "Current Month Breakage",
    "previous_month_negative": "Previous Month Negative",
    "breakage_owed": "Breakage Owed",
}

_LABEL_COLUMNS = [
    "company_id",
    "company_name",
    "report_name",
    "client_ids",
    "client_names",
    "currency",
]
_RATIO_COLUMNS = ["avg_load", "breakage_pct", "share_label"]
SUM_COLUMNS = [
    column
    for column in STATEMENT_HEADINGS
    if column not in [*_LABEL_COLUMNS, *_RATIO_COLUMNS]
]
# Columns that can differ between two statements for the same report.
_SUMMARY_COLUMNS = ["client_ids", "client_names", "currency", *SUM_COLUMNS]


def statements(summaries: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Build one statement per summary in the period. `summaries` must come from `join_summaries_to_owners`.

    `net_breakage` is the issuer's share of the breakage after shared reissues. The debt carried forward
    from the ledger is informational and does not affect the amount owed.
    """
    cards = F.col("total_cards")
    load = F.col("total_load")
    breakage = F.col("total_breakage")
    issuer_share = 1 - F.col("client_share") * Decimal("0.01")
    joined_df = skew_lookup_join(
        filter_by_period(summaries, period),
        get_carried_balances(ledger, period),
        ["report_id"],
    )
    return joined_df.withColumns(
        {
            **{
                column: F.upper(column)
                for column in ("company_name", "report_name", "client_names")
            },
            "avg_load": _zero_if_divisor_zero(cards, money_average(load, cards)),
            "breakage_pct": _zero_if_divisor_zero(
                load, truncated_percent(breakage, load)
            ).cast(PERCENT_TYPE),
            "vat_tax": F.when(
                F.col("currency") == VAT_CURRENCY, strict_cast(breakage * VAT_RATE)
            ).otherwise(0),
            "net_breakage": strict_cast(
                (breakage - F.col("shared_reissue_total")) * issuer_share
            ),
            "share_label": F.concat(F.col("client_share").cast("string"), F.lit(" %")),
        }
    ).select("report_id", *STATEMENT_HEADINGS)


def build_statement_sheet_rows(statement_rows: DataFrame) -> DataFrame:
    """Number statements in company and report order, and add a blank row and per-currency totals."""
    details = statement_rows.withColumn(
        "client_names", F.substring("client_names", 1, CLIENT_NAMES_WIDTH)
    )
    # Numbering a large sheet samples its sort keys, so break ties on a hash instead of unbounded-length columns.
    hash_inputs = (
        F.coalesce(F.col(column).cast("string"), F.lit("?"))
        for column in _SUMMARY_COLUMNS
    )
    hashed_df = details.withColumn("digest", F.md5(F.concat_ws("|", *hash_inputs)))
    sort_keys = ["company_id", "report_id", "currency", "digest"]
    return with_total_rows(
        hashed_df, sort_keys, "currency", SUM_COLUMNS, "company_id"
    ).drop("report_id", "digest")


def write_statement_sheet(sheet: DataFrame, path: str) -> None:
    """Write the statement sheet sorted by `row_no`, omitting the row number and row type columns."""
    write_sheet(sheet, STATEMENT_HEADINGS, ["row_no"], path)


def _zero_if_divisor_zero(divisor: Column, ratio: Column) -> Column:
    return F.when(divisor == 0, 0).otherwise(ratio)
