"""Build the program sheet: monthly and to-date card counts, load and breakage per program."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import money_average, strict_cast, percent
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import (
    Period,
    filter_by_period,
    month_index,
    period_month,
    period_year,
)
from cardledger.operators.joins import skew_many_to_many_join, skew_lookup_join
from cardledger.operators.totals import with_total_rows
from cardledger.plans.programs import with_integer_ids
from cardledger.sinks.csv_files import write_sheet
from cardledger.sources.schemas import PROGRAM_KEY

# Maps program sheet columns to their headers.
PROGRAM_HEADINGS = {
    "client_id": "Client ID",
    "client_name": "Client Name",
    "subprogram_id": "Subprogram ID",
    "subprogram_name": "Subprogram Name",
    "currency": "Currency",
    "total_cards": "Total Cards",
    "total_load": "Total Load",
    "avg_load": "Avg Load",
    "net_breakage": "Net Breakage",
    "breakage_pct": "Breakage %",
    "cards_to_date": "Total Cards to Date",
    "load_to_date": "Total Load to Date",
    "avg_load_to_date": "Avg Load to Date",
    "breakage_to_date": "Total Breakage to Date",
    "breakage_pct_to_date": "Breakage % to Date",
}

# Total rows intentionally sum the averages too, because the report's consumers expect it.
SUM_COLUMNS = [
    "total_cards",
    "total_load",
    "avg_load",
    "net_breakage",
    "cards_to_date",
    "load_to_date",
    "avg_load_to_date",
    "breakage_to_date",
]


class ToDateMode(StrEnum):
    """Which months are included in to-date totals.

    `SAME_MONTHS`, the report's default, includes January through the period's month for that year and all prior
    years, so a February report excludes last November. `CHRONOLOGICAL` includes every month through the period.
    """

    SAME_MONTHS = "same_months"
    CHRONOLOGICAL = "chronological"

    def covers(self, period: Period) -> Column:
        """Return a predicate for rows whose `month_year` is in the period's to-date range."""
        month_year = F.col("month_year")
        if self is ToDateMode.CHRONOLOGICAL:
            return month_index(month_year) <= period.index
        return (period_year(month_year) <= period.year) & (
            period_month(month_year) <= period.month
        )


def compute_totals_to_date(
    program_month: DataFrame, period: Period, mode: ToDateMode = ToDateMode.SAME_MONTHS
) -> DataFrame:
    """Count and sum each program's facts to date. A sum is null if all its inputs are null."""
    return _sum_facts(program_month.filter(mode.covers(period)), PROGRAM_KEY)


def compute_totals_to_date_by_mode(
    program_month: DataFrame, period: Period
) -> DataFrame:
    """Compute to-date totals for every `ToDateMode` in a single scan, labelled by `to_date_mode`."""
    matching_modes = F.array(
        *(F.when(mode.covers(period), mode.value) for mode in ToDateMode)
    )
    facts = program_month.withColumn("to_date_mode", F.explode(matching_modes)).filter(
        all_not_null("to_date_mode")
    )
    return _sum_facts(facts, [*PROGRAM_KEY, "to_date_mode"])


def build_program_report(
    program_month: DataFrame,
    client_dim: DataFrame,
    period: Period,
    mode: ToDateMode = ToDateMode.SAME_MONTHS,
) -> DataFrame:
    """Join the period's facts to their to-date totals and `client_dim`. Duplicate program keys fan out.

    Ratios with a zero divisor are null. The to-date percentage is a whole number.
    """
    to_date_totals = compute_totals_to_date(program_month, period, mode).select(
        *PROGRAM_KEY,
        F.col("total_cards").alias("cards_to_date"),
        F.col("total_load").alias("load_to_date"),
        F.col("breakage").alias("breakage_to_date"),
    )
    facts = skew_lookup_join(
        filter_by_period(program_month, period), to_date_totals, PROGRAM_KEY
    )
    facts = skew_many_to_many_join(
        facts,
        with_integer_ids(client_dim)
        .filter(all_not_null(*PROGRAM_KEY))
        .drop("client_name"),
        PROGRAM_KEY,
    )
    report = facts.withColumns(
        {
            "client_name": F.upper("client_name"),
            "subprogram_name": F.upper("subprogram_name"),
            "avg_load": money_average(F.col("total_load"), F.col("total_cards")),
            "net_breakage": F.col("breakage"),
            "breakage_pct": percent(F.col("breakage"), F.col("total_load")),
            "avg_load_to_date": money_average(
                F.col("load_to_date"), F.col("cards_to_date")
            ),
            "breakage_pct_to_date": percent(
                F.col("breakage_to_date"), F.col("load_to_date"), places=0
            ),
        }
    )
    return report.select(*PROGRAM_HEADINGS)


def build_program_sheet_rows(report: DataFrame) -> DataFrame:
    """Lay out a program report by client name, with a blank row and totals per currency, in `row_no` order."""
    details = report.withColumns(
        {
            "client_no": F.col("client_id"),
            "subprogram_no": F.col("subprogram_id"),
            **{column: F.col(column).cast("string") for column in PROGRAM_KEY},
        }
    )
    leading_keys = ["client_name", "client_no", "subprogram_no"]
    sort_keys = [
        *leading_keys,
        *(
            column
            for column in PROGRAM_HEADINGS
            if column not in [*leading_keys, *PROGRAM_KEY]
        ),
    ]
    return with_total_rows(
        details, sort_keys, "currency", SUM_COLUMNS, "client_id"
    ).select("row_no", *PROGRAM_HEADINGS)


def write_program_sheet(sheet: DataFrame, path: str) -> None:
    """Write the program sheet sorted by `row_no`, omitting that column."""
    write_sheet(sheet, PROGRAM_HEADINGS, ["row_no"], path)


def _sum_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        F.sum("total_cards").alias("total_cards"),
        strict_cast(F.sum("total_load")).alias("total_load"),
        strict_cast(F.sum("breakage")).alias("breakage"),
    )
