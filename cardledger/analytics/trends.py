"""Breakage trends. Facts are pre-aggregated by month, so each window partition has one row per calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.money import MONEY
from cardledger.functions.periods import month_index, period_month
from cardledger.plans.programs import aggregate_fact_totals
from cardledger.sources.schemas import PROGRAM_KEY, PROGRAM_MONTH_KEY


def build_program_history(program_month: DataFrame) -> DataFrame:
    """Compute each program's monthly and cumulative totals for every stored month.

    `same_months_breakage` follows the monthly report's rule: it sums January through the row's month,
    across the row's year and all prior years.
    """
    month_year = F.col("month_year")
    monthly_totals = aggregate_fact_totals(program_month, PROGRAM_MONTH_KEY)
    program_window = Window.partitionBy(*PROGRAM_KEY).orderBy(month_index(month_year))
    cumulative_window = program_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Compute a running total for each of the 12 cutoff months; each row selects the one for its own month.
    month = period_month(month_year)
    running_totals = (
        F.sum(F.when(month <= cutoff_month, F.col("breakage"))).over(cumulative_window)
        for cutoff_month in range(1, 13)
    )
    return monthly_totals.withColumns(
        {
            "cards_to_date": F.sum("total_cards").over(cumulative_window),
            "load_to_date": F.sum("total_load").over(cumulative_window).cast(MONEY),
            "breakage_to_date": F.sum("breakage").over(cumulative_window).cast(MONEY),
            "same_months_breakage": F.element_at(F.array(*running_totals), month).cast(
                MONEY
            ),
        }
    )


def compare_periods(program_month: DataFrame) -> DataFrame:
    """Compare each client's monthly breakage with exactly 1 and 12 months earlier (null if that month is missing)."""
    monthly_totals = aggregate_fact_totals(
        program_month, ["client_id", "month_year"]
    ).select("client_id", "month_year", "breakage")
    client_window = Window.partitionBy("client_id").orderBy(
        month_index(F.col("month_year"))
    )
    breakage = F.col("breakage")
    with_prior_periods = monthly_totals.withColumns(
        {
            "prior_month_breakage": F.first(breakage).over(
                client_window.rangeBetween(-1, -1)
            ),
            "prior_year_breakage": F.first(breakage).over(
                client_window.rangeBetween(-12, -12)
            ),
        }
    )
    return with_prior_periods.withColumns(
        {
            "month_change": (breakage - F.col("prior_month_breakage")).cast(MONEY),
            "year_change": (breakage - F.col("prior_year_breakage")).cast(MONEY),
        }
    )
