"""Report balance history. Rows are pre-aggregated by month, so the number of months bounds each window partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import shift_months
from cardledger.functions.money import MONEY, money_sum
from cardledger.functions.nulls import all_not_null
from cardledger.functions.periods import month_index, period_start
from cardledger.operators.latest import get_latest_records_with_ties
from cardledger.plans.reports import (
    LEDGER_ORDER,
    filter_automatic_entries,
    negative_balance,
)
from cardledger.sources.schemas import REPORT_MONTH_KEY


def get_closing_entries(ledger: DataFrame) -> DataFrame:
    """Return all entries at each report's latest transaction date. The balance is ambiguous if `tied_entries` > 1."""
    valid_entries = ledger.filter(all_not_null("report_id", "transaction_date"))
    latest_entries = get_latest_records_with_ties(
        valid_entries, ["report_id"], "transaction_date", "transaction_id"
    )
    is_last = F.col("transaction_id") == F.col("last_id")
    return latest_entries.select(
        *ledger.columns, F.col("ties").alias("tied_entries"), is_last.alias("is_last")
    )


def build_carried_balance_history(
    report_month: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the negative balance carried into each report month and the ledger entry that recorded it."""
    # An entry takes effect at the next month boundary, or immediately if it falls exactly on one.
    first_cutoff = shift_months(
        F.col("transaction_date") - F.expr("INTERVAL 1 MICROSECOND"), "month", 1
    )
    entry = F.struct(*LEDGER_ORDER, negative_balance().alias("previous_month_negative"))
    entries = filter_automatic_entries(ledger).select(
        "report_id", first_cutoff.alias("cutoff"), entry.alias("entry")
    )
    report_cutoffs = report_month.select(
        *REPORT_MONTH_KEY, period_start(F.col("month_year")).alias("cutoff")
    )
    monthly_entries = (
        report_cutoffs.unionByName(entries, allowMissingColumns=True)
        .groupBy("report_id", "cutoff")
        .agg(F.max("month_year").alias("month_year"), F.max("entry").alias("entry"))
    )
    forward_filled = monthly_entries.withColumn(
        "entry", F.max("entry").over(Window.partitionBy("report_id").orderBy("cutoff"))
    )
    columns = [
        *REPORT_MONTH_KEY,
        "entry.transaction_id",
        "entry.previous_month_negative",
    ]
    return forward_filled.filter(all_not_null("month_year")).select(columns)


def compute_rollover_payouts(report_month: DataFrame) -> DataFrame:
    """Compute each report's monthly payouts, assuming losses are carried forward until later gains offset them.

    No recursion is needed: the cumulative payout is the running maximum of cumulative earnings, floored
    at 0, and the carried debt is the amount by which cumulative earnings fall below that payout.
    """
    monthly_earnings = report_month.groupBy(*REPORT_MONTH_KEY).agg(
        money_sum("current_month_breakage").alias("earned")
    )
    report_window = Window.partitionBy("report_id").orderBy(
        month_index(F.col("month_year"))
    )
    earnings = F.col("earned")
    cumulative_earnings = F.col("earned_so_far")
    prior_payouts = F.greatest(
        F.max(cumulative_earnings).over(
            report_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    running_balances = monthly_earnings.withColumn(
        "earned_so_far",
        F.sum(earnings).over(
            report_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn("balance", cumulative_earnings - prior_payouts)
    balance = F.col("balance")
    return running_balances.select(
        *REPORT_MONTH_KEY,
        "earned",
        (balance - earnings).cast(MONEY).alias("carried_in"),
        F.greatest(balance, F.lit(0)).cast(MONEY).alias("payout"),
        F.least(balance, F.lit(0)).cast(MONEY).alias("carried_out"),
    )
