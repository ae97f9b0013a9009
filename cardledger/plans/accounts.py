"""Shared transformations for the processor's card accounts and transactions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import timestamp_ntz_literal
from cardledger.functions.periods import sweep_date

# Transaction types are matched exactly. Any other type, including a misspelled one, still affects the balance.
LOAD = "load"
SPENDING_TYPES = ("purchase", "refund")
FEE_TYPE = "fee"


def get_distinct_transactions_through(
    card_transactions: DataFrame, end_date: date
) -> DataFrame:
    """Return deduplicated transactions on or before `end_date`, excluding those with a null `txn_time`."""
    return card_transactions.filter(
        F.col("txn_time") < timestamp_ntz_literal(end_date + timedelta(days=1))
    ).distinct()


def with_sweep_date(card_accounts: DataFrame, run_date: date) -> DataFrame:
    """Add `sweep_date`, the date the card's balance was swept; null if not yet swept as of `run_date`."""
    due_date = sweep_date(F.col("expiration_date"))
    return card_accounts.withColumn(
        "sweep_date", F.when(due_date <= F.lit(run_date), due_date)
    )


def is_before_sweep() -> Column:
    """Return whether a transaction precedes the start of the sweep date, and so counts towards the swept balance."""
    return F.col("txn_time") < F.col("sweep_date").cast("timestamp_ntz")


def sweepable_amount(balance: Column) -> Column:
    """Return the breakage for a card balance, which is zero for an overdrawn card."""
    return F.greatest(balance, F.lit(0))
