"""Monthly rollforward of the issuer's liability to cardholders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.money import strict_cast, money_sum
from cardledger.functions.periods import (
    Period,
    month_index,
    month_year_from_index,
    to_month_year,
)
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.slices import CUMULATIVE_FRAME
from cardledger.plans.accounts import (
    FEE_TYPE,
    LOAD,
    SPENDING_TYPES,
    is_before_sweep,
    get_distinct_transactions_through,
    sweepable_amount,
    with_sweep_date,
)
from cardledger.sinks.scratch import materialize

LEDGER_KEYS = ["client_id", "currency"]
MOVEMENT_COLUMNS = ["loads", "spending", "fees", "other_movements"]


def build_liability_rollforward(
    card_accounts: DataFrame, card_transactions: DataFrame, run_date: date
) -> DataFrame:
    """Compute opening balance, signed movements, swept amount and closing balance per client, currency and month.

    Months are gap-filled from the first transaction through the run date. A movement is attributed to its
    transaction month, even if the card was already swept. Transactions with no matching account are excluded.
    """
    accounts = with_sweep_date(card_accounts, run_date).select(
        "card_id", *LEDGER_KEYS, "sweep_date"
    )
    transactions = skew_lookup_join(
        get_distinct_transactions_through(card_transactions, run_date),
        accounts,
        ["card_id"],
        "inner",
        "txn_id",
    )
    kind, amount = F.col("kind"), F.col("amount")
    category = (
        F.when(kind == LOAD, "loads")
        .when(kind.isin(*SPENDING_TYPES), "spending")
        .when(kind == FEE_TYPE, "fees")
    )
    month = month_index(to_month_year(F.col("txn_time"))).alias("month")
    card_months = transactions.groupBy(
        "card_id", *LEDGER_KEYS, "sweep_date", month
    ).agg(
        *(
            money_sum(
                F.when(category.otherwise("other_movements") == name, amount)
            ).alias(name)
            for name in MOVEMENT_COLUMNS
        ),
        money_sum(F.when(is_before_sweep(), amount)).alias("before_sweep"),
    )
    card_months = materialize(card_months, "card-months")

    sweep_month = month_index(to_month_year(F.col("sweep_date"))).alias("month")
    swept_cards = card_months.filter(F.col("sweep_date").isNotNull()).groupBy(
        "card_id", *LEDGER_KEYS, sweep_month
    )
    sweeps = swept_cards.agg(
        sweepable_amount(money_sum("before_sweep")).alias("swept")
    ).filter(F.col("swept") > 0)
    all_months = F.explode(
        F.sequence("first_month", F.lit(Period(run_date.year, run_date.month).index))
    )
    month_spine = (
        card_months.groupBy(*LEDGER_KEYS)
        .agg(F.min("month").alias("first_month"))
        .withColumn("month", all_months)
    )
    entries = card_months.unionByName(sweeps, allowMissingColumns=True).unionByName(
        month_spine, allowMissingColumns=True
    )
    monthly_totals = entries.groupBy(*LEDGER_KEYS, "month").agg(
        *(money_sum(name).alias(name) for name in [*MOVEMENT_COLUMNS, "swept"])
    )

    net_change = sum(map(F.col, MOVEMENT_COLUMNS)) - F.col("swept")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*LEDGER_KEYS).orderBy("month").rowsBetween(*CUMULATIVE_FRAME)
    )
    return monthly_totals.select(
        *LEDGER_KEYS,
        month_year_from_index(F.col("month")).alias("month_year"),
        strict_cast(closing_balance - net_change).alias("opening_balance"),
        *MOVEMENT_COLUMNS,
        "swept",
        strict_cast(closing_balance).alias("closing_balance"),
    )
